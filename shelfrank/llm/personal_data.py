"""Find personal data: known forms by pattern, unseen identifiers by their surroundings.

Emails, IP addresses, card numbers and phone numbers have forms that patterns
can state.  These are the seeds.  The words to the left of a seed are lexical
patterns; a pattern that mostly precedes seeds is trusted, and what else it
precedes becomes an identifier too, which may in turn make further patterns
trusted.  Rounds of joins and counts go on until no pattern is added.  All work
on texts is SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.scratch import Scratch

#: Kinds of seeds in the order in which spans that start together are listed.  The patterns
#: begin where a run of their characters begins or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
FOUND = "id"
#: A word of six characters or more with a digit early in it.
WORD = r"(?<![\p{L}\p{N}])(?=[\p{L}._@/-]{0,40}[0-9])[\p{L}\p{N}][\p{L}\p{N}._@/-]{4,}[\p{L}\p{N}]"
_END = r"(?![._@/-]*[\p{L}\p{N}])"
_GROUP = r"(?=\p{L}{0,4}[0-9])[\p{L}\p{N}]{1,5}+" + _END
#: Two or more groups of up to five characters with digits, joined by single blanks.  One or two
#: capitals may stand before and after them, but "ID" and "NO" announce a number.  No group is
#: long enough to be a WORD.
GROUPS = (r"(?<![\p{L}\p{N}])(?<![\p{L}\p{N}][._@/-])(?:(?!ID|NO)\p{Lu}{1,2}\x20)?+"
          + _GROUP + r"(?:\x20" + _GROUP + r")++(?:\x20\p{Lu}{1,2}" + _END + ")?+")
IDENTIFIER = f"{GROUPS}|{WORD}"

#: Each round but the last adds a pattern, so rounds end by themselves; more than these are an error.
MOST_ROUNDS = 1000
#: A trusted pattern precedes at least this many different known values, and they make up
#: this share of all values that it precedes.
LEAST_VALUES = 3
LEAST_SHARE = 0.6

GROUPED = 200
SPAN = "struct<start:int,kind:int,end:int,value:string,before:string>"


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once even where ``use`` loops over it."""
    return F.transform(F.array(value), use)[0]


def _total(widths: Column, first: Column) -> Column:
    """The sum of the first so many entries."""
    return F.aggregate(F.slice(widths, F.lit(1), first), F.lit(0), lambda a, b: a + b)


def spans(text: str, pattern: str, kind: int) -> Column:
    """All matches with their places, in code points, and the whole words among the 40 characters before each.

    Cutting the text at the matches tells how far apart they are.  Distances are
    summed up within groups of ``GROUPED`` matches and over the groups before,
    so a text with very many matches takes little longer for each.
    """
    pairs = F.transform(
        F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                              F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")),
                 lambda p: p["value"].isNotNull()),
        lambda p: F.struct(p["gap"].alias("gap"), p["value"].alias("value"),
                           (F.char_length(p["gap"]) + F.char_length(p["value"])).alias("width")))

    def span(pair: Column, before: Column) -> Column:
        begin = before + F.char_length(pair["gap"])
        # A word that is cut off is none: only what follows the next blank is kept.
        near = F.when(F.char_length(pair["gap"]) > 40, F.regexp_replace(F.right(pair["gap"], F.lit(41)), r"^\S+", "")
                      ).otherwise(pair["gap"])
        return F.struct(begin.alias("start"), F.lit(kind).alias("kind"), (before + pair["width"]).alias("end"),
                        pair["value"].alias("value"), near.alias("before"))

    def grouped(all_pairs: Column) -> Column:
        last = F.floor((F.greatest(F.size(all_pairs), F.lit(1)) - 1) / GROUPED).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(all_pairs, i * GROUPED + 1, F.lit(GROUPED)))

    def placed(groups: Column) -> Column:
        sums = F.transform(groups, lambda g: F.aggregate(g, F.lit(0), lambda a, p: a + p["width"]))
        return _once(sums, lambda sums: F.flatten(F.transform(groups, lambda g, i: _once(
            F.struct(_total(sums, i).alias("before"), F.transform(g, lambda p: p["width"]).alias("widths")),
            lambda own: F.transform(g, lambda p, j: span(p, own["before"] + _total(own["widths"], j)))))))

    return _once(pairs, lambda p: _once(grouped(p), placed))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda p: F.coalesce(p.try_cast("bigint"), F.lit(256)) <= 255),
    "card": lambda v: (F.length(_digits(v)) <= 19) & luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}
#: What a text must hold for a kind to occur in it; cheap to look for.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}


def _valid(kind: str):
    return lambda span: VALID[kind](span["value"])


def scan(docs: DataFrame) -> DataFrame:
    """The valid ``seeds`` and other ``candidates`` of each text, without the text.

    ``key`` stands for the row's doc_id and text.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("_digit", F.col("text").rlike("[0-9]"))
    none = F.array().cast(f"array<{SPAN}>")
    for kind, pattern in PATTERNS.items():
        may = F.contains("text", F.lit(NEEDS[kind]))
        if kind != "email":
            may &= F.col("_digit")
        rows = rows.withColumn(f"_{kind}", F.when(may, F.filter(
            spans("text", pattern, KINDS.index(kind)), _valid(kind))).otherwise(none))
    return rows.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("key"),
        F.array_sort(F.concat(*[f"_{kind}" for kind in KINDS])).alias("seeds"),
        F.when(F.col("_digit"), spans("text", IDENTIFIER, len(KINDS))).otherwise(none).alias("candidates"))


def occurrences(scanned: DataFrame) -> DataFrame:
    """One row for each value found and each pattern of one to three words to its left."""
    one = scanned.select("key", F.explode(F.concat("seeds", "candidates")).alias("s"))
    words = F.split(F.trim(F.regexp_replace(F.lower("s.before"), r"\s+", " ")), " ")
    left = F.transform(F.sequence(F.lit(1), F.least(F.lit(3), F.size(words))),
                       lambda n: F.array_join(F.slice(words, -n, n), " "))
    return (one.select("key", F.struct("s.start", "s.kind", "s.end").alias("span"),
                       F.xxhash64("s.value").alias("value"), (F.col("s.kind") < len(KINDS)).alias("seed"),
                       F.explode(left).alias("pattern"))
            .where("pattern != ''"))


def trusted_patterns(found: DataFrame, scratch: Scratch, most_rounds: int = MOST_ROUNDS,
                     least_values: int = LEAST_VALUES, least_share: float = LEAST_SHARE) -> DataFrame:
    """``pattern`` and ``trust`` of the patterns that mostly precede known values.

    Seeds are known, and so is every value that a trusted pattern precedes.  A
    pattern's trust is the share of known values among the different ones it precedes.
    """
    links = scratch.table(found.groupBy("pattern", "value").agg(
        F.max(F.col("seed").cast("double")).alias("known")), "links")
    seeds = links.groupBy("value").agg(F.max("known").alias("known"))
    # Both sides of a join are written first: Spark can then split it at a frequent value or pattern.
    values, last = scratch.table(seeds, "values"), 0
    for turn in range(most_rounds):
        trusted = scratch.table(
            links.select("pattern", "value").join(values, "value").groupBy("pattern")
            .agg(F.avg("known").alias("trust"), F.sum("known").alias("values"))
            .where((F.col("values") >= least_values) & (F.col("trust") >= least_share))
            .select("pattern", "trust"), f"trusted{turn}")
        # Known values stay known, so patterns are only ever added.
        count = trusted.count()
        if count == last:
            return trusted
        last = count
        reached = links.join(trusted, "pattern").select("value", F.lit(1.0).alias("known"))
        scratch.drop("values")
        values = scratch.table(seeds.unionByName(reached).groupBy("value").agg(F.max("known").alias("known")), "values")
    raise RuntimeError(f"patterns were still being added after {most_rounds} rounds")


def personal_data(docs: DataFrame, most_rounds: int = MOST_ROUNDS) -> DataFrame:
    """All personal data of every text.

    docs: ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``seeds`` (spans of known form by start, then kind)
    and ``found`` (identifiers that trusted patterns precede), each a list of
    ``start, kind, end`` in code points with the end exclusive; ``kind`` counts
    ``KINDS`` and then ``id``.  Null and empty texts have none.
    """
    scratch = Scratch(docs.sparkSession)
    scanned = scratch.table(scan(docs), "spans")
    found = occurrences(scanned)
    trusted = trusted_patterns(found, scratch, most_rounds)
    new = (found.where(~F.col("seed")).join(trusted, "pattern")
           .groupBy("key").agg(F.collect_set("span").alias("new")))
    apart = lambda n: ~F.exists("seeds", lambda s: (s["start"] < n["end"]) & (n["start"] < s["end"]))
    brief = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    return (scanned.select("doc_id", "key", F.transform("seeds", brief).alias("seeds"))
            .join(new, "key", "left")
            .select("doc_id", "seeds", F.coalesce(F.array_sort(F.filter("new", apart)),
                                                  F.array().cast("array<struct<start:int,kind:int,end:int>>")
                                                  ).alias("found")))


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.lit([*KINDS, FOUND])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"], s["end"])), ",")
