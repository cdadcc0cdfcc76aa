"""Document fingerprints as threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range.  A
short document's sketch is then a sample of the same hashes as a long one's, so
the share of one document inside another can be estimated however unequal they
are, and the sketch of a union is the union of sketches.  Only documents with
very few hashes below the threshold keep their lowest ones beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: One in this many hashes is kept.
SCALE = 8
#: Hashes are 40 bits wide, ten hexadecimal digits.
HASH_BITS = 40
#: A sketch has at least this many hashes, or all of the document's.
LEAST = 16

_RANGE = 1 << HASH_BITS
_THRESHOLD = _RANGE // SCALE


def shingle_hashes(words: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``size`` words; fewer words make one run, none make none."""
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1),
                       lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(words, i, size)), 64 - HASH_BITS))
    one = F.array(F.shiftrightunsigned(F.xxhash64(words), 64 - HASH_BITS))
    return (F.when(F.size(words) >= size, runs).when(F.size(words) > 0, one)
            .otherwise(F.array().cast("array<bigint>")))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def with_sketch(rows: DataFrame, text: str, sketch: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """Add column ``sketch``, the sorted hashes kept of column ``text``.

    Null, empty and blank texts have an empty sketch.  All other columns stay.
    """
    words, hashes, low = (f"_{sketch}_{part}" for part in ("words", "hashes", "low"))
    lowest = F.slice(F.sort_array(F.array_distinct(hashes)), 1, LEAST)
    return (rows.withColumn(words, _words(F.col(text)))
            .withColumn(hashes, shingle_hashes(F.col(words), size)).drop(words)
            .withColumn(low, F.sort_array(F.array_distinct(F.filter(hashes, lambda h: h < _THRESHOLD))))
            .withColumn(sketch, F.when(F.size(low) >= LEAST, F.col(low)).otherwise(lowest))
            .drop(hashes, low))


def as_text(sketch: str) -> Column:
    """The sketch as a string: ten hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), HASH_BITS // 4, "0"))), "")


def _covers(sketch: Column) -> Column:
    """Below this hash the sketch has all of its document's hashes."""
    return (F.when(F.size(sketch) < LEAST, F.lit(_RANGE))
            .otherwise(F.greatest(F.lit(_THRESHOLD), F.element_at(sketch, -1) + 1)))


def _shared(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """Sizes of both sketches and of what they share, where both are complete."""
    limit = F.least(_covers(a), _covers(b))
    count = lambda hashes: F.size(F.filter(hashes, lambda h: h < limit)).cast("double")
    return count(a), count(b), count(F.array_intersect(a, b))


def containment(part: str, whole: str) -> Column:
    """Estimated share of the first document's shingles that the second one has.

    An empty document is contained in any other.  Null where the sketches cannot
    tell, as the first one has no hash in the range that both cover.
    """
    own, _, shared = _shared(F.col(part), F.col(whole))
    return F.when(F.size(part) == 0, F.lit(1.0)).when(own > 0, shared / own)


def likeness(a: str, b: str) -> Column:
    """The larger of both containments, 0 to 1.

    Two empty documents are alike; an empty one is like no other.  Null where the
    sketches cannot tell, as one has no hash in the range that both cover;
    ``exact_likeness`` settles such pairs.
    """
    left, right, shared = _shared(F.col(a), F.col(b))
    return (F.when((F.size(a) == 0) | (F.size(b) == 0),
                   (F.size(a) == F.size(b)).cast("double"))
            .when((left > 0) & (right > 0), shared / F.least(left, right)))


def exact_likeness(a: str, b: str, size: int = SHINGLE_WORDS) -> Column:
    """What ``likeness`` estimates, from all shingles of two text columns."""
    # Lambda variables hold the words and hashes, so that each is made once a row.
    every = lambda text: F.transform(F.array(_words(F.col(text))),
                                     lambda words: F.array_distinct(shingle_hashes(words, size)))[0]
    share = lambda pair: (
        F.when((F.size(pair["a"]) == 0) | (F.size(pair["b"]) == 0),
               (F.size(pair["a"]) == F.size(pair["b"])).cast("double"))
        .otherwise(F.size(F.array_intersect(pair["a"], pair["b"])) / F.least(F.size(pair["a"]), F.size(pair["b"]))))
    return F.transform(F.array(F.struct(every(a).alias("a"), every(b).alias("b"))), share)[0]


def merged(a: str, b: str) -> Column:
    """The sketch of both documents' shingles together."""
    left, right = F.col(a), F.col(b)
    limit = F.least(_covers(left), _covers(right))
    return F.sort_array(F.filter(F.array_union(left, right), lambda h: h < limit))
