"""Mix documents so that domains reach target shares of the corpus's tokens.

A document rarely lies in one domain only.  A classifier fitted on a labelled
table gives each document a probability for every domain, and a document's
tokens count towards the domains in these proportions.  A rate of 0 or more per
document is then fitted by least squares, so that the expected tokens of each
domain match the target.  All work on documents is SQL; each step of the fit
sends a few sums over all documents to the Spark driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.scratch import Scratch

#: Labelled documents that the classifier is fitted on, and words it knows.
SAMPLE_DOCS = 20_000
VOCABULARY = 300
#: A word must occur in this share of a domain's labelled documents: copies of one document
#: would otherwise make all of its words look typical.
LEAST_SHARE = 0.03
#: A word's chi-square statistic against the domains' shares; chance rarely exceeds it.
LEAST_SKEW = 20.0
#: Least places of the lookup table from a word's hash to its weights.
SLOTS = 1 << 14
STEPS = 30
TOLERANCE = 1e-4

#: Share of all tokens that each domain should have.
TARGETS = {"good": 0.90, "poor": 0.06, "toxic": 0.04}


def domain_of(quality: str = "quality", toxic: str = "toxic") -> Column:
    """The domain that a row of labels states; null if it lacks what is needed."""
    return (F.when(F.col(toxic) == 1, "toxic").when(F.col(quality) == 0, "poor")
            .when(F.col(quality) == 1, "good"))


def tokens(text: str = "text") -> Column:
    """Lower-case words, and runs of punctuation as words of their own; none for null."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"(\p{Punct}+)", " $1 ")
    return F.array_remove(F.split(F.lower(spaced), r"[\x20\x09-\x0D]+"), "")


def softmax_regression(x: np.ndarray, y: np.ndarray, classes: int, steps: int = 300,
                       penalty: float = 1e-4) -> np.ndarray:
    """Weights of a multinomial logistic regression, by accelerated gradient steps."""
    weights = ahead = np.zeros((x.shape[1], classes), np.float32)
    truth = np.eye(classes, dtype=np.float32)[y]
    step = 2 / max(1.0, float((x ** 2).sum(axis=1).mean()))
    for i in range(steps):
        scores = x @ ahead
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        slope = x.T @ (odds / odds.sum(axis=1, keepdims=True) - truth) / len(x) + penalty * ahead
        new = ahead - step * slope
        weights, ahead = new, new + i / (i + 3) * (new - weights)
    return weights


class DomainClassifier:
    """Logistic regression over the words that tell domains apart best."""

    def __init__(self, domains: list[str], priors: list[float], words: dict[str, list[float]]):
        self.domains = domains
        self.priors = priors
        self.words = words

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, domains: list[str],
            sample_docs: int = SAMPLE_DOCS, vocabulary: int = VOCABULARY) -> "DomainClassifier":
        """Learn from about ``sample_docs`` documents that ``labels (doc_id, domain)`` names.

        Rows of other domains, or without an id or text, teach nothing.
        Without any labelled document all domains are equally likely.
        """
        named = labels.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
        total = named.count()
        draw = F.pmod(F.xxhash64("doc_id", F.lit("mixing")), F.lit(1 << 30))
        scratch = Scratch(docs.sparkSession)
        sample = scratch.table(named.where(draw <= int(min(1.0, sample_docs / max(1, total)) * (1 << 30)))
                               .dropDuplicates(["doc_id"])
                               .join(docs.where("text is not null").select("doc_id", "text"), "doc_id")
                               .dropDuplicates(["text"])
                               .select("domain", F.array_distinct(tokens()).alias("words")), "sample")
        sizes = {r["domain"]: r["n"] for r in sample.groupBy("domain").agg(F.count("*").alias("n")).collect()}
        n = np.array([sizes.get(d, 0) for d in domains], float)
        if not n.sum():
            return cls(domains, [0.0] * len(domains), {})
        seen = [F.count(F.when(F.col("domain") == d, 1)) for d in domains]
        found = F.array(*seen).cast("array<double>")
        total_seen = F.count("*")
        # How far a word's documents are from the domains' overall shares.
        skew = reduce(Column.__add__, [F.pow(c - total_seen * float(s), 2) / (total_seen * float(s))
                                       for c, s in zip(seen, n / n.sum()) if s])
        rows = (sample.select("domain", F.explode("words").alias("word")).groupBy("word")
                .agg(found.alias("seen"), skew.alias("skew"), total_seen.alias("total"))
                .where((F.col("skew") >= LEAST_SKEW)
                       & reduce(Column.__or__, [F.col("seen")[i] >= float(LEAST_SHARE * x)
                                                for i, x in enumerate(n) if x]))
                .orderBy(F.desc("skew"), "word").limit(vocabulary).collect())
        words = [r["word"] for r in rows]
        if not words:
            return cls(domains, np.log((n + 1) / (n + 1).sum()).tolist(), {})
        known = sample.select("domain", F.array_intersect("words", F.lit(words)).alias("known")).collect()
        place = {w: i for i, w in enumerate(words)}
        has = np.zeros((len(known), len(words) + 1), np.float32)
        has[:, -1] = 1
        for row, r in enumerate(known):
            has[row, [place[w] for w in r["known"]]] = 1
        weights = softmax_regression(has, np.array([domains.index(r["domain"]) for r in known]), len(domains))
        return cls(domains, weights[-1].tolist(), dict(zip(words, weights[:-1].tolist())))

    def with_posteriors(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens`` and ``posterior``, the probability of each domain in order."""
        counted = docs.withColumn("_words", tokens()).withColumn("n_tokens", F.size("_words").cast("bigint"))
        if not self.words:
            even = F.lit([1.0 / len(self.domains)] * len(self.domains))
            return counted.drop("_words").withColumn("posterior", even)
        table, slots = _places(list(self.words))
        known = F.array_intersect("_words", F.lit(sorted(self.words)))
        places = F.transform(known, lambda w: (F.pmod(F.xxhash64(w), F.lit(slots)) + 1).cast("int"))
        scores = []
        for d, prior in enumerate(self.priors):
            weights = ",".join(f"{self.words[table[i]][d]:.4g}" if i in table else "0" for i in range(slots))
            scores.append(_looked_up("_places", F.split(F.lit(weights), ",").cast("array<double>"), prior))
        return (counted.withColumn("_places", places).drop("_words")
                .withColumn("_scores", F.array(*scores)).drop("_places")
                .withColumn("_top", F.array_max("_scores"))
                .withColumn("_odds", F.transform("_scores", lambda x: F.exp(x - F.col("_top"))))
                .withColumn("_sum", F.aggregate("_odds", F.lit(0.0), lambda a, b: a + b))
                .withColumn("posterior", F.transform("_odds", lambda x: x / F.col("_sum")))
                .drop("_scores", "_top", "_odds", "_sum"))


def _places(words: list[str]) -> tuple[dict[int, str], int]:
    """A table that has a place of its own for each word's hash, and its size."""
    # Spark's hashes are signed.
    hashes = [(xxhash.xxh64_intdigest(w, 42) ^ 1 << 63) - (1 << 63) for w in words]
    slots = max(SLOTS, len(words) ** 2 // 6)
    while len(table := {h % slots: w for h, w in zip(hashes, words)}) < len(words):
        slots += 1
    return table, slots


def _looked_up(places: str, table: Column, start: float) -> Column:
    """``start`` plus the table's values at the given places."""
    return F.aggregate(places, F.lit(float(start)), lambda total, i: total + F.element_at(table, i))


def _dot(posterior: str, weights: np.ndarray) -> Column:
    return reduce(Column.__add__, [F.col(posterior)[d] * float(w) for d, w in enumerate(weights)])


def fit_rates(memberships: DataFrame, targets: list[float], most: float | None = None,
              steps: int = STEPS, tolerance: float = TOLERANCE) -> Column:
    """Rates that bring expected domain tokens to ``targets`` shares, by projected gradient.

    memberships: ``n_tokens`` and ``posterior``.  All documents start at rate 1.
    A step measures each domain's expected tokens and how domains overlap in
    documents whose rate can still change, moves all rates against the error,
    and sets those below 0 to 0 and those above ``most`` to ``most``.  The total
    is such that the domain with the largest target stays as it is.  Steps end
    when the targets are met or come no nearer.  Returns the rate as an
    expression over ``posterior``.
    """
    size = len(targets)
    rate = kept = F.lit(1.0)
    goal, nearest = None, np.inf
    for _ in range(steps):
        rated = memberships.withColumn("rate", rate)
        free = (F.col("rate") > 0) if most is None else (F.col("rate") > 0) & (F.col("rate") <= most)
        part = lambda d: F.col("n_tokens") * F.col("posterior")[d]
        row = rated.agg(*[F.sum(F.col("rate") * part(d)) for d in range(size)],
                        *[F.sum(F.when(free, part(a) * F.col("posterior")[b]))
                          for a in range(size) for b in range(size)]).first()
        if row[0] is None:
            break
        expected = np.array(row[:size], float)
        overlap = np.array([x or 0.0 for x in row[size:]], float).reshape(size, size)
        if goal is None:
            wanted = np.array(targets) / sum(targets)
            goal = wanted * expected[wanted.argmax()] / wanted.max()
        error = expected - goal
        distance = np.abs(error).max() / max(1.0, goal.sum())
        if distance >= 0.99 * nearest:
            return kept
        kept, nearest = rate, distance
        if distance <= tolerance:
            break
        move = np.linalg.lstsq(overlap, error, rcond=1e-9)[0]
        rate = F.greatest(F.lit(0.0), rate - _dot("posterior", move))
        if most is not None:
            rate = F.least(F.lit(float(most)), rate)
    return kept


def mixture(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS,
            most: float | None = None, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """A sampling rate for every document.

    docs: ``doc_id`` and ``text``; labels: ``doc_id`` and ``domain``; other columns are
    ignored.  Returns ``doc_id, n_tokens, posterior, rate, copies``: ``copies`` is the
    rate rounded up or down by a hash of the doc_id, so it averages to the rate.
    Null and empty texts have no tokens and a rate like others of their
    posterior.  Without labels all domains are equally likely.
    """
    domains = list(targets)
    classifier = DomainClassifier.fit(docs, labels, domains, sample_docs)
    scratch = Scratch(docs.sparkSession)
    own = classifier.with_posteriors(docs.select(F.col("doc_id").cast("bigint"), "text")).drop("text")
    own = scratch.table(own, "memberships")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return (own.withColumn("rate", fit_rates(own, list(targets.values()), most))
            .withColumn("copies", F.floor(F.col("rate") + draw).cast("int")))


def mixed(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS,
          most: float | None = 1.0) -> DataFrame:
    """The documents as often as their rate asks, with all columns.

    With ``most`` at 1 none is repeated.  Rows that repeat a doc_id are kept or
    left out together; rows without one are kept once.
    """
    rates = (mixture(docs.where("doc_id is not null"), labels, targets, most)
             .groupBy("doc_id").agg(F.max("copies").alias("_copies")))
    return (docs.join(rates, "doc_id", "left")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1)))))
            .select(docs.columns))
