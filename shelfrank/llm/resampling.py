"""Resampling of documents towards the distribution of a target corpus.

Texts become bags of hashed word runs.  A bucket that is more frequent in the
target than in the documents gains, and a document weighs as much as its
buckets gain on average.  Adding Gumbel noise to the weights and taking the
highest sums draws documents without replacement in proportion to their
importance (Data Selection via Importance Resampling, Xie et al. 2023).

A text is split once; the bucket numbers of its word runs are written down and
both the counts and the weights come from them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from shelfrank.llm.positions import numbered
from shelfrank.llm.scratch import Scratch

#: Letters a to z, digits, and every character outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same as a table: all other characters become spaces.
SPACED = "".join(c if c.islower() or c.isdigit() else " " for c in map(chr, range(128)))
#: White space outside ASCII belongs to words, but str.split() would cut there.
SPACE_IN_WORDS = re.compile(r"[^\S\x00-\x7F]")
BUCKETS = 10_000
#: Characters that are split at once, so that a very long text needs no long list of words.
PIECE_CHARS = 1 << 18

BAGS = "doc_id bigint, n_words bigint, n_features bigint, buckets binary"


def word_lists(text: str, split: Split) -> Iterator[list[str]]:
    """The words of ``text`` in lower case, piece by piece."""
    text, start = text.encode().lower().decode(), 0
    while start < len(text):
        # Pieces end at a space, where no word goes on.
        end = text.find(" ", start + PIECE_CHARS)
        end = len(text) if end < 0 else end
        piece = text[start:end]
        yield ([word for word, _ in split.pre_tokenize_str(piece)] if SPACE_IN_WORDS.search(piece)
               else piece.translate(SPACED).split())
        start = end


def word_runs(last: list[str], new: list[str], most_words: int) -> Iterator[str]:
    """All runs of 1 to ``most_words`` words that end in ``new``, which follows ``last``, joined by one space."""
    yield from new
    words = last + new
    for size in range(2, most_words + 1):
        for first in range(max(0, len(last) - size + 1), len(words) - size + 1):
            yield " ".join(words[first:first + size])


def bags(docs: DataFrame, buckets: int = BUCKETS, most_words: int = 1) -> DataFrame:
    """Each document's words and word runs, with the bucket of every run as packed 32-bit integers."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Split(Regex(WORD), "removed", invert=True)
        for batch in batches:
            words, found = [], []
            for text in batch.column("text"):
                last, parts, count = [], [], 0
                for new in word_lists(text.as_py() or "", split):
                    runs = map(str.encode, word_runs(last, new, most_words))
                    parts.append(np.fromiter(map(crc32, runs), "<u4") % np.uint32(buckets))
                    last = (last + new)[-most_words + 1:] if most_words > 1 else []
                    count += len(new)
                words.append(count)
                found.append(b"".join(p.tobytes() for p in parts))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(words, pa.int64()),
                "n_features": pa.array([len(own) // 4 for own in found], pa.int64()),
                "buckets": pa.array(found, pa.binary())})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(scan, BAGS)


def bucket_counts(found: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all bags; one row per bucket and task is added up."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for own in batch.column("buckets"):
                total += np.bincount(np.frombuffer(own.as_py(), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used, pa.int64()), "n": pa.array(total[used])})

    total = np.zeros(buckets, np.int64)
    for row in (found.select("buckets").mapInArrow(count, "bucket bigint, n bigint")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        total[row["bucket"]] = row["n"]
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between each bucket's smoothed shares, rounded down."""
    size = float(len(source))
    all_source, all_target = float(source.sum()) + size, float(target.sum()) + size
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(found: DataFrame, gain: np.ndarray) -> DataFrame:
    """The mean gain of each document's word runs, rounded down; 0 without any."""
    shared = found.sparkSession.sparkContext.broadcast(gain)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(x.as_py(), "<u4") for x in batch.column("buckets")]
            mean = [int(shared.value[x].sum()) // len(x) if len(x) else 0 for x in own]
            yield pa.record_batch([*batch.columns[:3], pa.array(mean, pa.int64())],
                                  ["doc_id", "n_words", "n_features", "weight"])

    return found.mapInArrow(scan, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def ranked(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, least_words: int = 20,
           buckets: int = BUCKETS, most_words: int = 1) -> DataFrame:
    """Draw ``percent`` of the documents so that together they resemble ``target``.

    docs: ``doc_id`` and ``text``; target: ``text``; other columns are ignored.
    Returns ``doc_id, n_features, weight, score, rank`` for every row, where
    ``rank`` counts the drawn documents from 1 and is null for the others.
    Documents of fewer than ``least_words`` words are never drawn.  Null and
    empty texts have no words and weight 0.  A row without a doc_id takes part
    like any other and comes first among equal scores; rows that repeat a doc_id
    are ranked each for itself.  Without documents there are no rows; without a
    target all buckets count as equally frequent there.
    """
    scratch = Scratch(docs.sparkSession)
    found = scratch.table(bags(docs, buckets, most_words), "bags")
    wanted = bucket_counts(bags(target.select(F.lit(None).alias("doc_id"), "text"), buckets, most_words), buckets)
    weighed = weigh(found, gains(bucket_counts(found, buckets), wanted))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("bigint")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((draw + F.lit(0.5)) / F.lit(4294967296.0))))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("_long", F.col("n_words") >= least_words)
    total = found.where(F.col("n_words") >= least_words).count()
    placed = numbered(scored, [F.desc("_long"), F.desc("score"), F.asc("doc_id"), F.asc("n_features")], scratch)
    rank = F.when(F.col("position") < percent * total // 100, F.col("position") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def drawn(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that ``ranked`` draws, as they are; rows without a doc_id are left out."""
    chosen = ranked(docs, target, **settings).where("rank is not null").select("doc_id").distinct()
    return docs.join(chosen, "doc_id", "left_semi")
