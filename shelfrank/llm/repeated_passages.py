"""Remove passages that already occur in an earlier document.

Comparing all windows of 50 words of all texts would shuffle one row per word.
Lengths are doubled instead: first windows of half the length are compared, and
only where one of them occurs in another document is it extended to the full
length.  Of the half windows inside a full window, the one with the smallest
hash stands for all: equal windows have equal smallest hashes, and neighbours
mostly share theirs, so about one half window in 13 is compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.scratch import Scratch
from shelfrank.llm.words import VISIBLE, find_words, hash_spans, hash_windows, text_pieces

WINDOW_WORDS = 50

RESULT = "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    least, span = values, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = width - span
    return np.minimum(least[:-rest], least[rest:]) if rest else least


def windows(batch: pa.RecordBatch, size: int) -> Iterator[tuple]:
    """Rows, first words, and each full window's position, smallest half and own hash."""
    half = -(-size // 2)
    for rows, data, offsets in text_pieces(batch):
        starts, ends, firsts = find_words(data, offsets, VISIBLE)
        words = hash_spans(data, starts, ends)
        at, whole = hash_windows(words, firsts, size)
        if not len(at):
            continue
        halves = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
        place, hashes = hash_windows(words, firsts, half)
        halves[place] = hashes
        yield rows, firsts, at, _sliding_least(halves, size - half + 1)[at], whole


def _smallest_halves(docs: DataFrame, size: int) -> DataFrame:
    """The different half windows that stand for the windows of each document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, firsts, at, least, _ in windows(batch, size):
                ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
                owner = np.searchsorted(firsts, at, "right") - 1
                # Equal neighbours go first; what is left of a document's repeats does no harm.
                new = np.ones(len(at), bool)
                new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
                yield pa.record_batch({"half": pa.array(least[new].view(np.int64)),
                                       "doc_id": pa.array(ids[owner[new]], pa.int64())})

    return docs.mapInArrow(scan, "half bigint, doc_id bigint")


def _surviving_windows(docs: DataFrame, size: int) -> DataFrame:
    """Full windows around the repeated ``halves`` of each document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, firsts, at, least, whole in windows(batch, size):
                ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
                cuts = np.searchsorted(at, firsts)
                for i, halves in enumerate(rows.column("halves")):
                    own = slice(cuts[i], cuts[i + 1])
                    known = np.asarray(halves.values).view(np.uint64)
                    hit = np.flatnonzero(np.isin(least[own], known))
                    yield pa.record_batch({
                        "window": pa.array(whole[own][hit].view(np.int64)),
                        "doc_id": pa.array(np.full(len(hit), ids[i]), pa.int64()),
                        "place": pa.array((at[own][hit] - firsts[i]).astype(np.int32))})

    return docs.mapInArrow(scan, "window bigint, doc_id bigint, place int")


def _cut(docs: DataFrame, size: int) -> DataFrame:
    """Leave out the words of the windows that start at ``places``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, places in zip(*(batch.column(c) for c in ("doc_id", "text", "places"))):
                words = (text.as_py() or "").encode().split()
                total = len(words)
                if places.is_valid:
                    depth = np.zeros(total + 1, np.int64)
                    begins = np.asarray(places.values)
                    begins = begins[begins + size <= total]
                    np.add.at(depth, begins, 1)
                    np.add.at(depth, begins + size, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                out.append((doc_id.as_py(), total, total - len(words), b" ".join(words).decode()))
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                    ["doc_id", "n_words", "n_removed", "kept_text"])

    return docs.mapInArrow(scan, RESULT)


def without_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word in a window of ``size`` words that also starts in an earlier document.

    docs: ``doc_id`` and ``text``; other columns are ignored.  Earlier means a
    smaller doc_id; windows are compared as they stand in the input.  Words lie
    between spaces and control characters 9 to 13.  Returns ``doc_id, n_words,
    n_removed, kept_text``, the kept words joined by one space.  Null and empty
    texts have no words.  Rows without a doc_id lose nothing and take nothing;
    equal rows are treated alike.  Different texts must not share a doc_id.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    known = texts.where("doc_id is not null and text is not null")
    halves = scratch.table(_smallest_halves(known, size), "halves")
    repeated = (halves.groupBy("half").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                .where("first < last").select("half"))
    candidates = (halves.join(repeated, "half").groupBy("doc_id")
                  .agg(F.collect_set("half").alias("halves")))
    found = scratch.table(_surviving_windows(known.join(candidates, "doc_id"), size), "windows")
    scratch.drop("halves")
    # Written on its own, so that Spark can split the join of a window with very many documents.
    first = scratch.table(
        found.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last").select("window", "first"), "firsts")
    places = scratch.table(found.join(first, "window").where("first < doc_id").groupBy("doc_id")
                           .agg(F.collect_set("place").alias("places")), "places")
    scratch.drop("windows")
    scratch.drop("firsts")
    return _cut(texts.join(places, "doc_id", "left"), size)
