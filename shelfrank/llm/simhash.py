"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set when more than half of the document's word shingles
have it set in their hash, so similar texts get fingerprints that differ in few
bits.  Fingerprints within ``radius`` bits agree in whole on some of the bands
they are cut into; those that share bands are compared bit-sliced: bit i of 64
fingerprints lies in one machine word, and a few bitwise operations advance 64
difference counts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.components import connected_components
from shelfrank.llm.scratch import Scratch
from shelfrank.llm.words import LOWERCASE

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
#: Bands that must agree beyond the radius.  Three of five bands fix 38 of 64 bits.
SHARED_BANDS = 3
#: Fingerprints of one key that are compared in one task; more are dealt out in pairs of parts.
PART = 8192
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16

ONES = np.uint64(0xFFFFFFFFFFFFFFFF)
TO_LOWER = LOWERCASE.tobytes()


def fingerprint(text: str | None, size: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> int:
    """The 64-bit SimHash of a text; 0 without words."""
    words = (text or "").encode().translate(TO_LOWER).split()
    if not words:
        return 0
    size = min(size, len(words))
    digest = xxhash.xxh64_intdigest
    total = len(words) - size + 1
    counts = np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        end = min(total, start + CHUNK)
        runs = [words[start + k:end + k] for k in range(size)]
        hashes = np.fromiter((digest(s, seed) for s in map(b" ".join, zip(*runs))),
                             np.uint64, end - start)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, size: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of each text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), size, seed) for t in batch.column("text")),
                                 np.uint64, batch.num_rows)
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "fingerprint": pa.array(prints.view(np.int64))})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        scan, "doc_id bigint, fingerprint bigint")


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit i of 64 values in a row in one word: 64 rows of ceil(n / 64) words."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    packed = np.packbits(bits, axis=1, bitorder="little")
    return np.ascontiguousarray(packed.transpose(2, 0, 1)).view(np.uint64)[:, :, 0]


def within_radius(queries: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """For each query and its own block of 64 values: a mask of those within ``radius`` bits.

    planes: 64 rows with one word per query.  Counters are kept as bit slices
    and stop at the first power of two above the radius; a block is left as
    soon as all of its counts have passed the radius.
    """
    width = radius.bit_length()
    result = np.zeros(len(queries), np.uint64)
    live = np.arange(len(queries))
    slices = np.zeros((width, len(queries)), np.uint64)
    past = np.zeros(len(queries), np.uint64)
    for bit in range(64):
        wanted = np.where((queries[live] >> np.uint64(bit)) & np.uint64(1), ONES, np.uint64(0))
        carry = planes[bit, live] ^ wanted
        for s in slices:
            s ^= carry
            carry &= ~s
        past |= carry
        if bit % 8 == 7 and bit < 63:
            keep = _over(slices, past, radius) != ONES
            if keep.mean() < 0.7:
                live, slices, past = live[keep], slices[:, keep], past[keep]
                if not len(live):
                    return result
    result[live] = ~_over(slices, past, radius)
    return result


def _over(slices: np.ndarray, past: np.ndarray, radius: int) -> np.ndarray:
    """Mask of the counts above the radius."""
    above, equal = past.copy(), ~past
    for i in reversed(range(len(slices))):
        if radius >> i & 1:
            equal &= slices[i]
        else:
            above |= equal & slices[i]
            equal &= ~slices[i]
    return above


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i] for all i; a group's label is its lowest member."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := labels[labels], labels):
            labels[:] = up


def link_groups(keys: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Link values within ``radius`` bits that share a key; keys are in order.

    Returns (value, representative) pairs: as few as hold each group together.
    """
    n = len(values)
    if n < 2:
        return values[:0], values[:0]
    planes = _planes(values)
    ends = np.searchsorted(keys, keys, "right")
    labels = np.arange(n)
    rows, block = np.arange(n), np.arange(n) // 64
    while len(rows):
        for part in np.array_split(np.arange(len(rows)), -(-len(rows) // CHUNK)):
            masks = within_radius(values[rows[part]], planes[:, block[part]], radius)
            hit = np.flatnonzero(masks)
            bits = np.unpackbits(masks[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            which, bit = np.nonzero(bits)
            a, b = rows[part][hit][which], block[part][hit][which] * 64 + bit
            real = (b > a) & (b < n)
            _merge(labels, a[real], b[real])
        more = (block + 1) * 64 < ends[rows]
        rows, block = rows[more], block[more] + 1
    joined = np.flatnonzero(labels != np.arange(n))
    return values[joined], values[labels[joined]]


def _band_keys(radius: int, shared: int) -> list[int]:
    """Bit masks of ``shared`` out of ``radius + shared`` bands."""
    count = radius + shared
    edges = [64 * i // count for i in range(count + 1)]
    bands = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(some) for some in combinations(bands, shared)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, shared: int = SHARED_BANDS,
                      part: int = PART) -> DataFrame:
    """Links between distinct fingerprints that differ in ``radius`` bits or fewer.

    Returns ``a, b``: enough pairs to hold all that are linked together, not
    every pair.  Two such fingerprints agree on ``shared`` of ``radius + shared``
    bands, so only those that do are compared.  A key with more fingerprints
    than ``part`` is dealt out as pairs of parts, which together hold all pairs.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("band"), F.lit(_signed(m)).alias("mask"))
                      for i, m in enumerate(_band_keys(radius, shared))])
    keyed = (prints.select("fingerprint", F.explode(masks).alias("m"))
             .select(F.xxhash64("m.band", F.col("fingerprint").bitwiseAND(F.col("m.mask"))).alias("key"),
                     "fingerprint"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / part).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    dealt = (keyed.join(sizes, "key")
             .select("key", "fingerprint", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
             .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"),
                     "fingerprint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = np.stack([batch.column(c).to_numpy().view(np.uint64) for c in range(2)])
            held = new if held is None else np.concatenate([held, new], axis=1)
            # The last key may go on in the next batch.
            cut = int(np.searchsorted(held[0].view(np.int64), held[0, -1].view(np.int64)))
            yield _links(held[:, :cut], radius)
            held = held[:, cut:]
        if held is not None:
            yield _links(held, radius)

    return (dealt.repartition("key").sortWithinPartitions("key")
            .mapInArrow(compare, "a bigint, b bigint"))


def _links(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    a, b = link_groups(rows[0].view(np.int64), np.ascontiguousarray(rows[1]), radius)
    return pa.record_batch({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    docs: ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id of the group.  Texts that are null,
    empty or without words have fingerprint 0 and are linked like any other.
    Repeated rows fall into one group.
    """
    scratch = Scratch(docs.sparkSession)
    own = scratch.table(with_fingerprint(docs, size), "fingerprints")
    prints = scratch.table(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    groups = connected_components(fingerprint_links(prints, radius), scratch)
    named = (prints.join(groups, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    lowest = scratch.table(named.groupBy("component").agg(F.min("first").alias("component_id")), "lowest")
    # Written first, so that Spark can split the join where a fingerprint is frequent.
    labels = scratch.table(named.join(lowest, "component").select("fingerprint", "component_id"), "labels")
    return (own.join(labels, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def without_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The first document of each group of near-duplicates, with all columns.

    Rows that repeat a doc_id are reduced to one; rows without one are kept.
    """
    groups = near_duplicates(docs.where("doc_id is not null"), size, radius)
    marked = groups.groupBy("doc_id").agg(F.min("component_id").alias("_first"), F.count("*").alias("_rows"))
    marked = Scratch(docs.sparkSession).table(marked.where("_first != doc_id or _rows > 1"), "marked")
    again = marked.where("_first = doc_id").select("doc_id")
    # Only rows that repeat a doc_id are compared with each other.
    once = docs.join(marked.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    return once.unionByName(docs.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
