"""Find short benchmark items inside long documents and drop those documents.

An item is contained in a document when at least ``threshold`` of the item's
distinct five-word shingles occur in the document.  Comparing whole documents
by MinHash would miss this: a 40-word item is a thousandth of a long document.
So items are partitioned by size, and for each size class the document is cut
into blocks a little shorter than the items of that class.  Blocks and item are
then of comparable size, and their MinHash values meet often enough to find
every candidate; the exact share of shingles in the whole document decides.
Items of fewer than five words are looked up among all runs of as many words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.words import (ALPHANUMERIC, LOWERCASE, find_words, hash_spans, hash_windows,
                                 scramble, text_pieces)

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: MinHash functions.  Three blocks have at most three times the item's shingles, so one
#: function finds a contained item with a chance of 0.25 at least; all 40 miss one in 100,000.
HASH_FUNCTIONS = 40
#: Bytes of item text whose signatures are sent to the executors at once.
ITEM_BLOCK_BYTES = 16 << 20

PAIRS = "doc_id bigint, item_id bigint, containment double"


def shingles(texts: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Hashes of each text's word shingles, and where each text's begin.

    Words are runs of letters and digits, compared without ASCII case.  A text
    with fewer words than a shingle has none.
    """
    for rows, data, offsets in text_pieces(texts):
        data = LOWERCASE[data]
        starts, ends, firsts = find_words(data, offsets, ALPHANUMERIC)
        words = hash_spans(data, starts, ends)
        at, hashes = hash_windows(words, firsts, size)
        yield rows, hashes, np.searchsorted(at, firsts)


def _seeds(n: int) -> np.ndarray:
    return scramble(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


class ItemIndex:
    """Size-partitioned MinHash signatures and exact shingle sets of some items.

    Size class c holds the items of 2**(c-1)+1 to 2**c shingles.  Items with fewer
    words than a shingle are kept apart, by their number of words and their hash.
    """

    def __init__(self, items: pa.RecordBatch, size: int, functions: int):
        self.ids: list[int] = []
        self.sets: list[np.ndarray] = []
        for rows, hashes, begins in shingles(items, size):
            for i, item in enumerate(rows.column("item_id").to_pylist()):
                own = np.unique(hashes[begins[i]:begins[i + 1]])
                if item is not None and len(own):
                    self.ids.append(item)
                    self.sets.append(own)
        self.short: dict[int, dict[int, list[int]]] = {}
        for words in range(1, size):
            for rows, hashes, begins in shingles(items, words):
                for i in np.flatnonzero(np.diff(begins) == 1):
                    if (item := rows.column("item_id")[int(i)].as_py()) is not None:
                        self.short.setdefault(words, {}).setdefault(int(hashes[begins[i]]), []).append(item)
        self.seeds = _seeds(functions)
        by_class = defaultdict(list)
        for k, own in enumerate(self.sets):
            by_class[int(len(own) - 1).bit_length()].append(k)
        self.classes = {}
        for c, members in sorted(by_class.items()):
            signatures = np.array([[(self.sets[k] * s).min() for k in members] for s in self.seeds])
            order = np.argsort(signatures, axis=1, kind="stable")
            signatures = np.take_along_axis(signatures, order, 1)
            # Most blocks match nothing; their low bits tell without a search.
            size = 1 << (10 + len(members).bit_length())
            occur = np.zeros((functions, size), bool)
            occur[np.arange(functions)[:, None], signatures & np.uint64(size - 1)] = True
            self.classes[c] = (signatures, np.array(members)[order], occur)

    def candidates(self, hashes: np.ndarray, begins: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs in which a stretch of the text and the item share a MinHash value.

        For class c a text is cut into blocks of 2**(c-1) shingles, fewer than
        any of its items has.  A contained item lies in three blocks at most.
        """
        found: set[tuple[int, int]] = set()
        counts = np.diff(begins)
        texts = np.flatnonzero(counts)
        if not len(texts) or not self.classes:
            return found
        widths = {c: max(1, (1 << c) // 2) for c in self.classes}
        least = min(widths.values())
        fine, nth = _blocks(counts[texts], least)
        cuts = begins[texts][fine] + nth * least
        # One row for each place in a block; short last blocks repeat their last shingle.
        placed = hashes[np.minimum(cuts + np.arange(least)[:, None], begins[texts + 1][fine] - 1)]
        # Blocks of larger classes are runs of the smallest blocks of the same text.
        runs = {c: np.flatnonzero(nth % (w // least) == 0) for c, w in widths.items()}
        product = np.empty_like(placed)
        for f, seed in enumerate(self.seeds):
            lowest = np.multiply(placed, seed, out=product).min(axis=0)
            for c, (signatures, members, occur) in self.classes.items():
                low = np.minimum.reduceat(lowest, runs[c]) if widths[c] > least else lowest
                met = np.flatnonzero(occur[f][low & np.uint64(occur.shape[1] - 1)])
                first, last = (np.searchsorted(signatures[f], low[met], side)
                               for side in ("left", "right"))
                for i in np.flatnonzero(first < last):
                    text = int(texts[fine[runs[c][met[i]]]])
                    found.update((text, int(k)) for k in members[f][first[i]:last[i]])
        return found

    def contained(self, hashes: np.ndarray, begins: np.ndarray, threshold: float
                  ) -> list[tuple[int, int, float]]:
        """(text, item id, share of the item's shingles in the text) from ``threshold`` up."""
        found = []
        by_text = defaultdict(list)
        for text, item in self.candidates(hashes, begins):
            by_text[text].append(item)
        for text, items in sorted(by_text.items()):
            own = np.unique(hashes[begins[text]:begins[text + 1]])
            for k in sorted(items):
                share = float(np.isin(self.sets[k], own, assume_unique=True).mean())
                if share >= threshold:
                    found.append((text, self.ids[k], share))
        return found


    def short_contained(self, hashes: np.ndarray, begins: np.ndarray, words: int) -> list[tuple[int, int, float]]:
        """(text, item id, 1) for the items of ``words`` words, given the texts' shingles of that size."""
        known = self.short[words]
        met = np.flatnonzero(np.isin(hashes, np.array(list(known), np.uint64)))
        texts = np.searchsorted(begins, met, "right") - 1
        return sorted({(int(text), item, 1.0) for text, at in zip(texts, met) for item in known[int(hashes[at])]})


def _blocks(counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For blocks of ``width`` entries: the run each lies in, and its number there."""
    blocks = -(-counts // width)
    owner = np.repeat(np.arange(len(counts)), blocks)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)


def _item_blocks(items: DataFrame, limit: int) -> Iterator[pa.Table]:
    """The items in blocks of about ``limit`` bytes of text, whatever the table's size."""
    sized = items.select(F.col("item_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    total = sized.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // limit) + 1
    for block in range(blocks):
        part = sized if blocks == 1 else sized.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield part.toArrow()


def contaminated_pairs(docs: DataFrame, items: DataFrame, threshold: float = CONTAINMENT,
                       shingle_words: int = SHINGLE_WORDS, functions: int = HASH_FUNCTIONS,
                       block_bytes: int = ITEM_BLOCK_BYTES) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    docs: ``doc_id`` and ``text``; items: ``item_id`` and ``text``; other
    columns are ignored.  Returns ``doc_id, item_id, containment`` with one row
    per pair.  Null and empty texts,
    null item ids and tables without rows give no pairs.  The items go to the
    executors in blocks of bounded size, each of which is searched in one scan
    of the documents; documents are not shuffled.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    found = None

    def listed(rows: pa.RecordBatch, hits: list[tuple[int, int, float]]) -> Iterator[pa.RecordBatch]:
        if hits:
            text, item, share = zip(*hits)
            yield pa.record_batch({"doc_id": rows.column("doc_id").take(pa.array(text)),
                                   "item_id": pa.array(item, pa.int64()),
                                   "containment": pa.array(share, pa.float64())})

    for items_part in _item_blocks(items, block_bytes):
        if not items_part.num_rows and found is not None:
            continue
        index = ItemIndex(items_part.combine_chunks().to_batches()[0], shingle_words, functions) \
            if items_part.num_rows else None
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches if items else ():
                for rows, hashes, begins in shingles(batch, shingle_words):
                    yield from listed(rows, items.contained(hashes, begins, threshold))
                for words in items.short:
                    for rows, hashes, begins in shingles(batch, words):
                        yield from listed(rows, items.short_contained(hashes, begins, words))

        part = texts.mapInArrow(search, PAIRS)
        found = part if found is None else found.unionByName(part)
    return found.dropDuplicates(["doc_id", "item_id"])


def without_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that contain none of the items; all columns are kept.

    A document without an id is kept: it cannot be told apart from others.
    """
    found = contaminated_pairs(docs, items, **options)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
