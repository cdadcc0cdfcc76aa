"""Token ids of a corpus as compressed binary blocks that can be read by document.

Ids are stored in the smallest unsigned width that holds the vocabulary.  Each
document is compressed on its own against one zstandard dictionary trained on
serialized ids, so short documents compress well and one document can be read
without its neighbours.  A block is a run of documents in ascending doc_id
order: their frames back to back, with the offset of each.

A dataset is a folder of Parquet tables, written and read by Spark wherever
the folder lies:

- ``dictionary``: ``hash, data, width, end_id``, one row.
- ``blocks``: ``part, block, first_id, last_id, dictionary_hash`` and, aligned,
  ``doc_ids, offsets, lengths`` of the frames in ``frames``; ``start`` counts the
  ids of the part before the block.
- ``parts``: ``part, start``, where ``start`` counts all ids of the parts before.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer


#: Documents whose ids the compression dictionary is trained on, and bytes taken of each.
SAMPLE_DOCS = 2000
SAMPLE_BYTES = 4096
DICTIONARY_BYTES = 64 << 10
#: A block is closed when its frames reach this size.
BLOCK_BYTES = 1 << 20
#: Words, and pieces of words, whose ids a Python worker remembers.
REMEMBERED = 400_000
#: Letters below this one have a single form, and their case does not depend on their neighbours.
PLAIN_BELOW = "\u0250"

BLOCKS = ("part int, block int, first_id bigint, last_id bigint, start bigint, tokens bigint, "
          "dictionary_hash string, doc_ids array<bigint>, offsets array<bigint>, "
          "lengths array<bigint>, frames binary")
_BLOCK_TYPES = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()),
    ("start", pa.int64()), ("tokens", pa.int64()), ("dictionary_hash", pa.string()),
    ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("frames", pa.binary())])


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words and their pieces.

    Usable for tokenizers that split on white space first; a word then has the
    same ids anywhere.  If the tokenizer splits words further by one pattern,
    its pieces are remembered too, so ``that`` and ``that,`` are encoded once.
    """

    _open: dict[str, "WordEncoder"] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        setup = json.loads(self.tokenizer.to_str())
        split = (setup["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        self.pattern = (regex.compile(split["pattern"]["Regex"])
                        if split.get("type") == "Split" and split["invert"]
                        and split["behavior"] == "Removed" and "Regex" in split["pattern"] else None)
        self.lowers = {"type": "Lowercase"} in (setup["normalizer"] or {}).get("normalizers", [])
        self.special = regex.compile("|".join(
            regex.escape(t["content"]) for t in setup["added_tokens"]) or "(?!)")

    @classmethod
    def of(cls, path: str) -> "WordEncoder":
        """The worker's encoder for a tokenizer file, opened once."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def serialize(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def _split(self, words: list[str]) -> list[list[str]]:
        """Each word's pieces, or the word itself where its normal form is not plain."""
        if not self.pattern:
            return [[word] for word in words]
        pieces, lowers = self.pattern.findall, self.lowers
        # Special tokens are rare: look for them in all words at once.
        special = self.special.search if self.special.search("\n".join(words)) else lambda word: None
        return [pieces(word.lower() if lowers else word)
                if (word.isascii() or max(word) < PLAIN_BELOW) and not special(word) else [word] for word in words]

    def _learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        split = self._split([w.decode() for w in words])
        new = list(set(chain.from_iterable(split)).difference(self.pieces))
        self.pieces.update(zip(new, (self.serialize(e.ids) for e in self.tokenizer.encode_batch_fast(
            new, add_special_tokens=False))))
        ids = self.pieces.__getitem__
        found = {w: b"".join(map(ids, own)) for w, own in zip(words, split)}
        _forget(self.pieces, new)
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The serialized ids of each text."""
        words = [t.encode().split() for t in texts]
        found = self._learn(list(set().union(*words).difference(self.words)))
        self.words.update(found)
        ids = self.words.__getitem__
        encoded = [b"".join(map(ids, own)) for own in words]
        _forget(self.words, found)
        return encoded


def _forget(known: dict, new: Iterable) -> None:
    """Take the newest entries out again once there are enough; the frequent ones came first."""
    if len(known) > REMEMBERED:
        for entry in new:
            del known[entry]


def _texts(batch: pa.RecordBatch, limit: int = 1 << 20) -> Iterator[tuple[list[int], list[str]]]:
    """doc_ids and texts in runs of about ``limit`` characters; null is empty."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
        text = text.as_py() or ""
        ids.append(doc_id)
        texts.append(text)
        size += len(text)
        if size >= limit:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def train_dictionary(docs: DataFrame, tokenizer_file: str, sample_docs: int = SAMPLE_DOCS) -> bytes:
    """A zstandard dictionary for serialized ids, from a sample of bounded size.

    Takes the ``sample_docs`` documents with the lowest hashed doc_id and up to
    ``SAMPLE_BYTES`` of the ids of each.  Empty if they are too few to train on.
    """
    sample = (docs.select("doc_id", F.substring("text", 1, SAMPLE_BYTES).alias("text"))
              .orderBy(F.xxhash64("doc_id"), "text").limit(sample_docs).toArrow())
    encoder = WordEncoder.of(tokenizer_file)
    ids = encoder.encode([t or "" for t in sample.column("text").to_pylist()])
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [x[:SAMPLE_BYTES] for x in ids if x]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1,
                 sample_docs: int = SAMPLE_DOCS, block_bytes: int = BLOCK_BYTES) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending doc_id order.

    docs: ``doc_id`` and ``text``; other columns are ignored.  Each document
    ends with ``end_id``; a null or empty text has no other id.  Rows without a
    doc_id come first; rows that repeat one stay, in the order of their texts.
    An empty table gives a dataset without blocks.
    """
    spark = docs.sparkSession
    own = docs.select(F.col("doc_id").cast("bigint"), "text")
    dictionary = train_dictionary(own, tokenizer_file, sample_docs)
    name = f"{xxhash.xxh64_intdigest(dictionary):016x}"
    width = WordEncoder.of(tokenizer_file).width
    spark.createDataFrame([(name, bytearray(dictionary), width, end_id)],
                          "hash string, data binary, width int, end_id int"
                          ).coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast(dictionary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer_file)
        end = encoder.serialize([end_id])
        compress = _compressor(shared.value).compress
        part, block, start = TaskContext.get().partitionId(), 0, 0
        ids: list[int] = []
        frames: list[bytes] = []
        tokens = size = 0

        def close() -> pa.RecordBatch:
            lengths = [len(f) for f in frames]
            row = [part, block, ids[0], ids[-1], start, tokens, name, ids,
                   [0, *accumulate(lengths)][:-1], lengths, b"".join(frames)]
            return pa.record_batch([pa.array([x], f.type) for x, f in zip(row, _BLOCK_TYPES)],
                                   schema=_BLOCK_TYPES)

        for batch in batches:
            for doc_ids, texts in _texts(batch):
                for doc_id, data in zip(doc_ids, encoder.encode(texts)):
                    data += end
                    ids.append(doc_id)
                    frames.append(compress(data))
                    tokens += len(data) // encoder.width
                    size += len(frames[-1])
                    if size >= block_bytes:
                        yield close()
                        block, start = block + 1, start + tokens
                        ids, frames, tokens, size = [], [], 0, 0
        if ids:
            yield close()

    (own.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(pack, BLOCKS).write.parquet(f"{path}/blocks"))
    # One row per written partition: their number is the job's, not the corpus's.
    sums = (spark.read.parquet(f"{path}/blocks").groupBy("part")
            .agg(F.sum("tokens").alias("tokens")).orderBy("part").collect())
    starts = [0, *accumulate(r["tokens"] for r in sums)]
    spark.createDataFrame([(r["part"], s) for r, s in zip(sums, starts)], "part int, start bigint"
                          ).coalesce(1).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents of a dataset: ``doc_id, start, n_tokens, ids_crc32, ids``.

    ``start`` counts all ids before the document, ``ids`` holds its own as
    little-endian unsigned 32-bit integers and ``ids_crc32`` their checksum.  With
    ``doc_ids`` only the blocks that may hold them are read, and of those only
    the frames asked for are decompressed.
    """
    (name, dictionary, width), = spark.read.parquet(f"{path}/dictionary").select(
        "hash", "data", "width").collect()
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        blocks = blocks.where(F.exists(F.array(*map(F.lit, sorted(wanted))),
                                       lambda x: x.between(F.col("first_id"), F.col("last_id")))
                              if wanted else F.lit(False))
    # A wanted document's place follows from the lengths of those before it in its block.
    shared = spark.sparkContext.broadcast(bytes(dictionary))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = zstandard.ZstdCompressionDict(shared.value) if shared.value else None
        decompress = zstandard.ZstdDecompressor(dict_data=data).decompress
        for batch in batches:
            for row in range(batch.num_rows):
                block = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                if block["dictionary_hash"] != name:
                    raise ValueError(f"block was written with dictionary {block['dictionary_hash']}, not {name}")
                frames, start, found = memoryview(block["frames"]), block["start"], []
                for doc_id, offset, length in zip(block["doc_ids"], block["offsets"], block["lengths"]):
                    frame = frames[offset:offset + length]
                    if wanted is None or doc_id in wanted:
                        ids = np.frombuffer(decompress(frame), f"<u{width}").astype("<u4").tobytes()
                        found.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), ids))
                        count = len(ids) // 4
                    else:
                        count = zstandard.frame_content_size(frame) // width
                    start += count
                columns = list(zip(*found)) or [()] * 5
                yield pa.record_batch(
                    [pa.array([block["part"]] * len(found), pa.int32()),
                     *(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                    ["part", "doc_id", "within", "n_tokens", "ids_crc32", "ids"])

    parts = spark.read.schema("part int, start bigint").parquet(f"{path}/parts")
    return (blocks.select("part", "start", "dictionary_hash", "doc_ids", "offsets", "lengths", "frames")
            .mapInArrow(unpack, "part int, doc_id bigint, within bigint, n_tokens bigint, "
                                "ids_crc32 bigint, ids binary")
            .join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("start") + F.col("within")).alias("start"),
                    "n_tokens", "ids_crc32", "ids"))
