"""Word and word-window hashes of whole Arrow text columns, in numpy.

A text column is one byte buffer with offsets, so words are found and hashed
for many documents at once instead of one Python string at a time.  Hashes are
64 bits wide: a polynomial over the bytes of a word (or over the word hashes
of a window) read from one running sum, then scrambled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; the arrays of one piece take about 100 times as much.
PIECE_BYTES = 1 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xD6E8FEB86659FD93 | 1

_every_byte = np.arange(256)
#: Anything but a space and the control characters 9 to 13.
VISIBLE = ~np.isin(_every_byte, [0x20, *range(0x09, 0x0E)])
#: ASCII letters and digits, and every byte of a character outside ASCII.
ALPHANUMERIC = ((_every_byte >= 0x80) | np.isin(_every_byte, np.frombuffer(
    b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)))
LOWERCASE = np.where((_every_byte >= 65) & (_every_byte <= 90), _every_byte + 32,
                     _every_byte).astype(np.uint8)

_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below n."""
    known = _tables.get(base)
    if known is None or len(known[0]) < n:
        size = 1 << max(12, (n - 1).bit_length())
        inverse = pow(base, -1, 1 << 64)
        known = []
        for b in (base, inverse):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            known.append(np.multiply.accumulate(steps))
        _tables[base] = known = tuple(known)
    return known[0][:n], known[1][:n]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_pieces(batch: pa.RecordBatch, column: str = "text",
                limit: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each.

    Yields the rows, their text bytes, and each text's offset in those bytes
    (one more than there are rows).  A text is never cut; null counts as empty.
    """
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(texts))
        yield (batch.slice(row, end - row), data[offsets[row]:offsets[end]],
               offsets[row:end + 1] - offsets[row])
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``letters`` bytes: starts, ends, and each text's first word.

    The third array has one entry more than there are texts; words never cross
    from one text into the next.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1 + cuts]
    finishes[cuts - 1] = inside[cuts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span."""
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(_BYTE_BASE, len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * down[starts])


def hash_windows(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words within one text.

    Returns the positions of the windows' first words and their hashes.
    """
    n = len(words)
    if n < size:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    left = np.repeat(firsts[1:], np.diff(firsts)) - np.arange(n)
    at = np.flatnonzero(left >= size)
    up, down = _powers(_WORD_BASE, n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return at, scramble((sums[at + size] - sums[at]) * down[at])
