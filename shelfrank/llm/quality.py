"""Quality of texts by a factorisation machine.

A text is described by its hashed words, by statistics of its structure and by
its length.  Besides a weight, every feature has a short vector, and each pair
of features adds the product of their vectors to the score: capitals may be
fine in a short title and not in a long text.  All pairs are summed in time
linear in the features, as half the difference between the square of the sum
and the sum of the squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.samples import labelled_sample
from shelfrank.llm.words import LOWERCASE, VISIBLE, find_words, hash_spans, text_pieces

#: Labelled documents of each class that the model is trained on.
SAMPLE_DOCS = 3000
WORD_BITS = 15
FACTORS = 6
EPOCHS = 12
BATCH_DOCS = 256
RATE = 0.05
#: Word features are this much of a text's features, structure the rest.
WORD_SHARE = 0.3

_byte = np.arange(256)
_upper = (_byte >= 65) & (_byte <= 90)
_lower = (_byte >= 97) & (_byte <= 122)
_digit = (_byte >= 48) & (_byte <= 57)
_wide = _byte >= 0x80
_space = ~VISIBLE
_mark = ~(_upper | _lower | _digit | _wide | _space)
#: Shares of a text's bytes that describe its structure.
CLASSES = np.stack([_upper, _lower, _digit, _wide, _space, _mark,
                    np.isin(_byte, [44, 46]), _byte == 10, np.isin(_byte, [33, 63])])
STATISTICS = len(CLASSES) + 6


def statistics(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               firsts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A row of structure statistics for each text, about 0 to 1 each."""
    size = np.maximum(1, np.diff(offsets))
    count = np.maximum(1, np.diff(firsts))
    text = np.repeat(np.arange(len(count)), np.diff(firsts))
    sums = np.zeros((len(CLASSES), len(data) + 1), np.int32)
    for row, one in zip(sums, CLASSES):
        np.cumsum(one[data], out=row[1:])
    shares = (sums[:, offsets[1:]] - sums[:, offsets[:-1]]) / size
    per_word = lambda values: np.bincount(text, values, len(count)) / count
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    different = np.unique(words ^ (text.astype(np.uint64) << np.uint64(40)), return_index=True)[1]
    marks = sums[5]
    within = marks[ends] - marks[starts]
    more = [np.minimum(1, per_word(ends - starts) / 20), per_word(again),
            np.bincount(text[different], minlength=len(count)) / count,
            per_word(within >= 2), per_word(within == ends - starts),
            np.log1p(np.diff(offsets)) / 12]
    return np.concatenate([shares, np.stack(more)]).T


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Non-zero features as (text, feature, value), in order of the texts.

    Feature numbers below ``STATISTICS`` are statistics, then come hashed words.
    """
    starts, ends, firsts = find_words(data, offsets, VISIBLE)
    words = hash_spans(LOWERCASE[data], starts, ends)
    dense = statistics(data, offsets, starts, ends, firsts, words)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    keys, counts = np.unique(text << WORD_BITS | (words >> np.uint64(64 - WORD_BITS)).astype(np.int64),
                             return_counts=True)
    owner = keys >> WORD_BITS
    value = np.sqrt(counts)
    length = np.sqrt(np.bincount(owner, value ** 2, len(firsts) - 1))
    texts = np.concatenate([np.repeat(np.arange(len(dense)), STATISTICS), owner])
    order = np.argsort(texts, kind="stable")
    number = np.concatenate([np.tile(np.arange(STATISTICS), len(dense)),
                             STATISTICS + (keys & (1 << WORD_BITS) - 1)])
    values = np.concatenate([dense.ravel(), WORD_SHARE * value / np.maximum(length, 1)[owner]])
    return texts[order], number[order], values[order].astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray       # one for each feature
    factors: np.ndarray       # FACTORS for each feature

    def odds(self, texts: np.ndarray, number: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The score of each text before the logistic function."""
        begins = np.flatnonzero(np.diff(texts, prepend=-1))
        total = np.add.reduceat(self.weights[number] * values, begins) + self.bias
        for factor in self.factors:
            part = factor[number] * values
            total += 0.5 * (np.add.reduceat(part, begins) ** 2 - np.add.reduceat(part ** 2, begins))
        return total


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS,
        epochs: int = EPOCHS) -> FactorisationMachine:
    """Train on about ``sample_docs`` documents of each class.

    docs: ``doc_id`` and ``text``; labels: ``doc_id`` and ``quality``.  Without both
    classes every text gets the share of good rows, one half if there is none.
    """
    sample = labelled_sample(docs, labels, "quality", sample_docs).toArrow().combine_chunks()
    truth = np.array(sample.column("quality").to_pylist(), int)
    size = STATISTICS + (1 << WORD_BITS)
    if len(np.unique(truth)) < 2:
        share = float(truth.mean()) if len(truth) else 0.5
        return FactorisationMachine(float(np.log((share + 0.01) / (1.01 - share))),
                                    np.zeros(size, np.float32), np.zeros((FACTORS, size), np.float32))
    rows = []
    for batch in sample.to_batches():
        for _, data, offsets in text_pieces(batch):
            texts, number, values = features(data, offsets)
            cuts = np.flatnonzero(np.diff(texts)) + 1
            rows += zip(np.split(number, cuts), np.split(values, cuts))
    return train(rows, truth, size, epochs)


def train(rows: list[tuple[np.ndarray, np.ndarray]], truth: np.ndarray, size: int,
          epochs: int) -> FactorisationMachine:
    """Fit by gradient descent with adapted rates; both classes weigh the same."""
    random = np.random.default_rng(7)
    model = FactorisationMachine(0.0, np.zeros(size, np.float32),
                                 random.normal(0, 0.05, (FACTORS, size)).astype(np.float32))
    past_b, past_w, past_f = 1e-6, np.full(size, 1e-6), np.full((FACTORS, size), 1e-6)
    weight = np.where(truth == 1, 0.5 / truth.mean(), 0.5 / (1 - truth.mean()))
    for _ in range(epochs):
        for part in np.array_split(random.permutation(len(rows)), max(1, len(rows) // BATCH_DOCS)):
            count = [len(rows[i][0]) for i in part]
            texts = np.repeat(np.arange(len(part)), count)
            number, values = (np.concatenate([rows[i][k] for i in part]) for k in range(2))
            slope = (_chance(model.odds(texts, number, values)) - truth[part]) * weight[part] / len(part)
            past_b += slope.sum() ** 2
            model.bias -= RATE * slope.sum() / np.sqrt(past_b)
            pull = slope[texts] * values
            grad = np.bincount(number, pull, size)
            past_w += grad ** 2
            model.weights -= RATE * grad / np.sqrt(past_w)
            begins = np.flatnonzero(np.diff(texts, prepend=-1))
            for factor, past in zip(model.factors, past_f):
                own = factor[number] * values
                rest = np.add.reduceat(own, begins)[texts] - own
                grad = np.bincount(number, pull * rest, size)
                past += grad ** 2
                factor -= RATE * grad / np.sqrt(past)
    return model


def score(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is of good quality.

    Null and empty texts have the score of a text without words.  Other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_pieces(batch):
                chance = _chance(shared.value.odds(*features(data, offsets)))
                yield pa.record_batch({"doc_id": rows.column("doc_id"),
                                       "score": pa.array(chance, pa.float64())})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, "doc_id bigint, score double")
