"""Toxicity of texts from averaged subword embeddings.

Each word is a bag of itself and its character n-grams, and each of these has a
vector.  The vectors in a stretch of text are averaged and go into a linear
softmax; vectors and softmax are trained together.  A misspelling unseen in
training shares most n-grams with the word it stands for.  A text is as toxic
as its most toxic stretch, so one insult is not averaged away in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.language_id import LETTERS
from shelfrank.llm.samples import labelled_sample
from shelfrank.llm.words import LOWERCASE, find_words, hash_spans, scramble, text_pieces

#: Labelled documents of each class that the model is trained on.
SAMPLE_DOCS = 2000
#: Subwords in fewer of them have no vector: they could only be learned by heart.
LEAST_DOCS = 6
STRETCH_WORDS = 32
#: Bytes of the character n-grams, of which the first and last may be a word's edge.
NGRAMS = (4, 7)
TABLE_BITS = 18
DIMENSIONS = 8
EPOCHS = 6
BATCH_STRETCHES = 1024
RATE = 0.5


def different_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words where they first occur: starts, ends, and each text's first one.

    A word repeated a thousand times says no more than once.
    """
    starts, ends, firsts = find_words(data, offsets, LETTERS)
    text = np.repeat(np.arange(len(firsts) - 1, dtype=np.uint64), np.diff(firsts))
    keys = hash_spans(LOWERCASE[data], starts, ends) + scramble(text + np.uint64(1))
    new = np.sort(np.unique(keys, return_index=True)[1])
    return starts[new], ends[new], np.searchsorted(new, firsts)


def subwords(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Table places of the subwords that begin at each byte, 0 where there is none."""
    folded = np.zeros(len(data) + 8, np.uint64)
    folded[1:len(data) + 1] = np.where(LETTERS[data], LOWERCASE[data], 32)
    lengths = ends - starts
    inside = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    end = np.repeat(ends, lengths)
    places = np.zeros((len(NGRAMS) + 1, len(inside)), np.int64)
    packed = np.zeros(len(inside), np.uint64)
    for k in range(max(NGRAMS)):
        packed |= folded[inside + k] << np.uint64(8 * k)
        if k + 1 in NGRAMS:
            hashes = scramble(packed + np.uint64(k)) >> np.uint64(64 - TABLE_BITS)
            row = NGRAMS.index(k + 1)
            places[row] = np.where(inside + k - 1 <= end, np.maximum(hashes, 1), 0)
    words = hash_spans(LOWERCASE[data], starts, ends) >> np.uint64(64 - TABLE_BITS)
    places[-1, np.cumsum(lengths) - lengths] = np.maximum(words, 1)
    return places


def stretches(firsts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text into runs of words: where each begins among letters, and its text."""
    counts = np.diff(firsts)
    runs = -(-counts // STRETCH_WORDS)
    owner = np.repeat(np.arange(len(counts)), runs)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    letters = np.cumsum(ends - starts) - (ends - starts)
    return letters[firsts[owner] + nth * STRETCH_WORDS], owner


@dataclass
class ToxicityModel:
    scores: np.ndarray        # each subword's vector times the softmax's weights
    bias: float

    def texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of being toxic for each text."""
        starts, ends, firsts = different_words(data, offsets)
        odds = np.full(len(offsets) - 1, self.bias)
        if len(starts):
            places = subwords(data, starts, ends)
            begins, owner = stretches(firsts, starts, ends)
            total = np.add.reduceat(self.scores[places].sum(axis=0), begins)
            count = np.add.reduceat((places > 0).sum(axis=0), begins)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            odds[owner[first]] += np.maximum.reduceat(total / count, first)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, epochs: int = EPOCHS) -> ToxicityModel:
    """Train on about ``sample_docs`` documents of each class.

    docs: ``doc_id`` and ``text``; labels: ``doc_id`` and ``toxic``.  Without both
    classes every text gets the share of toxic rows, one half if there is none.
    """
    sample = labelled_sample(docs, labels, "toxic", sample_docs).toArrow().combine_chunks()
    truth = np.array(sample.column("toxic").to_pylist(), int)
    if len(np.unique(truth)) < 2:
        share = float(truth.mean()) if len(truth) else 0.5
        return ToxicityModel(np.zeros(1 << TABLE_BITS), float(np.log((share + 0.01) / (1.01 - share))))
    parts, document, seen = [], [], 0
    common = np.zeros(1 << TABLE_BITS, np.int64)
    for batch in sample.to_batches():
        for piece, data, offsets in text_pieces(batch):
            starts, ends, firsts = different_words(data, offsets)
            if len(starts):
                begins, owner = stretches(firsts, starts, ends)
                places = subwords(data, starts, ends).astype(np.int32)
                parts += [p[p > 0] for p in np.split(places, begins[1:], axis=1)]
                document.append(owner + seen)
                text = np.repeat(np.repeat(np.arange(piece.num_rows), np.diff(firsts)), ends - starts)
                common += np.bincount(np.unique(text << TABLE_BITS | places) & (1 << TABLE_BITS) - 1,
                                      minlength=1 << TABLE_BITS)
            seen += piece.num_rows
    # A place without a vector counts in averages, as it does when texts are scored.
    common = common >= LEAST_DOCS
    return train([np.where(common[p], p, 0) for p in parts], np.concatenate(document), truth, epochs)


def train(bags: list[np.ndarray], document: np.ndarray, truth: np.ndarray, epochs: int) -> ToxicityModel:
    """Fit vectors and softmax to bags of subwords by gradient descent with adapted rates.

    After the first pass a toxic document teaches by its most toxic stretch
    alone, since the others may be harmless.
    """
    random = np.random.default_rng(7)
    size = 1 << TABLE_BITS
    vectors = np.zeros((DIMENSIONS, size), np.float32)
    softmax = random.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    past_v, past_s, past_b = np.full_like(vectors, 1e-6), np.full_like(softmax, 1e-6), np.full(2, 1e-6)
    counts = np.array([len(b) for b in bags])
    use = np.arange(len(bags))
    for epoch in range(epochs):
        for part in np.array_split(random.permutation(use), max(1, len(use) // BATCH_STRETCHES)):
            flat = np.concatenate([bags[i] for i in part])
            n = counts[part]
            begins = np.cumsum(n) - n
            mean = np.stack([np.add.reduceat(v[flat], begins) for v in vectors]) / n
            scores = softmax.T @ mean + bias[:, None]
            odds = np.exp(scores - scores.max(axis=0))
            slope = odds / odds.sum(axis=0)
            label = truth[document[part]]
            slope[label, np.arange(len(part))] -= 1
            weight = np.where(label == 1, 0.5 / max(1, label.sum()), 0.5 / max(1, (1 - label).sum()))
            slope *= weight
            to_mean = softmax @ slope / n
            for part_of, (value, past, grad) in enumerate((
                    (softmax, past_s, mean @ slope.T), (bias, past_b, slope.sum(axis=1)))):
                past += grad ** 2
                value -= (RATE * grad / np.sqrt(past)).astype(np.float32)
            for d in range(DIMENSIONS):
                grad = np.bincount(flat, np.repeat(to_mean[d], n), size)
                past_v[d] += grad ** 2
                vectors[d] -= RATE * grad / np.sqrt(past_v[d])
                vectors[d, 0] = 0
        weights = softmax[:, 1] - softmax[:, 0]
        single = weights @ vectors
        odds = np.array([single[b].mean() for b in bags])
        order = np.lexsort((-odds, document))
        top = order[np.flatnonzero(np.diff(document[order], prepend=-1))]
        use = np.concatenate([np.flatnonzero(truth[document] == 0), top[truth[document[top]] == 1]])
    return ToxicityModel(single.astype(np.float32), float(bias[1] - bias[0]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is toxic.

    Null and empty texts, and those without letters, have the score of a text
    that says nothing.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_pieces(batch):
                yield pa.record_batch({"doc_id": rows.column("doc_id"),
                                       "score": pa.array(shared.value.texts(data, offsets), pa.float64())})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, "doc_id bigint, score double")
