"""Language of whole texts, by labelling their words with a Viterbi path.

Each word gets a score per language from its character n-grams; languages that
do not use the word's script are ruled out first.  The best path through the
words pays a penalty for each change of language, so a foreign word does not
break a sentence, while a foreign passage becomes a span of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.samples import stratified
from shelfrank.llm.words import LOWERCASE, find_words, text_pieces

#: Documents per language that the n-gram table is counted on.
SAMPLE_DOCS = 1000
SWITCH_PENALTY = 12.0
TABLE_BITS = 16
#: A word counts for no more than this much evidence between two languages.
WORD_LIMIT = 6.0
#: Share of a language's words above which it is said to use a script.
SCRIPT_SHARE = 0.02
UNDETERMINED = "und"

#: First code point of Unicode ranges, and the script that letters from there on belong to.
SCRIPT_RANGES = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"),
    (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"),
    (0x0A00, "other"), (0x0B80, "Tamil"), (0x0C00, "other"), (0x0E00, "Thai"), (0x0E80, "other"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"),
    (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
_range_starts = np.array([start for start, _ in SCRIPT_RANGES])
_range_scripts = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])

_every_byte = np.arange(256)
LETTERS = (_every_byte >= 0x80) | np.isin(_every_byte | 0x20, np.arange(97, 123)) & (_every_byte >= 65)

RESULT = ("doc_id bigint, lang_pred string, score double, "
          "spans array<struct<first_word:int,words:int,lang:string>>")


def word_scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The script of each word's first letter."""
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int32)
    lead, second, third = (padded[starts + k] for k in range(3))
    point = np.select(
        [lead < 0x80, lead < 0xE0, lead < 0xF0],
        [lead, (lead & 0x1F) << 6 | second & 0x3F,
         (lead & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F], 0x10000)
    return _range_scripts[np.searchsorted(_range_starts, point, "right") - 1]


def ngrams(data: np.ndarray) -> np.ndarray:
    """For each byte a table place for it and its neighbours: two before it, one after it."""
    padded = np.zeros(len(data) + 3, np.uint32)
    padded[2:-1] = np.where(LETTERS[data], LOWERCASE[data], 32)
    gram = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
    return (gram * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray          # n-gram place x language: log probability
    uses: np.ndarray           # script x language: whether the language uses it

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Evidence for each language in each word, 0 for the best one."""
        grams = self.table[ngrams(data)]
        spans = np.stack([starts, ends], axis=1).ravel()
        grams = np.concatenate([grams, np.zeros((1, grams.shape[1]), grams.dtype)])
        scores = np.add.reduceat(grams, spans, axis=0)[::2]
        allowed = self.uses[word_scripts(data, starts)]
        known = allowed.any(axis=1)
        scores = np.where(allowed, scores, -np.inf)
        scores[~known] = 0
        return np.maximum(scores - scores.max(axis=1, keepdims=True), -WORD_LIMIT)


def fit(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel | None:
    """Count n-grams in about ``sample_docs`` documents of each value of ``lang``.

    docs: ``doc_id``, ``text`` and ``lang``.  Rows without text or lang teach
    nothing; None if there are no others.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), "text", "lang").where(
        "text is not null and lang is not null")
    sample = stratified(rows, "lang", sample_docs).toArrow().combine_chunks()
    languages = sorted(set(sample.column("lang").to_pylist()))
    if not languages:
        return None
    counts = np.full((1 << TABLE_BITS, len(languages)), 0.5)
    scripts = np.zeros((len(SCRIPTS), len(languages)))
    for batch in sample.to_batches():
        for piece, data, offsets in text_pieces(batch):
            own = np.array([languages.index(x) for x in piece.column("lang").to_pylist()])
            starts, _, firsts = find_words(data, offsets, LETTERS)
            inside = LETTERS[data]
            owner = np.repeat(own, np.diff(offsets))
            np.add.at(counts, (ngrams(data)[inside], owner[inside]), 1)
            np.add.at(scripts, (word_scripts(data, starts), np.repeat(own, np.diff(firsts))), 1)
    table = np.log(counts / counts.sum(axis=0))
    uses = scripts > SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0))
    return LanguageModel(languages, table.astype(np.float32), uses)


def best_paths(scores: np.ndarray, firsts: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on its text's best path.

    If no run of words favours another language over a text's best one by more
    than half the penalty, every path with a change loses to staying, and the
    text needs no search.
    """
    counts = np.diff(firsts)
    full = np.flatnonzero(counts)
    totals = np.add.reduceat(scores, firsts[full], axis=0)
    best = np.zeros(len(counts), np.int64)
    best[full] = totals.argmax(axis=1)
    path = np.repeat(best, counts)
    gain = scores.astype(np.float64) - scores[np.arange(len(scores)), path][:, None]
    sums = np.concatenate([np.zeros((1, gain.shape[1])), np.cumsum(gain, axis=0)])
    # Lowering each text below all before it lets one running minimum serve them all.
    text = np.repeat(np.arange(len(counts)), counts)
    step = float(np.ptp(sums)) + 1
    before = np.minimum.accumulate(sums[:-1] - text[:, None] * step, axis=0) + text[:, None] * step
    mixed = np.flatnonzero(np.maximum.reduceat(
        (sums[1:] - before).max(axis=1), firsts[full]) > penalty / 2)
    if len(mixed):
        own = full[mixed]
        words = np.concatenate([np.arange(firsts[i], firsts[i + 1]) for i in own])
        path[words] = viterbi(scores[words], np.concatenate([[0], np.cumsum(counts[own])]), penalty)
    return path


def viterbi(scores: np.ndarray, firsts: np.ndarray, penalty: float) -> np.ndarray:
    """The best path of each text, paying ``penalty`` for each change of language.

    All texts advance together, one word a step; the longest come first, so
    those still running are always the first ones.
    """
    counts = np.diff(firsts)
    order = np.argsort(-counts, kind="stable")
    begins, counts = firsts[:-1][order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    running = np.searchsorted(-counts, -np.arange(longest), "left")
    path = np.zeros(len(scores), np.int64)
    came = np.zeros(scores.shape, np.int8 if scores.shape[1] < 128 else np.int32)
    languages = np.arange(scores.shape[1])
    ahead = np.zeros((len(counts), scores.shape[1]), scores.dtype)
    for step in range(longest):
        n = running[step]
        now = ahead[:n]
        word = begins[:n] + step
        if step:
            best = now.argmax(axis=1)
            switched = now[np.arange(n), best][:, None] - penalty
            came[word] = np.where(now >= switched, languages, best[:, None])
            np.maximum(now, switched, out=now)
        now += scores[word]
    state = ahead.argmax(axis=1)
    for step in range(longest - 1, -1, -1):
        n = running[step]
        word = begins[:n] + step
        path[word] = state[:n]
        if step:
            state[:n] = came[word, state[:n]]
    return path


def identify(docs: DataFrame, model: LanguageModel | None, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The main language of every text, with its spans.

    docs: ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, lang_pred, score, spans``: the language of most letters, its share
    of them, and the runs of words in one language.  Texts that are null or
    hold no letter are ``und`` with score 0 and no spans, and so are all texts
    if nothing could be learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for rows, data, offsets in text_pieces(batch):
                found = [_summary(own, text, *part) for text, *part in _labelled(own, rows, data, offsets, penalty)]
                names, shares, spans = zip(*found)
                yield pa.record_batch([rows.column("doc_id"), pa.array(names), pa.array(shares),
                                       pa.array(spans, _SPANS)],
                                      ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, RESULT)


_SPANS = pa.list_(pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("lang", pa.string())]))


def _labelled(model: LanguageModel | None, rows: pa.RecordBatch, data: np.ndarray,
              offsets: np.ndarray, penalty: float) -> Iterator[tuple]:
    """Each text with the languages and lengths of its words."""
    starts, ends, firsts = find_words(data, offsets, LETTERS)
    if model and len(starts):
        path = best_paths(model.word_scores(data, starts, ends), firsts, penalty)
    else:
        path = np.zeros(len(starts), np.int64)
    lengths = ends - starts
    ascii_letters = np.concatenate([[0], np.cumsum(LETTERS[data] & (data < 0x80))])
    for i in range(rows.num_rows):
        text = None
        if ascii_letters[offsets[i + 1]] == ascii_letters[offsets[i]]:
            text = bytes(data[offsets[i]:offsets[i + 1]]).decode()
        yield text, path[firsts[i]:firsts[i + 1]], lengths[firsts[i]:firsts[i + 1]]


def _summary(model: LanguageModel | None, text: str | None, path: np.ndarray,
             lengths: np.ndarray) -> tuple[str, float, list]:
    """text is given only where letters must be looked for one by one."""
    if not model or not len(path) or text is not None and not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, []
    letters = np.bincount(path, lengths, len(model.languages))
    main = int(letters.argmax())
    cuts = np.flatnonzero(np.diff(path, prepend=-1))
    spans = [{"first_word": int(a), "words": int(b - a), "lang": model.languages[path[a]]}
             for a, b in zip(cuts, [*cuts[1:], len(path)])]
    return model.languages[main], float(letters[main] / letters.sum()), spans


def in_known_language(docs: DataFrame, model: LanguageModel | None, least_share: float = 0.5,
                      penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The rows whose text one learned language holds to ``least_share`` or more; all columns are kept.

    Rows are kept or dropped where they are read, so nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for rows, data, offsets in text_pieces(batch):
                found = [_summary(own, text, *part) for text, *part in _labelled(own, rows, data, offsets, penalty)]
                yield rows.filter(pa.array([lang != UNDETERMINED and share >= least_share for lang, share, _ in found]))

    return docs.mapInArrow(scan, docs.schema)
