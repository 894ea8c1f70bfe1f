"""Language identification of documents, span by span.

A model is learned from labelled texts: how often each run of three letters and each
word occurs in a language, and which scripts the language is written in. In a new text,
the script of each word narrows the languages it can belong to, and each of these gets
a score. The Viterbi algorithm then labels all words at once so that the scores are
highest, less a penalty for every change of language. A foreign name doesn't start a
span of its own, but a quoted paragraph does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrate.tables import read_table

from .stage import list_column, per_batch, sum_by_doc
from .words import mix, text_blocks

# Labelled documents learned from in each language, about; drawn by hash of id and text.
SAMPLE_DOCS = 2000
FEATURES = 1 << 16
# What a change of language costs, as a difference of log probabilities.
SWITCH_PENALTY = 12.0
# Share of a language's words in a script from which on it counts as written in it.
SCRIPT_SHARE = 0.01
UNKNOWN = "und"
BLOCK_BYTES = 8 << 20

# First code points of ranges and the script that begins there; letters in between that
# belong to none of the named ones count as the range's.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"),
    (0x0B00, "oriya"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"),
    (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "myanmar"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"), (0x1780, "khmer"),
    (0x1800, "mongolian"), (0x1D00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x2C60, "latin"),
    (0x2C80, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3130, "hangul"), (0x3190, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xA640, "cyrillic"), (0xA720, "latin"), (0xA800, "other"),
    (0xAC00, "hangul"), (0xD7FC, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"),
    (0xFB50, "arabic"), (0xFF21, "latin"), (0xFF66, "kana"), (0xFFA0, "hangul"), (0xFFDD, "other"),
    (0x20000, "han"), (0x323B0, "other"),
]
_SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: itself in lower case if it is a letter, else 0; its script."""
    low = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            small = char.lower()
            low[code] = ord(small) if len(small) == 1 else code
    begin, names = zip(*SCRIPTS)
    script = np.array([_SCRIPT_NAMES.index(n) for n in names], np.uint8)
    return low, script[np.searchsorted(begin, np.arange(0x110000), side="right") - 1]


@dataclass
class _Words:
    """Letters of some documents: features of each, and the runs that make words."""

    starts: np.ndarray  # of words, as places in ``codes``
    ends: np.ndarray
    first: np.ndarray  # index of each document's first word
    begin: np.ndarray  # place of each document's first character
    trigrams: np.ndarray  # of each letter with its neighbours, by place
    words: np.ndarray
    scripts: np.ndarray


def _split(texts: pa.Array) -> _Words:
    lower, script = _letters()
    parts = texts.to_pylist()
    size = np.array([len(t) for t in parts], np.int64) + 1
    codes = np.frombuffer("\n".join([*parts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    low = np.concatenate([[0], lower[codes], [0]]).astype(np.uint64)
    letter = low > 0
    edge = np.flatnonzero(letter[1:] != letter[:-1])
    starts, ends = edge[::2], edge[1::2]
    begin = np.concatenate([[0], np.cumsum(size)])
    grams = mix((low[:-2] << np.uint64(42)) ^ (low[1:-1] << np.uint64(21)) ^ low[2:]) & np.uint64(FEATURES // 2 - 1)
    place = np.arange(len(codes), dtype=np.uint64)
    # A word is told by the sum of its letters, each scrambled with its place.
    shift = np.zeros(len(codes), np.uint64)
    if len(starts):
        shift[starts] = starts.astype(np.uint64)
        shift = np.maximum.accumulate(shift)
    scrambled = mix(low[1:-1] + ((place - shift) << np.uint64(32))) * letter[1:-1]
    sums = np.concatenate([[0], np.cumsum(scrambled, dtype=np.uint64)]).astype(np.uint64)
    words = (mix(sums[ends] - sums[starts]) & np.uint64(FEATURES // 2 - 1)) + np.uint64(FEATURES // 2)
    scripts = script[codes[starts]] if len(starts) else np.zeros(0, np.uint8)
    return _Words(starts, ends, np.searchsorted(starts, begin), begin, grams.astype(np.int64), words.astype(np.int64), scripts)


def _count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Occurrences of each feature and script by language."""
    labels = np.array(batch.column("lang").to_pylist(), dtype=object)
    for label in sorted(set(labels)):
        own = batch.column("text").filter(pa.array(labels == label))
        total = np.zeros(FEATURES + len(_SCRIPT_NAMES), np.int64)
        for _, texts in text_blocks(own, BLOCK_BYTES):
            w = _split(texts)
            inside = np.repeat(w.starts, w.ends - w.starts) + _steps(w.ends - w.starts)
            for x in (w.trigrams[inside], w.words, w.scripts.astype(np.int64) + FEATURES):
                total += np.bincount(x, minlength=len(total))
        found = np.flatnonzero(total)
        columns = [pa.array([label] * len(found), pa.string()), pa.array(found.astype(np.int32)), pa.array(total[found])]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "feature", "n"])


def _steps(size: np.ndarray) -> np.ndarray:
    """0, 1, ... for each run of the given sizes."""
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)


@dataclass
class LanguageModel:
    """Log probability of each feature by language, and the languages of each script."""

    languages: list[str]
    scores: np.ndarray
    by_script: np.ndarray


def learn_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang). Of each language about
    ``sample_docs`` documents are read, drawn evenly by hash. Rows without text or lang
    take no part; without any the model knows no language."""
    rows = labelled.where("text is not null and lang is not null").select(
        F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"), F.xxhash64("doc_id", "text").alias("lot")
    )
    sizes = rows.groupBy("lang").agg((F.lit(sample_docs * 1_000_000) / F.count("*")).alias("share"))
    drawn = rows.join(F.broadcast(sizes), "lang").where(F.pmod("lot", F.lit(1_000_000)) < F.col("share"))
    counted = drawn.select("lang", "text").mapInArrow(per_batch(_count), "lang string, feature int, n long")
    # At most one row per language and feature.
    table = counted.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table.column("lang").to_pylist()))
    counts = np.zeros((FEATURES + len(_SCRIPT_NAMES), len(languages)))
    lang = np.array([languages.index(x) for x in table.column("lang").to_pylist()], np.int64)
    counts[table.column("feature").to_numpy(), lang] = table.column("n").to_numpy()
    features, scripts = counts[:FEATURES] + 0.5, counts[FEATURES:]
    half = FEATURES // 2
    scores = np.concatenate([np.log(part / part.sum(axis=0)) for part in (features[:half], features[half:])])
    return LanguageModel(languages, scores.astype(np.float32), scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def _label(gain: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Best language of each word. All documents advance word by word together; the
    longest come first, so that those still running are always the first ones."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, running = first[:-1][order], np.searchsorted(-size[order], -np.arange(size.max(initial=0)), side="left")
    back = np.zeros(gain.shape, np.uint8)
    own = np.arange(gain.shape[1], dtype=np.uint8)
    state = gain[begin[: running[0]]] if len(running) else gain[:0]
    out = np.zeros(len(gain), np.uint8)
    last = np.zeros(len(order), np.uint8)
    for t, n in enumerate(running):
        if t:
            last[n : len(state)] = state[n:].argmax(axis=1)
            state = state[:n]
            best = state.argmax(axis=1).astype(np.uint8)
            change = state[np.arange(n), best][:, None] - SWITCH_PENALTY
            at = begin[:n] + t
            back[at] = np.where(state >= change, own, best[:, None])
            state = np.maximum(state, change) + gain[at]
    if len(running):
        last[: len(state)] = state.argmax(axis=1)
    now = last.copy()
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        at = begin[:n] + t
        out[at] = now[:n]
        now[:n] = back[at, now[:n]]
    return out


def _predict(shared):
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for row, texts in text_blocks(batch.column("text"), BLOCK_BYTES):
            w = _split(texts)
            n_docs, letters = len(texts), w.ends - w.starts
            gain = np.zeros((len(w.starts), len(model.languages)), np.float32)
            for k, score in enumerate(model.scores.T):
                if len(w.starts):
                    sums = np.add.reduceat(np.append(score[w.trigrams], np.float32(0)), np.stack([w.starts, w.ends], 1).ravel())
                    gain[:, k] = sums[::2] + score[w.words]
            fits = model.by_script[w.scripts]
            known = fits.any(axis=1)
            gain[~known] = 0
            gain[known] -= 1000 * ~fits[known]
            label = _label(gain, w.first[: n_docs + 1]) if model.languages else np.zeros(len(gain), np.uint8)
            doc = np.repeat(np.arange(n_docs), np.diff(w.first[: n_docs + 1]))
            share = np.stack([sum_by_doc(letters * (label == k), w.first[: n_docs + 1]) for k in range(max(1, len(model.languages)))], 1)
            total = share.sum(axis=1)
            best = np.where(total > 0, share.argmax(axis=1), -1) if model.languages else np.full(n_docs, -1)
            sure = sum_by_doc(letters * known * (label == best[doc]), w.first[: n_docs + 1]) / np.maximum(total, 1)
            new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (label[1:] != label[:-1])])) if len(doc) else doc
            end = np.append(new[1:], len(doc)) - 1 if len(doc) else new
            at = w.begin[doc[new]]
            spans = pa.StructArray.from_arrays(
                [
                    pa.array(names[label[new]] if model.languages else [UNKNOWN] * len(new), pa.string()),
                    pa.array((w.starts[new] - at).astype(np.int32)),
                    pa.array((w.ends[end] - at).astype(np.int32)),
                ],
                names=["lang", "start", "stop"],
            )
            own = batch.slice(row, n_docs)
            yield pa.RecordBatch.from_arrays(
                [own.column("doc_id"), pa.array(names[best], pa.string()), pa.array(sure), list_column(spans, np.bincount(doc[new], minlength=n_docs))],
                names=["doc_id", "lang_pred", "score", "spans"],
            )

    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label ``docs`` (doc_id, text) with the languages of ``model``.

    Returns one row per input row: doc_id, lang_pred (the language of most letters),
    score (the share of letters in that language's spans, without words in scripts that
    no known language uses) and ``spans``: lang, start and stop in code points.

    Null texts and texts without a letter are ``und`` with score 0, as is everything if
    the model knows no language. Repeated rows get equal answers. An empty table gives an
    empty result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, lang_pred string, score double, spans array<struct<lang:string,start:int,stop:int>>"
    return read.mapInArrow(per_batch(_predict(shared)), schema)


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document in the folder's ``documents``. A quarter of them, told
    by a checksum of doc_id, is held out from learning to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
