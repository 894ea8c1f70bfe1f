"""Document quality from labelled examples, with learned subword vectors.

A text is the average of the vectors of its parts: its words, pairs of neighbouring
words, and runs of three to five characters, word borders included. Parts share a table
of vectors by hash, so that new words have vectors too. A word that stands for a second
time in a row counts as a part of its own kind, whatever the word. A softmax layer turns
the average into the probability of a good text. Vectors and layer are learned together
by stochastic gradient descent on a bounded number of labelled texts.

For scoring, each vector is boiled down to what it adds to the outcome, so that a text
costs one look-up per part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrate.tables import read_table

from .stage import per_batch
from .words import gram_hashes, mix, split_words, text_blocks

# Labelled texts of each kind that are learned from, about; drawn by hash of id and text.
SAMPLE_DOCS = 2000
VECTORS = 1 << 17
DIMENSIONS = 8
CHAR_RUNS = (3, 4, 5)
EPOCHS = 5
LEARNING_RATE = 1.0
GOOD = 0.3

_SPACE = np.uint64(0x20)
_AGAIN = np.uint64(1)


def _parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text that each part belongs to, and the place of its vector."""
    block = split_words(texts)
    words, doc = block.hashes(), block.doc_of_word()
    same_doc = doc[1:] == doc[:-1]
    again = np.flatnonzero(same_doc & (words[1:] == words[:-1])) + 1
    pairs = gram_hashes(words, 2)
    single = words.copy()
    single[again] = _AGAIN
    pairs[again - 1] = _AGAIN
    docs, found = [doc, doc[1:][same_doc]], [single, pairs[same_doc]]

    # Characters of all texts, with a space before, between and after them.
    plain = texts.to_pylist()
    chars = np.frombuffer(f" {' '.join(plain)} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    space = (chars == _SPACE) | ((chars >= 0x09) & (chars <= 0x0D))
    hashes = mix(np.where(space, _SPACE, chars))
    text_of = np.repeat(np.arange(len(plain)), [len(t) + 1 for t in plain])
    spaces = np.concatenate([[0], np.cumsum(space)])
    for n in CHAR_RUNS:
        runs = gram_hashes(hashes, n)
        start = np.arange(len(runs))
        inside = np.flatnonzero(spaces[start + n - 1] == spaces[start + 1])
        docs.append(text_of[inside])
        found.append(runs[inside])
    return np.concatenate(docs), (np.concatenate(found) % np.uint64(VECTORS)).astype(np.int64)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit vectors and output layer to all rows (text, good), and return what each
    vector adds to the outcome."""
    examples = []
    for batch in batches:
        good = batch.column("good").to_pylist()
        for row, texts in text_blocks(batch.column("text")):
            docs, parts = _parts(texts)
            borders = np.cumsum(np.bincount(docs, minlength=len(texts)))[:-1]
            for k, own in enumerate(np.split(parts[np.argsort(docs, kind="stable")], borders)):
                at, times = np.unique(own, return_counts=True)
                if len(at):
                    examples.append((at.astype(np.int32), (times / times.sum()).astype(np.float32), int(good[row + k])))
    draw = np.random.default_rng(0)
    vectors = draw.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (VECTORS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, 2), np.float32)
    for turn in range(EPOCHS):
        rate = LEARNING_RATE * (1 - turn / EPOCHS)
        for k in draw.permutation(len(examples)):
            at, share, label = examples[k]
            average = share @ vectors[at]
            output = np.exp(average @ layer - (average @ layer).max())
            error = output / output.sum()
            error[label] -= 1
            back = layer @ error
            layer -= rate * np.outer(average, error)
            vectors[at] -= rate * np.outer(share, back)
    adds = vectors @ (layer[:, 1] - layer[:, 0])
    yield pa.RecordBatch.from_arrays([pa.array([adds.tobytes()], pa.binary())], names=["adds"])


def learn_quality(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> np.ndarray:
    """Learn from ``labelled`` (doc_id, text, good) what good texts look like: a number
    for each part's place, for :func:`score_quality`.

    Of each kind about ``sample_docs`` texts are used, drawn by hash, and one task learns
    from them. Rows without label or text, and texts without words, teach nothing. If
    nothing is left, every text scores 0.5.
    """
    known = labelled.where("good is not null and text is not null").select(
        F.col("good").cast("boolean").alias("good"),
        F.col("text").cast("string").alias("text"),
        F.xxhash64("doc_id", "text").alias("draw"),
    )
    counts = {r.good: r["count"] for r in known.groupBy("good").count().collect()}
    chosen = F.lit(False)
    for good, n in counts.items():
        share = F.pmod("draw", F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample_docs / n))
        chosen = chosen | ((F.col("good") == good) & share)
    sample = known.where(chosen).repartition(1).sortWithinPartitions("draw", "good").drop("draw")
    learned = sample.mapInArrow(_learn, "adds binary").first()
    return np.frombuffer(learned.adds, np.float32) if learned else np.zeros(VECTORS, np.float32)


def _scores(shared):
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, texts in text_blocks(batch.column("text")):
            docs, parts = _parts(texts)
            total = np.bincount(docs, shared.value[parts], len(texts))
            average = total / np.maximum(np.bincount(docs, minlength=len(texts)), 1)
            score = 1 / (1 + np.exp(-np.clip(average, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(texts)), pa.array(score)], names=["doc_id", "score"]
            )

    return run


def score_quality(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """The probability that each text of ``docs`` (doc_id, text) is good: doc_id, score.

    Null texts, and texts without a word, score 0.5. Repeated rows get equal scores. A
    task handles a text as a whole, so its memory grows with the longest one. An empty
    table gives an empty result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return read.mapInArrow(per_batch(_scores(shared)), "doc_id long, score double")


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document in the folder's ``documents``, learned from ``labels``.
    A fifth of them, told by a checksum of doc_id, is held out to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    model = learn_quality(docs.where(~held_out).select("doc_id", "text").join(labels, "doc_id"))
    predicted = F.when(F.col("score") >= GOOD, 1).otherwise(0).alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted)
