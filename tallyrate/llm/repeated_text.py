"""Removal of passages that occur more than once anywhere in a corpus.

Every run of ``window`` words whose word sequence also starts elsewhere is removed
from all the places where it stands. Counting each run exactly would shuffle one
row per word, so a count-min sketch sorts out most of them first:

1. Each task sketches its documents, and the sketches are merged. Not every run is
   counted but its *anchor*: the smallest hash among the short runs inside it. Equal
   runs have equal anchors, and neighbouring runs mostly share one, so there are
   about fifteen times fewer anchors than runs.
2. A sketch never underestimates. Runs whose anchor it saw once are unique; the rest
   are grouped exactly, and those that turn out to stand alone are noted.
3. The documents are read once more, and what the sketch calls repeated and isn't
   noted as alone is cut out.

The sketch has a fixed size, which bounds what is broadcast. The more anchors share
it, the more unique runs reach the exact count; the result is the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrate.tables import read_table

from .stage import covered, per_batch, sum_by_doc, text_with_key, text_with_row, with_row
from .words import WordBlock, gram_hashes, gram_rows, mix, word_blocks

WINDOW = 35
ANCHOR_WORDS = 8
SKETCH_ROWS = 2
SKETCH_BITS = 25


def _sliding(pick: np.ufunc, x: np.ndarray, size: int) -> np.ndarray:
    """Smallest or largest of each ``size`` neighbours."""
    width = 1
    while width * 2 <= size:
        x = pick(x[:-width], x[width:])
        width *= 2
    rest = size - width
    return pick(x[: len(x) - rest], x[rest:]) if rest else x


class _Runs:
    """The runs of ``window`` words in a block and the anchor of each."""

    def __init__(self, block: WordBlock, window: int):
        self.hashes = block.hashes()
        self.rows, self.count = gram_rows(block.first, window)
        short = min(ANCHOR_WORDS, window)
        self.span = window - short + 1
        if len(self.rows):
            self.short = gram_hashes(self.hashes, short, seed=1)
            self.least = _sliding(np.minimum, self.short, self.span)
            self.anchors = self.least[self.rows]
        else:
            self.anchors = np.zeros(0, np.uint64)

    def anchor_places(self) -> np.ndarray:
        """Each anchor once for every place where it stands."""
        if not len(self.rows):
            return self.anchors
        inside = np.zeros(len(self.short) + self.span - 1, np.uint64)
        inside[self.rows + self.span - 1] = self.anchors
        return self.short[_sliding(np.maximum, inside, self.span) == self.short]


def _cells(values: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    for row in range(SKETCH_ROWS):
        yield (mix(values + np.uint64(row + 1)) >> np.uint64(64 - bits)).astype(np.int64)


def _sketch(window: int, bits: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Counters stop at two, so one bit tells "seen" and another "seen again".
        flags = np.zeros((2, SKETCH_ROWS, 1 << bits >> 3), np.uint8)
        for batch in batches:
            for _, block in word_blocks(batch.column("text")):
                for seen, again, cells in zip(*flags, _cells(_Runs(block, window).anchor_places(), bits)):
                    cell, n = np.unique(cells, return_counts=True)
                    slot, bit = cell >> 3, np.uint8(128) >> (cell & 7).astype(np.uint8)
                    more = (n > 1) | (seen[slot] & bit > 0)
                    np.bitwise_or.at(seen, slot, bit)
                    np.bitwise_or.at(again, slot[more], bit[more])
        if flags.any():
            yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(flags, 1)], pa.binary())], names=["sketch"])

    return run


def _merge(a: bytes, b: bytes) -> bytes:
    """Add two sketches of counters that stop at two."""
    a, b = (np.frombuffer(zlib.decompress(x), np.uint8).reshape(2, -1) for x in (a, b))
    merged = a | b
    merged[1] |= a[0] & b[0]
    return zlib.compress(merged, 1)


class _Repeated:
    """Tells which anchors the merged sketch saw twice or more."""

    def __init__(self, shared, bits: int):
        self.shared, self.bits, self.flags = shared, bits, None

    def __getstate__(self):
        return self.shared, self.bits, None

    def __setstate__(self, state):
        self.shared, self.bits, self.flags = state

    def __call__(self, anchors: np.ndarray) -> np.ndarray:
        if self.flags is None:
            self.flags = np.frombuffer(self.shared.value, np.uint8).reshape(SKETCH_ROWS, -1)
        out = np.ones(len(anchors), bool)
        for row, cell in zip(self.flags, _cells(anchors, self.bits)):
            out &= (row[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
        return out


def _suspects(window: int, repeated: _Repeated) -> Callable:
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys = batch.column("key").to_numpy()
        for row, block in word_blocks(batch.column("text")):
            runs = _Runs(block, window)
            hit = repeated(runs.anchors)
            at = runs.rows[hit]
            doc = np.repeat(np.arange(block.n_docs), runs.count)[hit]
            value = gram_hashes(runs.hashes, window)[at] if len(at) else np.zeros(0, np.uint64)
            more = gram_hashes(runs.hashes, window, seed=2)[at] if len(at) else value
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(value.view(np.int64)),
                    pa.array((more >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                    pa.array(keys[row + doc]),
                    pa.array((at - block.first[doc]).astype(np.int32)),
                ],
                names=["value", "more", "key", "place"],
            )

    return run


def _cut(window: int, repeated: _Repeated) -> Callable:
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, block in word_blocks(batch.column("text")):
            own = batch.slice(row, block.n_docs)
            runs = _Runs(block, window)
            hit = np.zeros(len(block.starts) + 1, bool)
            hit[runs.rows[repeated(runs.anchors)]] = True
            alone = own.column("alone")
            doc = np.repeat(np.arange(block.n_docs), np.diff(alone.offsets.to_numpy()))
            hit[block.first[doc] + alone.flatten().to_numpy()] = False
            gone = covered(np.flatnonzero(hit[:-1]), window, len(block.starts))
            removed = sum_by_doc(gone, block.first)
            # A removed word goes with the white space up to the next word.
            next_word = np.append(block.starts[1:], len(block.data))
            last = block.first[1:][np.diff(block.first) > 0] - 1
            next_word[last] = block.offsets[1:][np.diff(block.first) > 0]
            edge = np.zeros(len(block.data) + 1, np.int32)
            np.add.at(edge, block.starts[gone], 1)
            np.add.at(edge, next_word[gone], -1)
            keep = np.cumsum(edge[:-1]) == 0
            size = sum_by_doc(keep, block.offsets)
            text = pa.LargeStringArray.from_buffers(
                block.n_docs,
                pa.py_buffer(np.concatenate([[0], np.cumsum(size)]).astype(np.int64)),
                pa.py_buffer(block.data[keep].tobytes()),
            )
            yield pa.RecordBatch.from_arrays(
                [own.column("row"), pa.array(np.diff(block.first)), pa.array(removed), text.cast(pa.string())],
                names=["row", "n_words", "n_removed", "text"],
            )

    return run


def remove_repeated_text(docs: DataFrame, window: int = WINDOW, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Cut every word out of ``docs`` (doc_id, text) that lies in a run of ``window``
    words occurring more than once, in other documents or the same one.

    Returns one row per input row: ``row`` (its other columns), n_words, n_removed, and
    ``text`` without the repeated runs; the white space between the words that stay is
    kept as it was.

    Null texts count as empty. Texts shorter than ``window`` words never change.
    Repeated rows repeat each other, so all of their long passages go. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    read = text_with_key(docs)
    sketches = read.select("text").mapInArrow(_sketch(window, sketch_bits), "sketch binary").rdd.map(lambda r: bytes(r[0]))
    empty = zlib.compress(bytes(SKETCH_ROWS * (1 << sketch_bits) // 4), 1)
    merged = zlib.decompress(sketches.treeAggregate(empty, _merge, _merge, depth=2))
    repeated = _Repeated(spark.sparkContext.broadcast(merged[len(merged) // 2 :]), sketch_bits)

    suspects = read.mapInArrow(per_batch(_suspects(window, repeated)), "value long, more int, key long, place int")
    alone = (
        suspects.groupBy("value", "more")
        .agg(F.count("*").alias("n"), F.min("key").alias("key"), F.min("place").alias("place"))
        .where("n = 1")
        .groupBy("key")
        .agg(F.collect_list("place").alias("alone"))
    )
    return (
        text_with_row(docs)
        .join(alone, "key", "left")
        .withColumn("alone", F.coalesce("alone", F.array().cast("array<int>")))
        .mapInArrow(per_batch(_cut(window, repeated)), with_row(docs, "n_words long, n_removed long, text string"))
    )


def run_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder's ``documents``: how many words stand in passages
    that occur more than once, and a digest of the words that stay."""
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_text(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256")
    )
