"""Hard negatives: rows of another label that score almost as high as a true match.

An anchor's positives are the rows of its own label with the largest inner products. For
each positive, the hard negatives are the best rows of other labels in a window just
below the positive's score. Both searches are exact and go through an inverted
multi-index:

* Two codebooks, one for each half of the vectors, are learned from a sample. A pair of
  codewords is a cell, and every row lies in one.
* For an anchor, a codeword's half-score plus the anchor's length times the codeword's
  radius is the most that any row with it can score in that half. A heap visits the
  cells by falling sum of the two bounds.
* The search stops as soon as what it has found is certain: no cell left can hold a
  better row, or reach into the window.

Rows are dealt into blocks of bounded size, each with an index of its own, and every
block of anchors meets every block of rows in some task.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .stage import staged

POSITIVES = NEGATIVES = 5
# Least and greatest score of a hard negative, in percent of the positive's.
WINDOW = (80, 100)
SCALE = 256
# Rows that the codebooks are learned from, about, and codewords in each.
SAMPLE_ROWS = 20_000
CODEWORDS = 16
ANCHOR_BLOCK, ROW_BLOCK = 1024, 16_384
# Rows that are scored before the search first looks whether it may stop.
ROWS_AT_ONCE = 256


def _codebook(rows: np.ndarray, size: int = CODEWORDS, turns: int = 10) -> np.ndarray:
    """Centres of ``rows`` by k-means, at most ``size``."""
    rows = np.unique(rows, axis=0)
    words = rows[np.random.default_rng(0).permutation(len(rows))[:size]]
    for _ in range(turns):
        nearest = _nearest(rows, words)
        count = np.bincount(nearest, minlength=len(words))
        total = np.zeros_like(words)
        np.add.at(total, nearest, rows)
        words = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], words)
    return words


def _nearest(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words * words).sum(axis=1) - 2 * (rows @ words.T), axis=1)


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width``, filled up with zeros."""
    lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], lists.type)
    size = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(size), width), np.int64)
    out[np.arange(width) < size[:, None]] = lists.flatten().to_numpy()
    return out


class _Index:
    """Rows of one block by cell, with the radius of each codeword."""

    def __init__(self, table: pa.Table, books: tuple[np.ndarray, np.ndarray]):
        self.books, self.cut = books, books[0].shape[1]
        rows = _matrix(table.column("weights"), self.cut + books[1].shape[1])
        halves = [h.astype(float) for h in (rows[:, : self.cut], rows[:, self.cut :])]
        codes = [_nearest(half, words) for half, words in zip(halves, books)]
        self.radius = []
        for half, words, code in zip(halves, books, codes):
            radius = np.full(len(words), -np.inf)
            np.maximum.at(radius, code, np.linalg.norm(half - words[code], axis=1))
            self.radius.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.begin = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))
        self.ids = table.column("vec_id").to_numpy()[order]
        self.labels = table.column("label").to_numpy()[order]
        self.rows, self.largest = rows[order], float(np.abs(rows).max(initial=0))
        self.floats = self.rows.astype(float)

    def _scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        # Sums of doubles are exact as long as they stay below 2^53.
        if self.largest * float(np.abs(anchor).max(initial=0)) * len(anchor) < 1 << 52:
            return (self.floats[rows] @ anchor.astype(float)).astype(np.int64)
        return self.rows[rows] @ anchor

    def _cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int]]:
        """Bound and number of each cell that isn't empty, by falling bound."""
        bounds = []
        for part, words, radius in zip((anchor[: self.cut], anchor[self.cut :]), self.books, self.radius):
            part = part.astype(float)
            length = np.linalg.norm(part)
            reach = np.where(np.isinf(radius), 0.0, radius)
            slack = 1e-9 * (1 + length * (reach + np.linalg.norm(words, axis=1)))
            bounds.append(np.where(np.isinf(radius), -np.inf, words @ part + length * reach + slack))
        one, two = (np.argsort(-b) for b in bounds)
        first, second = bounds[0][one], bounds[1][two]
        heap = [(-(first[0] + second[0]), 0, 0)]
        while heap:
            bound, a, b = heapq.heappop(heap)
            if bound == np.inf:
                return
            if b + 1 < len(second):
                heapq.heappush(heap, (-(first[a] + second[b + 1]), a, b + 1))
            if b == 0 and a + 1 < len(first):
                heapq.heappush(heap, (-(first[a + 1] + second[0]), a + 1, 0))
            cell = one[a] * len(second) + two[b]
            if self.begin[cell] < self.begin[cell + 1]:
                yield -bound, cell

    def search(
        self, anchor: np.ndarray, wanted: Callable[[np.ndarray], np.ndarray], windows: list[tuple], top: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (least, greatest score), ids and scores of its ``top`` best rows
        among those that ``wanted`` picks."""
        cells = self._cells(anchor)
        ids, scores = self.ids[:0], self.ids[:0]
        best = [(ids, scores)] * len(windows)
        ahead, lot = next(cells, None), ROWS_AT_ONCE
        while ahead:
            rows, size = [], 0
            while ahead and size < lot:
                rows.append(np.arange(self.begin[ahead[1]], self.begin[ahead[1] + 1]))
                size += len(rows[-1])
                ahead = next(cells, None)
            rows = np.concatenate(rows)
            rows = rows[wanted(rows)]
            score = self._scores(rows, anchor)
            certain = True
            for k, (least, greatest) in enumerate(windows):
                inside = (score >= least) & (score <= greatest)
                ids, scores = best[k] = _first(
                    np.append(best[k][0], self.ids[rows[inside]]), np.append(best[k][1], score[inside]), top
                )
                enough = scores[-1] if len(ids) == top else -np.inf
                certain &= ahead is None or ahead[0] < max(least, enough)
            if certain:
                break
            lot *= 2
        return best


def _first(ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > 4 * top:
        near = scores >= np.partition(scores, len(scores) - top)[len(scores) - top]
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:top]
    return ids[order], scores[order]


def _searched(shared, find: Callable, names: list[str]):
    """Let ``find`` answer each anchor of a block from the index of a block of rows."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            index = _Index(rows, shared.value)
            vectors = _matrix(anchors.column("weights"), index.rows.shape[1])
            others = anchors.drop_columns(["weights"]).to_pylist()
            for anchor, vector in zip(others, vectors):
                found += find(index, anchor, vector)
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
        return pa.table(dict(zip(names, columns)))

    return run


def _positives(top: int):
    def find(index: _Index, anchor: dict, vector: np.ndarray) -> list[tuple]:
        same = lambda rows: (index.labels[rows] == anchor["label"]) & (index.ids[rows] != anchor["vec_id"])
        ((ids, scores),) = index.search(vector, same, [(-np.inf, np.inf)], top)
        return [(np.full(len(ids), anchor["vec_id"]), ids, scores)]

    return find


def _negatives(top: int, window: tuple[int, int]):
    def find(index: _Index, anchor: dict, vector: np.ndarray) -> list[tuple]:
        other = lambda rows: (index.labels[rows] != anchor["label"]) & (index.ids[rows] != anchor["vec_id"])
        positives = anchor["positives"]
        # Scores s with window[0] * p <= 100 * s <= window[1] * p.
        windows = [(-(-window[0] * p["score"] // 100), window[1] * p["score"] // 100) for p in positives]
        found = index.search(vector, other, windows, top)
        return [
            (np.full(len(ids), anchor["vec_id"]), np.full(len(ids), p["vec_id"]), np.full(len(ids), p["score"]), ids, scores)
            for p, (ids, scores) in zip(positives, found)
        ]

    return find


def hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    scale: int = SCALE,
) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (vec_id, embedding, label) that
    ``is_anchor`` (an SQL condition) selects.

    Components x count as floor(scale * x). An anchor's positives are the ``positives``
    best other rows of its label. Each gets the ``negatives`` best rows of other labels
    whose score lies within ``window``, in percent of the positive's. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score; equal
    scores rank by vec_id.

    Rows without vec_id or label, and vectors that are null or hold null, NaN or infinite
    components, take no part. Shorter vectors count as if filled up with zeros. Rows that
    share a vec_id are never each other's answers; as anchors, one of them counts. An
    empty table gives an empty result; other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    read = vectors.where(f"vec_id is not null and label is not null and {finite}").select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.expr(f"transform(embedding, x -> cast(floor({scale} * cast(x as double)) as long))").alias("weights"),
        F.coalesce(F.expr(is_anchor), F.lit(False)).alias("asks"),
    )
    total, asking, width = read.agg(F.count("*"), F.count_if("asks"), F.max(F.size("weights"))).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not asking:
        return spark.createDataFrame([], schema)
    share = int((1 << 30) * min(1.0, SAMPLE_ROWS / total))
    sample = read.where(F.pmod(F.xxhash64("vec_id", "weights"), F.lit(1 << 30)) < share).select("weights")
    sample = _matrix(sample.toArrow().column("weights"), max(width, 2)).astype(float)
    if not len(sample):
        sample = np.zeros((1, max(width, 2)))
    cut = sample.shape[1] // 2
    shared = spark.sparkContext.broadcast((_codebook(sample[:, :cut]), _codebook(sample[:, cut:])))

    lines, columns = asking // ANCHOR_BLOCK + 1, total // ROW_BLOCK + 1
    anchors = read.where("asks").dropDuplicates(["vec_id"]).select("vec_id", "label", "weights")
    rows = read.select(
        "vec_id", "label", "weights", F.expr(f"pmod(xxhash64(vec_id, weights), {columns})").alias("of_rows")
    ).withColumn("of_anchors", F.explode(F.expr(f"sequence(0L, {lines - 1}L)")))

    def met(asked: DataFrame, find: Callable, schema: str) -> DataFrame:
        dealt = asked.withColumn("of_anchors", F.expr(f"pmod(xxhash64(vec_id), {lines})"))
        dealt = dealt.withColumn("of_rows", F.explode(F.expr(f"sequence(0L, {columns - 1}L)")))
        names = [c.split()[0] for c in schema.split(", ")]
        blocks = ["of_anchors", "of_rows"]
        pairs = dealt.groupBy(*blocks).cogroup(rows.groupBy(*blocks))
        return pairs.applyInArrow(_searched(shared, find, names), schema)

    near = met(anchors, _positives(positives), "anchor_id long, vec_id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    asked = staged(anchors.join(near, "vec_id"), "anchors")

    columns_found = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = met(asked, _negatives(negatives, window), columns_found)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
