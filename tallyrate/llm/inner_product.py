"""Exact search for the vectors with the largest inner product.

Vectors are rounded to integers and treated as sparse rows: a component that isn't 0
is a term with a weight. Blocks of candidates turn into postings, one list of
(candidate, weight) per term. For each query the postings of its terms, times the
query's weights, are added into an array with a score for every candidate of the
block, and a partition by score picks the best. The blocks' best are merged.

Queries and candidates are dealt into blocks of bounded size, and every block of
queries meets every block of candidates in some task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrate.tables import read_table

TOP = 20
SCALE = 64
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 2048



def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in rising order, and a row of weights for each."""
    table = table.combine_chunks().sort_by("vec_id")
    weights = table.column("weights").combine_chunks()
    weights = weights.chunk(0) if isinstance(weights, pa.ChunkedArray) else weights
    size = np.diff(weights.offsets.to_numpy())
    out = np.zeros((len(size), max(size, default=0)), np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = weights.flatten().to_numpy()
    return table.column("vec_id").to_numpy(), out


def _add_postings(scores: np.ndarray, posting: tuple, weight: int) -> None:
    rows, weights = posting
    if rows is None:
        scores += weights * weight
    else:
        scores[rows] += weights * weight


def _search(top: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and candidates.num_rows:
            (query_ids, asked), (ids, held) = _matrix(queries), _matrix(candidates)
            postings = []
            for column in np.ascontiguousarray(held.T):
                rows = np.flatnonzero(column)
                # A term that most candidates have is listed for all of them.
                postings.append((None, column) if 2 * len(rows) > len(column) else (rows, column[rows]))
            scores = np.empty(len(ids), np.int64)
            for query, row in zip(query_ids, asked[:, : len(postings)]):
                scores[:] = 0
                for term in np.flatnonzero(row):
                    _add_postings(scores, postings[term], row[term])
                others = np.flatnonzero(ids != query)
                mine = scores[others]
                if len(mine) > top:
                    least = np.partition(mine, len(mine) - top)[len(mine) - top]
                    others = others[mine >= least]
                best = others[np.argsort(-scores[others], kind="stable")[:top]]
                out.append((np.full(len(best), query), ids[best], scores[best]))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def largest_products(vectors: DataFrame, is_query: str, top: int = TOP, scale: int = SCALE) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that ``is_query`` (an SQL
    condition) selects, the ``top`` other rows with the largest inner product.

    Components x count as floor(scale * x). Returns query_id, rank (from 1), vec_id and
    score; equal scores rank by vec_id.

    Rows without vec_id, and vectors that are null or hold null, NaN or infinite
    components, take no part. Shorter vectors count as if filled up with zeros. Rows
    that share a vec_id are never each other's answers, and as queries one of them
    counts. An empty table gives an empty result; other columns are ignored.
    """
    finite = "vec_id is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    read = vectors.where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.expr(f"transform(embedding, x -> cast(floor({scale} * cast(x as double)) as long))").alias("weights"),
        F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"),
    )
    total, asking = read.agg(F.count("*"), F.count_if("asks")).first()
    rows, columns = asking // QUERY_BLOCK + 1, total // CANDIDATE_BLOCK + 1
    queries = (
        read.where("asks")
        .dropDuplicates(["vec_id"])
        .select("vec_id", "weights", F.expr(f"pmod(xxhash64(vec_id), {rows})").alias("of_queries"))
        .withColumn("of_candidates", F.explode(F.expr(f"sequence(0L, {columns - 1}L)")))
    )
    candidates = read.select(
        "vec_id", "weights", F.expr(f"pmod(xxhash64(vec_id, weights), {columns})").alias("of_candidates")
    ).withColumn("of_queries", F.explode(F.expr(f"sequence(0L, {rows - 1}L)")))
    blocks = ["of_queries", "of_candidates"]
    found = (
        queries.groupBy(*blocks)
        .cogroup(candidates.groupBy(*blocks))
        .applyInArrow(_search(top), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def run_inner_product(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of the folder's ``embeddings`` for every 20th vector."""
    return largest_products(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0")
