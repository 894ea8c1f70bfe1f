"""Intermediate tables in the cluster's shared folder, and task-side helpers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrate.session import checkpoint_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only what it was computing, and
    values that depend on how rows were dealt (row numbers) are fixed from here on.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tallyrate/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def per_batch(make: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]):
    """Turn a function of one Arrow batch into one for ``mapInArrow``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from make(batch)

    return run


def sum_by_doc(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of per-item values between consecutive offsets."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` items lie in a run of ``size`` items from any of ``starts``."""
    edge = np.zeros(n + size + 1, dtype=np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + size, -1)
    return np.cumsum(edge[:n]) > 0


def list_column(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and the length of each list."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), values)


def row_key() -> Column:
    """Hash of a document's id and text, by which results find their way back to it.
    Only rows that agree in both share a key."""
    return F.xxhash64("doc_id", "text").alias("key")


def text_with_key(docs: DataFrame) -> DataFrame:
    """doc_id, key and text of each document."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key(), F.col("text").cast("string").alias("text"))


def text_with_row(docs: DataFrame) -> DataFrame:
    """Key and text of each document, with its other columns in the struct ``row``,
    where their names can't clash with any that an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.struct(*others).alias("row"), row_key(), F.col("text").cast("string").alias("text"))


def with_row(docs: DataFrame, columns: str) -> StructType:
    """Schema of ``row`` as :func:`text_with_row` makes it, followed by ``columns``."""
    row = StructType([f for f in docs.schema if f.name != "text"])
    return StructType([*StructType().add("row", row), *StructType.fromDDL(columns)])


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the documents whose key is in ``keys``."""
    rows = docs.select(F.struct("*").alias("row"), row_key())
    return rows.join(keys.select("key"), "key", "left_anti").select("row.*")


def roughly_in(rows: DataFrame, keys: DataFrame, key: str, slots: int = 1 << 19) -> DataFrame:
    """Drop most ``rows`` whose 64-bit ``key`` isn't among ``keys``, before a join.

    The keys are boiled down to ``slots`` words of 64 bits, which are broadcast: at most
    so many rows, however many keys there are. Every row with a key in ``keys`` stays;
    the more keys share the bits, the more others stay too.
    """
    cell = F.xxhash64(key, F.lit(7))
    slot, bit = F.pmod(cell, F.lit(slots)).cast("int"), F.expr("1L << cast(_cell >> 58 & 63 as int)")
    bits = (
        keys.select(cell.alias("_cell"))
        .select(F.pmod("_cell", F.lit(slots)).cast("int").alias("_slot"), bit.alias("_bit"))
        .groupBy("_slot")
        .agg(F.bit_or("_bit").alias("_bits"))
    )
    marked = rows.withColumn("_cell", cell).withColumn("_slot", slot).join(F.broadcast(bits), "_slot")
    return marked.where(F.col("_bits").bitwiseAND(bit) != 0).select(rows.columns)
