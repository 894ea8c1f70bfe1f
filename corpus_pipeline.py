"""From raw documents to training sequences, in five steps.

Each step is a function of (spark, docs, folder) that returns a DataFrame. ``run``
writes every result as Parquet below the cluster's shared checkpoint folder and hands
what it reads back to the next step. All steps but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrate.llm.near_copies import without_near_copies
from tallyrate.llm.packing import pack_documents
from tallyrate.llm.personal_data import without_personal_data
from tallyrate.llm.quality import quality_verdicts
from tallyrate.llm.repeated_text import remove_repeated_text
from tallyrate.llm.stage import staged, without
from tallyrate.tables import read_table


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """Rows of ``changed`` (row, text) in the columns of ``docs``, with n_chars set
    anew."""
    fresh = {"text": F.col("text"), "n_chars": F.length("text").cast(dict(docs.dtypes).get("n_chars", "int"))}
    return changed.select(*[fresh.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or hold little but their
    host's page furniture."""
    return without(docs, quality_verdicts(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out that occur more than once in the corpus."""
    return _with_text(docs, remove_repeated_text(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind. Copies are gone by now."""
    return _with_text(docs, without_personal_data(docs, has_copies=False))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack into sequences; one row per piece of a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("repeated text", cut_repeated_text),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all steps to the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = staged(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
