"""Table names and readers for a folder of Parquet tables."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrate.session import checkpoint_dir

PRICE_FACTS = "price_facts"
HOSPITAL_REGISTRY = "hospital_registry"
CHARGE_FILES = "charge_files"
NETWORK_FILES = "network_files"
TOC_FILES = "toc_files"
FILE_INDEX = "file_index"
CODE_CANDIDATES = "code_candidates"

# Fact columns that may never be null.
FACT_NOT_NULL = (
    "ingest_id",
    "file_id",
    "reporting_entity_name",
    "billing_code_type",
    "billing_code",
    "negotiated_type",
    "negotiated_rate",
    "state_code",
)

# Keys up to which a list of names or ids is sent to every executor (about 100 MB).
BROADCAST_KEYS = 1_000_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``; an empty one if nothing has been stored there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back, so that steps which
    use it several times don't compute it each time, and a lost executor costs little."""
    path = f"{checkpoint_dir(df.sparkSession)}/tallyrate/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_keys(keys: DataFrame, name: str) -> DataFrame:
    """The distinct rows of ``keys``, stored, to be joined to a large table. Unless they are very
    many they are broadcast, so that the large table isn't shuffled for the join."""
    keys = staged(keys.distinct(), name)
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
