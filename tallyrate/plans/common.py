"""Filters and small helpers shared by the pricing jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrate.functions import contains_ci, round_half_away
from tallyrate.operators import network_of
from tallyrate.operators.networks import DEFAULT_NETWORKS, NetworkRules

# Parameters of the standing reports: the most common knee-procedure code in
# the loaded data, a payer of that market and the network it is compared with.
DEFAULT_CODE = "20602"
DEFAULT_CODE_TYPE = "CPT"
DEFAULT_PAYER = "keystone valley"
DEFAULT_NETWORK = "Ridgeway Health"
DEFAULT_TARGET_NETWORK = "Bayfield Health System"
DEFAULT_HOSPITAL_FRAGMENT = "ridgeway"
DEFAULT_STATE = "VA"

ENTITY = "reporting_entity_name"
RATE = "negotiated_rate"


def current(facts: DataFrame) -> DataFrame:
    """Rows of the latest ingest of each entity (is_current true)."""
    return facts.where(F.col("is_current") == F.lit(True))


def code_rows(facts: DataFrame, code: str, code_type: str | None) -> DataFrame:
    """Current rows of one billing code (and code type when given)."""
    cond = F.col("billing_code") == F.lit(code)
    if code_type is not None:
        cond = cond & (F.col("billing_code_type") == F.lit(code_type))
    return current(facts).where(cond)


def with_network(df: DataFrame, rules: NetworkRules = DEFAULT_NETWORKS) -> DataFrame:
    return df.withColumn("network", network_of(ENTITY, rules))


def in_network(df: DataFrame, label: str, rules: NetworkRules = DEFAULT_NETWORKS) -> DataFrame:
    return df.where(network_of(ENTITY, rules) == F.lit(label))


def plan_matches(fragment: str) -> Column:
    """plan_name contains the fragment, case-insensitively (null never matches)."""
    return F.coalesce(contains_ci("plan_name", fragment), F.lit(False))


def r2(c: Column | str) -> Column:
    return round_half_away(c, 2)


def bin_asc(name: str) -> Column:
    """Ascending, nulls last; Spark compares strings by UTF-8 bytes."""
    return F.col(name).asc_nulls_last()


def one_row_or_default(df: DataFrame, defaults: dict[str, object], schema: str) -> DataFrame:
    """Exactly one row: the single row of ``df`` if present, else ``defaults``.

    ``df`` holds at most one row; the union with a literal row is folded by a
    global aggregate, so no join is needed.
    """
    spark = df.sparkSession
    fallback = spark.createDataFrame([tuple(defaults.values())], schema)
    cols = list(defaults)
    tagged = df.select(*cols, F.lit(1).alias("__real")).unionByName(
        fallback.select(*cols, F.lit(0).alias("__real"))
    )
    return tagged.agg(
        *[F.max_by(F.col(c), F.col("__real")).alias(c) for c in cols]
    )


def codes_filter(codes: Sequence[tuple[str, str | None]]) -> Column | None:
    cond = None
    for code, code_type in codes:
        c = F.col("billing_code") == F.lit(code)
        if code_type is not None:
            c = c & (F.col("billing_code_type") == F.lit(code_type))
        cond = c if cond is None else (cond | c)
    return cond
