"""The price tables in the session's catalog, for people who ask in SQL."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrate.tables import FILE_INDEX, PRICE_FACTS, table_path

SUMMARY_VIEW = "va_price_summary"
SUMMARY_STATE = "VA"


def _rounded(amount: str) -> str:
    """SQL for a positive double rounded to cents, halves up by its exact binary value: the
    product with 100 is compared with a half together with its own rounding error."""
    high = f"({amount} * 134217729D - ({amount} * 134217729D - {amount}))"
    error = f"(({high} * 100D - {amount} * 100D) + ({amount} - {high}) * 100D)"
    rest = f"({amount} * 100D - floor({amount} * 100D))"
    up = f"{rest} > 0.5D OR ({rest} = 0.5D AND {error} >= 0D)"
    return f"(floor({amount} * 100D) + if({up}, 1, 0)) / 100D"


def summary_query(facts: str, state: str) -> str:
    """SQL that summarises a state's current negotiated rates by entity, normalised name,
    code and billing class. Means and deviations come from exact decimal sums."""
    amounts = ("min_rate", "max_rate", "median_rate", "avg_rate", "stddev_rate")
    return f"""
    WITH rates AS (
        SELECT reporting_entity_name AS network, normalized_name, billing_code_type || ' ' || billing_code AS code,
               billing_class, negotiated_rate AS rate, CAST(negotiated_rate AS DECIMAL(13, 4)) AS amount
        FROM {facts}
        WHERE state_code = '{state}' AND is_current AND negotiated_type = 'negotiated'
    ), sums AS (
        SELECT network, normalized_name, code, billing_class, count(*) AS rate_count, min(rate) AS min_rate,
               max(rate) AS max_rate, median(rate) AS median_rate, CAST(count(*) AS DECIMAL(10, 0)) AS n,
               CAST(sum(amount) AS DECIMAL(18, 4)) AS total, CAST(sum(amount * amount) AS DECIMAL(28, 8)) AS squares
        FROM rates
        GROUP BY ALL
    ), moments AS (
        SELECT *, CAST(total / n AS DOUBLE) AS avg_rate,
               if(n > 1, sqrt(CAST((n * squares - total * total) / (n * (n - 1)) * 10000 AS DOUBLE)) / 100D, NULL) AS stddev_rate
        FROM sums
    )
    SELECT network, normalized_name, code, billing_class, rate_count,
           {", ".join(f"{_rounded(a)} AS {a}" for a in amounts)}
    FROM moments"""


def register_prices(
    spark: SparkSession, facts_path: str, index_path: str, drop_existing: bool = False, schema: str = "default"
) -> DataFrame:
    """Register the stored price facts and file index as tables of the catalog's
    ``schema``, with a view of Virginia's prices over them.

    The tables point to the stored files; nothing is copied, and dropping them leaves the
    files. ``drop_existing`` replaces tables of these names, otherwise they are kept; the
    view is always replaced. Returns object_name, object_type and row_count."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
    for name, path in ((PRICE_FACTS, facts_path), (FILE_INDEX, index_path)):
        if drop_existing:
            spark.sql(f"DROP TABLE IF EXISTS `{schema}`.{name}")
        if not spark.catalog.tableExists(f"`{schema}`.{name}"):
            spark.catalog.createTable(f"`{schema}`.{name}", path, "parquet")
    query = summary_query(f"`{schema}`.{PRICE_FACTS}", SUMMARY_STATE)
    spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.{SUMMARY_VIEW} AS {query}")
    counts = [
        spark.table(f"`{schema}`.{name}")
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("object_name"), F.lit(kind).alias("object_type"), "row_count")
        for name, kind in ((PRICE_FACTS, "table"), (FILE_INDEX, "table"), (SUMMARY_VIEW, "view"))
    ]
    return counts[0].union(counts[1]).union(counts[2])


def run_price_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Register the folder's tables, in a schema of their own for each folder."""
    schema = "prices_" + hashlib.sha256(folder.encode()).hexdigest()[:12]
    return register_prices(spark, table_path(folder, PRICE_FACTS), table_path(folder, FILE_INDEX), schema=schema)
