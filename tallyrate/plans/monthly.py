"""Market prices month by month, from stored summaries of ingest runs.

A run's rows never change, so each run is summarised once: per entity and billing code the
number of rates and a quantile sketch of them. Sketches merge, so the price of a code in a
month comes from the summaries of the runs that were valid then, and a refresh reads only
the rows of runs that have no summary yet."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrate.functions import fold_name
from tallyrate.plans.common import ENTITY, RATE
from tallyrate.session import checkpoint_dir
from tallyrate.tables import PRICE_FACTS, read_stored, read_table

CODE = ["billing_code_type", "billing_code"]
QUANTILES = {"p25": 0.25, "median_rate": 0.5, "p75": 0.75}
# Size of a sketch. Ranks are off by 0.5 % at most in 99 of 100 cases; groups with fewer
# rates than this are kept whole.
SKETCH_SIZE = 800

SUMMARY = (
    "ingest_id string, run_time timestamp, entity string, billing_code_type string, billing_code string, "
    "rate_count long, sketch binary"
)


def summarise_runs(facts: DataFrame, summarised: DataFrame) -> DataFrame:
    """Summaries of the runs of ``facts`` that ``summarised`` (ingest_id) doesn't list.

    One row per run, entity and billing code with a rate that isn't a percentage, and one
    without code for each run and entity, so that a run without rates is known too. Runs
    without a time are left out. A run's rows must all be there when it is summarised."""
    new = facts.join(summarised.select("ingest_id").distinct(), "ingest_id", "left_anti")
    rows = new.select("ingest_id", "ingested_at", fold_name(ENTITY).alias("entity"), "negotiated_type", *CODE, RATE)
    times = rows.groupBy("ingest_id").agg(F.max("ingested_at").alias("run_time")).where("run_time is not null")
    runs = rows.select("ingest_id", "entity").distinct()
    priced = rows.where("negotiated_type != 'percentage'").groupBy("ingest_id", "entity", *CODE)
    codes = priced.agg(F.count("*").alias("rate_count"), F.kll_sketch_agg_double(RATE, SKETCH_SIZE).alias("sketch"))
    whole = codes.unionByName(runs, allowMissingColumns=True).join(times, "ingest_id")
    return whole.select(*[c.split()[0] for c in SUMMARY.split(", ")])


def monthly_prices(summaries: DataFrame) -> DataFrame:
    """Each billing code's market price in every month from the first run to the last.

    At the end of a month an entity's latest run so far is valid. Returns month (its first
    day), code, entity_count, rate_count and the approximate quartiles of the rates."""
    month = F.trunc(F.to_utc_timestamp("run_time", F.current_timezone()), "month")
    runs = summaries.where("billing_code is null").select("entity", "ingest_id", "run_time", month.alias("since"))
    by_time = Window.partitionBy("entity").orderBy("run_time", "ingest_id")
    last = runs.agg(F.max("since")).scalar()
    until = F.coalesce(F.add_months(F.lead("since").over(by_time), -1), last)
    valid = runs.withColumn("until", until).where("since <= until")
    months = valid.select("entity", "ingest_id", F.explode(F.expr("sequence(since, until, interval 1 month)")).alias("month"))
    merged = (
        summaries.where("billing_code is not null")
        .join(months, ["entity", "ingest_id"])
        .groupBy("month", *CODE)
        .agg(
            F.count("*").alias("entity_count"),
            F.sum("rate_count").alias("rate_count"),
            F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("month", *CODE, "entity_count", "rate_count", *quantiles)


def refresh_monthly_prices(spark: SparkSession, facts: DataFrame, summary_path: str) -> DataFrame:
    """Add the summaries of new runs to the table at ``summary_path``, which the first call
    makes, and return the monthly prices from all of them."""
    known = read_stored(spark, summary_path, SUMMARY)
    summarise_runs(facts, known).write.mode("append").parquet(summary_path)
    return monthly_prices(spark.read.schema(SUMMARY).parquet(summary_path))


def run_monthly_code_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's prices by month; its summaries go below the shared checkpoint folder."""
    path = f"{checkpoint_dir(spark)}/tallyrate/run-summaries-{uuid.uuid4().hex}"
    return refresh_monthly_prices(spark, read_table(spark, folder, PRICE_FACTS), path)
