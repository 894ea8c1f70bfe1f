"""Quality scores of price rows: how far a rate lies from what is usual for its code.

The distance is taken from the median of all current rates of the same code and
negotiated type, in units of their median distance. Both medians are exact decimals, so a
score never depends on rounding or on the order of rows. They are found on counted
values, and codes with very many rates are split by value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrate.operators.stats import middle_places, values_at
from tallyrate.plans.common import RATE, current
from tallyrate.tables import PRICE_FACTS, read_table

KEYS = ["billing_code_type", "billing_code", "negotiated_type"]
# Points a rate loses for each unit of distance.
POINTS_PER_SPREAD = 10
# A rate as written, and with one and two more digits for halves.
_RATE, _MEDIAN, _SPREAD = "decimal(27,18)", "decimal(28,19)", "decimal(29,20)"


def _middle(kind: str) -> Column:
    low, high = F.col("low").cast(kind), F.col("high").cast(kind)
    return (low + (high - low) * F.lit("0.5").cast("decimal(1,1)")).cast(kind)


def usual_rates(facts: DataFrame) -> DataFrame:
    """``median`` and ``spread`` of current rates for each code and negotiated type."""
    rate = F.col(RATE).try_cast(_RATE).alias("v")
    rates = current(facts).select(*KEYS, rate).groupBy(*KEYS, "v").agg(F.count("*").alias("c"))
    rates = rates.where("v is not null")
    medians = values_at(rates, KEYS, middle_places).select(*KEYS, _middle(_MEDIAN).alias("median"))
    away = F.abs(F.col("v").cast(_MEDIAN) - F.col("median")).cast(_MEDIAN).alias("v")
    distances = rates.join(medians, KEYS).select(*KEYS, away, "c").groupBy(*KEYS, "v").agg(F.sum("c").alias("c"))
    spreads = values_at(distances, KEYS, middle_places).select(*KEYS, _middle(_SPREAD).alias("spread"))
    return medians.join(spreads, KEYS)


def score_facts(facts: DataFrame) -> DataFrame:
    """``facts`` with data_quality_score filled for current rows, and the code_median and
    spread it rests on.

    A rate at the median scores 100 and loses 10 points for each spread it lies away, down
    to 0. Where all rates but a few are equal, the spread is 0 and any other rate scores 0.
    Rates that aren't numbers, or from 10^9 on, have no score."""
    away = F.abs(F.col(RATE).try_cast(_RATE).cast(_MEDIAN) - F.col("median")).cast(_MEDIAN)
    # Halves round up: (201 s - 20 d) div 2 s, with distance d and spread s.
    double = (F.col("spread") * F.lit(2)).cast("decimal(31,20)")
    doubled = F.col("spread") * F.lit(201) - away * F.lit(2 * POINTS_PER_SPREAD)
    score = F.when(F.col("spread") == 0, F.when(away == 0, 100).otherwise(0)).when(doubled <= 0, 0)
    score = score.otherwise((doubled - doubled % double) / double).cast("smallint")
    usual = usual_rates(facts).withColumn("is_current", F.lit(True))
    joined = facts.join(usual, [*KEYS, "is_current"], "left").withColumn(
        "data_quality_score", F.when(F.col("is_current"), score).otherwise(F.col("data_quality_score"))
    )
    return joined.select(
        *facts.columns, F.col("median").cast("double").alias("code_median"), F.col("spread").cast("double").alias("spread")
    )


def price_quality_scores(facts: DataFrame) -> DataFrame:
    """Current price rows with their score and what it rests on."""
    return current(score_facts(facts)).select(
        "ingest_id", "file_id", "reporting_entity_name", "state_code", "plan_name", "billing_code_type", "billing_code",
        "billing_class", "negotiated_type", RATE, "code_median", "spread", "data_quality_score",
    )


def run_price_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    return price_quality_scores(read_table(spark, folder, PRICE_FACTS))
