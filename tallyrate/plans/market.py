"""Comparing rates over time, between publishers, and across providers and payers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrate.functions import fold_name
from tallyrate.functions.text import PLAN_SEPARATOR
from tallyrate.operators import exact_percentiles, rate_summary
from tallyrate.plans.common import ENTITY, RATE, current, r2
from tallyrate.plans.maintenance import entity_runs
from tallyrate.tables import PRICE_FACTS, read_table

CODE = ("billing_code_type", "billing_code")
PERCENTILES = (10, 25, 50, 75, 90)

# States that a market's name stands for; other markets cover all states.
MARKET_STATES = {"va": "VA", "md": "MD", "dc": "DC", "nc": "NC"}
DEFAULT_MARKET = "dc_metro"


def payer_key(plan_name: Column | str) -> Column:
    """Payer of a 'Payer — Plan' label, or the whole label if it names no plan."""
    return fold_name(F.substring_index(plan_name, PLAN_SEPARATOR, 1))


def _negotiated(facts: DataFrame) -> DataFrame:
    return current(facts).where(F.col("negotiated_type") == "negotiated")


def rate_changes(facts: DataFrame) -> DataFrame:
    """How each entity's median rates moved between its last two ingest runs.

    One row per entity and kind of rate found in either run; entities with a single
    run have none. Whether rows are current plays no part."""
    newest_first = Window.partitionBy("entity").orderBy(F.col("ingested").desc(), F.col("ingest_id").desc())
    last_two = (
        entity_runs(facts)
        .select(
            "entity",
            F.lead("ingest_id").over(newest_first).alias("old_ingest_id"),
            F.col("ingest_id").alias("new_ingest_id"),
            F.row_number().over(newest_first).alias("age"),
        )
        .where("age = 1 AND old_ingest_id IS NOT NULL")
        .drop("age")
    )
    kind = ["entity", *CODE, "plan_name", "billing_class", "negotiated_type", "old_ingest_id", "new_ingest_id"]
    rows = (
        facts.withColumn("entity", fold_name(ENTITY))
        .join(last_two, "entity")
        .where("ingest_id IN (old_ingest_id, new_ingest_id)")
        .select(*kind, (F.col("ingest_id") == F.col("new_ingest_id")).alias("is_new"), RATE)
    )
    medians = rate_summary(rows, [*kind, "is_new"]).withColumn("median", r2("median"))
    old, new = F.col("old_median"), F.col("new_median")
    return (
        medians.groupBy(*kind)
        .agg(
            F.max(F.when(~F.col("is_new"), F.col("median"))).alias("old_median"),
            F.max(F.when(F.col("is_new"), F.col("median"))).alias("new_median"),
        )
        .withColumn("pct_change", F.when(old != 0, (new - old) / old * 100))
        .withColumn(
            "change",
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .when(new > old, "raised")
            .when(new < old, "lowered")
            .otherwise("same"),
        )
    )


def published_rate_gap(facts: DataFrame) -> DataFrame:
    """Median rate by payer and code as hospitals publish it and as the payer does.

    A publishing company belongs to a payer if its name is the payer's or goes on
    after it ('Acme' takes in 'Acme of Virginia'). Names are matched by looking up every
    leading part of the company's name, so no name is compared with all others."""
    rows = _negotiated(facts)
    by_hospital = F.col("reporting_entity_type") == "hospital"
    hospital = rows.where(by_hospital).withColumn("payer", payer_key("plan_name")).where("payer <> ''")
    published = rows.where(~by_hospital)
    words = F.split(fold_name(ENTITY), " ")
    leading = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, F.lit(1), n), " "))
    payers = (
        published.select(ENTITY)
        .distinct()
        .select(ENTITY, F.explode(leading).alias("payer"))
        .join(hospital.select("payer").distinct(), "payer", "left_semi")
    )
    keys = ["payer", *CODE]

    def side(df: DataFrame, name: str) -> DataFrame:
        return rate_summary(df, keys).select(*keys, F.col("n").alias(f"{name}_count"), r2("median").alias(f"{name}_median"))

    both = side(hospital, "hospital").join(side(published.join(payers, ENTITY), "payer"), keys)
    gap = (F.col("hospital_median") - F.col("payer_median")) / F.col("payer_median") * 100
    return both.select(
        *keys,
        "hospital_count",
        "payer_count",
        "hospital_median",
        "payer_median",
        F.when(F.col("payer_median") != 0, gap).alias("gap_pct"),
    )


def provider_code_rates(facts: DataFrame) -> DataFrame:
    """Range and median of each provider's (NPI's) rates by code, with the provider's
    rank among all that have the code, cheapest first.

    The rank orders one row per provider and code, not price rows."""
    rows = (
        current(facts)
        .where(F.col("negotiated_type") != "percentage")
        .select(F.explode(F.array_distinct("npi")).alias("npi"), *CODE, RATE, fold_name(ENTITY).alias("payer"))
        .where("npi <> ''")
    )
    keys = ["npi", *CODE]
    cheapest_first = Window.partitionBy(*CODE).orderBy("median_rate")
    return (
        rate_summary(rows, keys, distinct_of="payer")
        .select(
            *keys,
            F.col("n").alias("rate_count"),
            F.col("min").alias("min_rate"),
            r2("median").alias("median_rate"),
            F.col("max").alias("max_rate"),
            F.col("distinct").cast("long").alias("payer_count"),
        )
        .withColumn("code_rank", F.rank().over(cheapest_first))
    )


def code_price_percentiles(facts: DataFrame) -> DataFrame:
    """Distribution of current negotiated rates by code and state."""
    return exact_percentiles(_negotiated(facts), [*CODE, "state_code"], PERCENTILES).withColumnRenamed("n", "rate_count")


def payer_hospital_matrix(facts: DataFrame) -> DataFrame:
    """Each payer's median rate by code and hospital, with the hospital's rank within
    the payer. All plans of a payer count together."""
    rows = (
        _negotiated(facts)
        .where((F.col("reporting_entity_type") == "hospital") & F.col("plan_name").isNotNull())
        .select(*CODE, payer_key("plan_name").alias("payer"), fold_name(ENTITY).alias("hospital"), RATE)
    )
    keys = [*CODE, "payer", "hospital"]
    cheapest_first = Window.partitionBy(*CODE, "payer").orderBy("median_rate")
    return (
        rate_summary(rows, keys)
        .select(*keys, F.col("n").alias("rate_count"), r2("median").alias("median_rate"))
        .withColumn("hospital_rank", F.rank().over(cheapest_first))
    )


def utc_text(moment: Column | str) -> Column:
    """ISO text of a timestamp in UTC, whatever the session's time zone. Microseconds
    are left out if they are zero."""
    micros = F.unix_micros(moment)
    rest = F.pmod(micros, F.lit(1_000_000))
    seconds = ((micros - rest) / 1_000_000).cast("long")
    of_day = F.pmod(seconds, F.lit(86_400))
    day = F.date_add(F.lit("1970-01-01").cast("date"), ((seconds - of_day) / 86_400).cast("int"))
    clock = F.format_string(
        "%02d:%02d:%02d",
        F.floor(of_day / 3600).cast("int"),
        F.floor(of_day % 3600 / 60).cast("int"),
        (of_day % 60).cast("int"),
    )
    text = F.concat(day.cast("string"), F.lit("T"), clock, F.when(rest > 0, F.format_string(".%06d", rest)).otherwise(""), F.lit("+00:00"))
    return F.when(micros.isNotNull(), text)


def market_rows(facts: DataFrame, market: str = DEFAULT_MARKET) -> DataFrame:
    """Current price rows of a market with dates and times as text, so that every value
    has a plain JSON form. Markets without a state of their own cover all states."""
    rows = current(facts)
    if market in MARKET_STATES:
        rows = rows.where(F.col("state_code") == MARKET_STATES[market])
    as_text = {
        "last_updated_on": F.col("last_updated_on").cast("string"),
        "expiration_date": F.col("expiration_date").cast("string"),
        "ingested_at": utc_text("ingested_at"),
    }
    return rows.withColumns(as_text)


# -- on a folder of tables -----------------------------------------------------


def run_rate_changes(spark: SparkSession, folder: str) -> DataFrame:
    changes = rate_changes(read_table(spark, folder, PRICE_FACTS))
    return changes.select(
        "entity",
        *CODE,
        "plan_name",
        "billing_class",
        "negotiated_type",
        "old_ingest_id",
        "new_ingest_id",
        "old_median",
        "new_median",
        "pct_change",
        "change",
    )


def run_published_rate_gap(spark: SparkSession, folder: str) -> DataFrame:
    return published_rate_gap(read_table(spark, folder, PRICE_FACTS))


def run_provider_code_rates(spark: SparkSession, folder: str) -> DataFrame:
    return provider_code_rates(read_table(spark, folder, PRICE_FACTS))


def run_code_price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return code_price_percentiles(read_table(spark, folder, PRICE_FACTS))


def run_payer_hospital_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return payer_hospital_matrix(read_table(spark, folder, PRICE_FACTS))


def run_market_rows(spark: SparkSession, folder: str) -> DataFrame:
    return market_rows(read_table(spark, folder, PRICE_FACTS))
