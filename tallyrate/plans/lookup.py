"""Structured lookups, price comparisons, display formatting, the hospital
registry and billing-code validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrate.functions import round_half_away
from tallyrate.operators import network_of
from tallyrate.operators.networks import DEFAULT_NETWORKS, NetworkRules
from tallyrate.plans.common import ENTITY, RATE, codes_filter, current, plan_matches
from tallyrate.tables import CODE_CANDIDATES, HOSPITAL_REGISTRY, PRICE_FACTS, read_table

INTENT_OUTPUT = (
    ENTITY,
    "network",
    "state_code",
    "billing_code_type",
    "billing_code",
    "name",
    "plan_name",
    "billing_class",
    "negotiated_type",
    RATE,
)


def intent_lookup(
    facts: DataFrame,
    state: str | None = None,
    networks: Sequence[str] | None = None,
    codes: Sequence[tuple[str, str | None]] | None = None,
    terms: Sequence[str] | None = None,
    plan_fragment: str | None = None,
    rules: NetworkRules = DEFAULT_NETWORKS,
) -> DataFrame:
    """Current rows matching a structured question; every parameter optional.

    Codes and name terms are alternatives (a row matches either); all other
    parameters narrow the result. The state filter is applied to the scan so
    that a table partitioned by state reads only that partition."""
    rows = current(facts)
    if state is not None:
        rows = rows.where(F.col("state_code") == F.lit(state))
    cond = None
    if codes:
        cond = codes_filter(codes)
    if terms:
        for term in terms:
            t = F.coalesce(F.lower(F.col("name")).contains(term.lower()), F.lit(False))
            cond = t if cond is None else (cond | t)
    if cond is not None:
        rows = rows.where(cond)
    if plan_fragment is not None:
        rows = rows.where(plan_matches(plan_fragment))
    rows = rows.withColumn("network", network_of(ENTITY, rules))
    if networks:
        rows = rows.where(F.col("network").isin(list(networks)))
    return rows.select(*INTENT_OUTPUT)


# -- price comparison ----------------------------------------------------------

COMPARE_OUTPUT = (
    "network_name",
    "procedure_name",
    "normalized_name",
    "billing_code",
    "billing_code_type",
    "billing_class",
    "negotiated_type",
    RATE,
    "plan_name",
    "city",
    "state_code",
    "zip_code",
    "last_updated",
)
MAX_COMPARE_LIMIT = 200


def is_code_query(procedure: str) -> bool:
    """A procedure text is treated as a billing code when, without '-', it is
    non-empty letters and digits only and it has at most 8 characters."""
    stripped = procedure.replace("-", "")
    return bool(stripped) and stripped.isalnum() and len(procedure) <= 8


def _like_pattern(procedure: str) -> str:
    return "%" + procedure.lower() + "%"


def compare_prices(facts: DataFrame, procedure: str, state: str, limit: int = 50) -> DataFrame:
    """The cheapest rows for a procedure (code or text) in one state, at most
    ``limit`` (capped at 200). A distributed top-k: each task keeps its own
    best ``limit`` rows and only those reach the final merge."""
    limit = max(0, min(int(limit), MAX_COMPARE_LIMIT))
    rows = facts.where(F.col("state_code") == F.lit(state.upper()))
    if is_code_query(procedure):
        rows = rows.where(F.col("billing_code") == F.lit(procedure.upper()))
    else:
        pattern = F.lit(_like_pattern(procedure))
        no_escape = F.lit("\u0000")
        rows = rows.where(
            F.coalesce(F.like(F.lower(F.col("normalized_name")), pattern, no_escape), F.lit(False))
            | F.coalesce(F.like(F.lower(F.col("name")), pattern, no_escape), F.lit(False))
        )
    out = rows.select(
        F.col(ENTITY).alias("network_name"),
        F.col("name").alias("procedure_name"),
        "normalized_name",
        "billing_code",
        "billing_code_type",
        "billing_class",
        "negotiated_type",
        RATE,
        "plan_name",
        "city",
        "state_code",
        "zip_code",
        F.date_format("last_updated_on", "yyyy-MM-dd").alias("last_updated"),
    )
    order = [F.col(RATE).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in COMPARE_OUTPUT if c != RATE]
    return out.orderBy(*order).limit(limit)


def compare_stats(facts: DataFrame, procedure: str, state: str, limit: int = 50) -> DataFrame:
    """Minimum, maximum, upper median, mean and count over the compared rows
    (at most 200 rows, so the sorted list of rates is bounded)."""
    rows = compare_prices(facts, procedure, state, limit)
    sorted_rates = F.sort_array(F.collect_list(RATE))
    agg = rows.agg(
        F.min(RATE).alias("min_rate"),
        F.max(RATE).alias("max_rate"),
        F.get(sorted_rates, F.floor(F.count(RATE) / 2).cast("int")).alias("median_rate"),
        F.avg(RATE).alias("mean_rate"),
        F.count(RATE).alias("rate_count"),
    )
    return agg.where(F.col("rate_count") > 0)


def price_tier(facts: DataFrame, procedure: str, state: str, limit: int = 50) -> DataFrame:
    """Each compared row labelled low, mid or high against the upper median.

    The compared rows are at most 200, so the median is taken with a window
    over them instead of a second scan of the fact table."""
    rows = compare_prices(facts, procedure, state, limit)
    whole = Window.partitionBy(F.lit(0))
    rates = F.sort_array(F.collect_list(RATE).over(whole))
    m = F.get(rates, F.floor(F.count(RATE).over(whole) / 2).cast("int"))
    ratio = F.col(RATE) / F.col("__m")
    return rows.withColumn("__m", m).select(
        "network_name",
        "plan_name",
        RATE,
        F.when(ratio < 0.85, "low").when(ratio > 1.2, "high").otherwise("mid").alias("tier"),
        ((F.col(RATE) - F.col("__m")) / F.col("__m") * 100.0).alias("delta_pct"),
    )


def format_rate(facts: DataFrame) -> DataFrame:
    """Display texts of every distinct current rate: whole dollars and a
    one-decimal percentage, both with thousands separators. Values are
    rounded half away from zero on the exact double first, so the formatter
    never meets a tie."""
    rates = current(facts).select(RATE).distinct()
    dollars = round_half_away(F.col(RATE), 0)
    pct = round_half_away(F.col(RATE), 1)
    return rates.select(
        RATE,
        F.concat(F.lit("$"), F.format_number(dollars, 0)).alias("currency_text"),
        F.concat(F.format_number(pct, 1), F.lit("%")).alias("percent_text"),
    )


# -- registry and code validation ------------------------------------------------


def registry_counts(registry: DataFrame) -> DataFrame:
    """Hospitals, states and hospitals with a URL per network, plus a total."""
    aggs = [
        F.count(F.lit(1)).alias("hospital_count"),
        F.count_distinct("state_code").alias("state_count"),
        F.count_if(F.length("url") > 0).alias("with_url"),
    ]
    per = registry.groupBy("network").agg(*aggs)
    total = registry.agg(*aggs).select(F.lit("total").alias("network"), "*")
    return per.unionByName(total)


def registry_filter(
    registry: DataFrame, hospital_ids: Sequence[str] | None = None, networks: Sequence[str] | None = None
) -> DataFrame:
    """Registry rows a run targets: given ids, else given networks, else all."""
    if hospital_ids is not None:
        return registry.where(F.col("hospital_id").isin(list(hospital_ids)))
    if networks is not None:
        return registry.where(F.col("network").isin(list(networks)))
    return registry


def code_validate(
    candidates: DataFrame, facts: DataFrame, state: str | None = None, threshold: float = 0.9
) -> DataFrame:
    """Proposed codes kept when they occur in the price data (any row, any
    type) or carry a confidence of at least ``threshold``.

    The known codes are reduced to distinct values before the join (a
    pre-aggregation that shrinks the fact side to the code vocabulary)."""
    known = facts
    if state is not None:
        known = known.where(F.col("state_code") == F.lit(state))
    known = known.select("billing_code").distinct().withColumn("found", F.lit(True))
    joined = candidates.join(known, "billing_code", "left")
    found = F.coalesce(F.col("found"), F.lit(False))
    return joined.where(found | (F.coalesce(F.col("confidence"), F.lit(-1.0)) >= F.lit(threshold))).select(
        "candidate_id", "request_id", "billing_code", "billing_code_type", "confidence", found.alias("found")
    )


# -- standing runs ---------------------------------------------------------------

COMPARE_PROCEDURE = "20602"
COMPARE_TEXT = "knee"
COMPARE_STATE = "va"


def run_intent_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return intent_lookup(
        read_table(spark, folder, PRICE_FACTS),
        state="VA",
        codes=[("20602", "CPT"), ("14084", None)],
        terms=["knee"],
    )


def run_compare_prices(spark: SparkSession, folder: str) -> DataFrame:
    return compare_prices(read_table(spark, folder, PRICE_FACTS), COMPARE_PROCEDURE, COMPARE_STATE)


def run_compare_stats(spark: SparkSession, folder: str) -> DataFrame:
    return compare_stats(read_table(spark, folder, PRICE_FACTS), COMPARE_PROCEDURE, COMPARE_STATE)


def run_price_tier(spark: SparkSession, folder: str) -> DataFrame:
    return price_tier(read_table(spark, folder, PRICE_FACTS), COMPARE_PROCEDURE, COMPARE_STATE)


def run_format_rate(spark: SparkSession, folder: str) -> DataFrame:
    return format_rate(read_table(spark, folder, PRICE_FACTS))


def run_registry_counts(spark: SparkSession, folder: str) -> DataFrame:
    return registry_counts(read_table(spark, folder, HOSPITAL_REGISTRY))


def run_registry_filter(spark: SparkSession, folder: str) -> DataFrame:
    return registry_filter(read_table(spark, folder, HOSPITAL_REGISTRY), networks=["ridgeway", "bayfield"])


def run_code_validate(spark: SparkSession, folder: str) -> DataFrame:
    return code_validate(read_table(spark, folder, CODE_CANDIDATES), read_table(spark, folder, PRICE_FACTS))
