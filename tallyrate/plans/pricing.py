"""Pricing questions over the price fact table.

Every function takes the fact DataFrame (plus plain parameters) and returns a
DataFrame; nothing is collected. Filters are written first so that Catalyst
pushes them into the Parquet scan, and only the columns a question needs are
referenced, so the scan reads just those. Medians are exact and skew-safe
(see :mod:`tallyrate.operators.stats`); aggregated per-hospital or per-network
results are bounded by the number of entities, so second-level ranking windows
over them are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrate.functions import round_half_away
from tallyrate.operators import OTHER, network_of, rate_summary
from tallyrate.operators.networks import DEFAULT_NETWORKS, NetworkRules
from tallyrate.plans.common import (
    DEFAULT_CODE,
    DEFAULT_CODE_TYPE,
    DEFAULT_HOSPITAL_FRAGMENT,
    DEFAULT_NETWORK,
    DEFAULT_PAYER,
    DEFAULT_TARGET_NETWORK,
    ENTITY,
    RATE,
    bin_asc,
    code_rows,
    current,
    in_network,
    one_row_or_default,
    plan_matches,
    r2,
    with_network,
)
from tallyrate.tables import PRICE_FACTS, read_table


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRICE_FACTS)


def _lowest(summary: DataFrame, name_col: str) -> DataFrame:
    """Row with the smallest exact median; ties to the smaller name."""
    return summary.orderBy(F.col("median").asc(), F.col(name_col).asc()).limit(1)


# -- single-code questions ---------------------------------------------------


def lowest_median_hospital(facts: DataFrame, code: str, code_type: str) -> DataFrame:
    """Hospital with the lowest median rate for one code."""
    s = rate_summary(code_rows(facts, code, code_type), [ENTITY])
    return _lowest(s, ENTITY).select(
        ENTITY, r2("median").alias("median_rate"), F.col("n").alias("rate_count")
    )


def global_code_median(facts: DataFrame, code: str, code_type: str) -> DataFrame:
    """One market-wide median for a code; always one row (null median, zero
    counts when the code has no current rows)."""
    s = rate_summary(code_rows(facts, code, code_type), [], distinct_of=ENTITY).select(
        r2("median").alias("median_rate"),
        F.col("n").alias("rate_count"),
        F.col("distinct").cast("bigint").alias("hospital_count"),
    )
    return one_row_or_default(
        s,
        {"median_rate": None, "rate_count": 0, "hospital_count": 0},
        "median_rate double, rate_count bigint, hospital_count bigint",
    )


def hospital_code_median_max(facts: DataFrame, code: str, code_type: str) -> DataFrame:
    """Every hospital reporting a code, with its median and maximum rate."""
    s = rate_summary(code_rows(facts, code, code_type), [ENTITY])
    return s.select(
        ENTITY,
        r2("median").alias("median_rate"),
        F.col("max").alias("max_rate"),
        F.col("n").alias("rate_count"),
    )


def global_code_min(facts: DataFrame, code: str, code_type: str) -> DataFrame:
    """Lowest rate for a code and every hospital where it occurs."""
    rows = code_rows(facts, code, code_type).select(ENTITY, RATE)
    low = rows.agg(F.min(RATE).alias("min_rate")).where(F.col("min_rate").isNotNull())
    # equi-join on the rate with the one-row minimum (broadcast: one row by construction)
    return rows.join(F.broadcast(low), rows[RATE] == low["min_rate"]).select(ENTITY, "min_rate").distinct()


def hospital_plan_count(facts: DataFrame, fragment: str) -> DataFrame:
    """Distinct plan labels per hospital whose name contains a fragment."""
    rows = current(facts).where(F.lower(F.col(ENTITY)).contains(fragment.lower()))
    return rows.groupBy(ENTITY).agg(
        F.count_distinct("plan_name").alias("plan_count"),
        F.count(F.lit(1)).alias("rate_count"),
    )


def hospitals_missing_code(
    facts: DataFrame, code: str, code_type: str, state: str | None = None
) -> DataFrame:
    """Hospitals in scope with no current rate for a code (one aggregation,
    no anti-join: the code rows are counted alongside all rows)."""
    scope = current(facts)
    if state is not None:
        scope = scope.where(F.col("state_code") == F.lit(state))
    hit = (F.col("billing_code") == F.lit(code)) & (F.col("billing_code_type") == F.lit(code_type))
    return (
        scope.groupBy(ENTITY)
        .agg(F.count(F.lit(1)).alias("record_count"), F.count_if(hit).alias("__hits"))
        .where(F.col("__hits") == 0)
        .select(ENTITY, "record_count")
    )


def hospital_code_median(facts: DataFrame, code: str, code_type: str, fragment: str) -> DataFrame:
    """Median of a code over the hospitals whose names contain a fragment."""
    rows = code_rows(facts, code, code_type).where(
        F.lower(F.col(ENTITY)).contains(fragment.lower())
    )
    s = rate_summary(rows, [], distinct_of=ENTITY).select(
        r2("median").alias("median_rate"),
        F.col("n").alias("rate_count"),
        F.col("distinct").cast("bigint").alias("hospital_count"),
    )
    return one_row_or_default(
        s,
        {"median_rate": None, "rate_count": 0, "hospital_count": 0},
        "median_rate double, rate_count bigint, hospital_count bigint",
    )


def code_rates_ascending(facts: DataFrame, code: str, code_type: str) -> DataFrame:
    """Every current rate of a code, cheapest first (a global range sort)."""
    return (
        code_rows(facts, code, code_type)
        .select(ENTITY, "plan_name", "billing_class", "negotiated_type", RATE, "state_code")
        .orderBy(F.col(RATE).asc_nulls_last(), bin_asc(ENTITY), bin_asc("plan_name"))
    )


def records_per_hospital(facts: DataFrame) -> DataFrame:
    """Current records and distinct codes per reporting entity."""
    return current(facts).groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("billing_code_type", "billing_code").alias("code_count"),
    )


def highest_single_rate(facts: DataFrame) -> DataFrame:
    """The most expensive current rate with its hospital, code and plan."""
    cols = [ENTITY, "billing_code_type", "billing_code", "name", "plan_name", "negotiated_type", RATE]
    rows = current(facts).select(*cols)
    top = rows.agg(F.max(RATE).alias("__max")).where(F.col("__max").isNotNull())
    # equi-join on the rate with the one-row maximum (broadcast: one row by construction)
    return rows.join(F.broadcast(top), rows[RATE] == top["__max"]).select(*cols).distinct()


def network_median_compare(
    facts: DataFrame,
    code: str,
    code_type: str,
    networks: Sequence[str] = (DEFAULT_NETWORK, DEFAULT_TARGET_NETWORK),
    rules: NetworkRules = DEFAULT_NETWORKS,
) -> DataFrame:
    """Median of a code in each chosen network."""
    rows = with_network(code_rows(facts, code, code_type), rules).where(
        F.col("network").isin(list(networks))
    )
    s = rate_summary(rows, ["network"], distinct_of=ENTITY)
    return s.select(
        "network",
        r2("median").alias("median_rate"),
        F.col("n").alias("rate_count"),
        F.col("distinct").cast("bigint").alias("hospital_count"),
    )


def payer_rates_at_network(
    facts: DataFrame, payer: str, network: str, code: str, code_type: str,
    rules: NetworkRules = DEFAULT_NETWORKS,
) -> DataFrame:
    """One payer's rates for a code at each hospital of a network."""
    rows = in_network(code_rows(facts, code, code_type), network, rules).where(plan_matches(payer))
    return rows.select(ENTITY, "plan_name", "billing_class", "negotiated_type", RATE)


def lowest_median_network(
    facts: DataFrame, code: str, code_type: str, rules: NetworkRules = DEFAULT_NETWORKS
) -> DataFrame:
    """Named networks ranked by median for a code (ties share a rank)."""
    rows = with_network(code_rows(facts, code, code_type), rules).where(F.col("network") != OTHER)
    s = rate_summary(rows, ["network"]).select(
        "network", r2("median").alias("median_rate"), F.col("n").alias("rate_count")
    )
    return s.withColumn(
        "median_rank", F.rank().over(Window.partitionBy(F.lit(0)).orderBy("median_rate"))
    )


def payer_network_by_hospital(
    facts: DataFrame, payer: str, network: str, code: str, code_type: str,
    rules: NetworkRules = DEFAULT_NETWORKS,
) -> DataFrame:
    """One payer's rates for a code, by hospital within one network."""
    rows = in_network(code_rows(facts, code, code_type), network, rules).where(plan_matches(payer))
    s = rate_summary(rows, [ENTITY], distinct_of="plan_name")
    return s.select(
        ENTITY,
        F.col("min").alias("min_rate"),
        r2("median").alias("median_rate"),
        F.col("max").alias("max_rate"),
        F.col("n").alias("rate_count"),
        F.col("distinct").cast("bigint").alias("plan_count"),
    )


def median_high_low_ratio(facts: DataFrame, code: str, code_type: str) -> DataFrame:
    """Ratio of the highest to the lowest hospital median for a code."""
    per = rate_summary(code_rows(facts, code, code_type), [ENTITY])
    return (
        per.agg(
            F.max("median").alias("__hi"),
            F.min("median").alias("__lo"),
            F.count(F.lit(1)).alias("hospital_count"),
        )
        .where(F.col("hospital_count") > 0)
        .select(
            r2("__hi").alias("max_median"),
            r2("__lo").alias("min_median"),
            r2(F.col("__hi") / F.col("__lo")).alias("ratio"),
            "hospital_count",
        )
    )


def state_group_compare(
    facts: DataFrame,
    code: str,
    code_type: str,
    billing_class: str | None = None,
    groups: Sequence[tuple[str, Sequence[str]]] = (("VA", ("VA",)), ("MD/DC", ("MD", "DC"))),
) -> DataFrame:
    """Median and mean of a code in two (or more) groups of states."""
    rows = code_rows(facts, code, code_type)
    if billing_class is not None:
        rows = rows.where(F.col("billing_class") == F.lit(billing_class))
    label = None
    for name, states in groups:
        cond = F.col("state_code").isin(list(states))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    rows = rows.withColumn("state_group", label).where(F.col("state_group").isNotNull())
    s = rate_summary(rows, ["state_group"], distinct_of=ENTITY)
    return s.select(
        "state_group",
        r2("median").alias("median_rate"),
        r2("mean").alias("avg_rate"),
        F.col("n").alias("rate_count"),
        F.col("distinct").cast("bigint").alias("hospital_count"),
    )


def lowest_median_payer(facts: DataFrame, code: str, code_type: str) -> DataFrame:
    """Plan label with the lowest median for a code across all hospitals."""
    rows = code_rows(facts, code, code_type).where(F.col("plan_name").isNotNull())
    s = rate_summary(rows, ["plan_name"], distinct_of=ENTITY)
    return _lowest(s, "plan_name").select(
        "plan_name",
        r2("median").alias("median_rate"),
        F.col("n").alias("rate_count"),
        F.col("distinct").cast("bigint").alias("hospital_count"),
    )


def network_spread_stats(
    facts: DataFrame, code: str, code_type: str, rules: NetworkRules = DEFAULT_NETWORKS
) -> DataFrame:
    """Minimum, median, maximum and standard deviation per named network."""
    rows = with_network(code_rows(facts, code, code_type), rules).where(F.col("network") != OTHER)
    s = rate_summary(rows, ["network"])
    return s.select(
        "network",
        r2("min").alias("min_rate"),
        r2("median").alias("median_rate"),
        r2("max").alias("max_rate"),
        r2("stddev").alias("stddev_rate"),
        F.col("n").alias("rate_count"),
    )


def top_code_types(facts: DataFrame, k: int = 5) -> DataFrame:
    """The k code types with the most current records (a top-k report)."""
    counts = current(facts).groupBy("billing_code_type").agg(F.count(F.lit(1)).alias("record_count"))
    order = [F.col("record_count").desc(), F.col("billing_code_type").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn(
        "type_rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order))
    )


def lowest_hospital_payer_class(
    facts: DataFrame, network: str, payer: str, billing_class: str = "professional",
    rules: NetworkRules = DEFAULT_NETWORKS,
) -> DataFrame:
    """Hospital of a network with the lowest median under one payer and class."""
    rows = in_network(current(facts), network, rules).where(
        (F.col("billing_class") == F.lit(billing_class)) & plan_matches(payer)
    )
    s = rate_summary(rows, [ENTITY])
    return _lowest(s, ENTITY).select(
        ENTITY, r2("median").alias("median_rate"), F.col("n").alias("rate_count")
    )


def payer_median_by_class(facts: DataFrame, payer: str) -> DataFrame:
    """Hospitals ranked by one payer's median: overall, inpatient, outpatient.

    Each row is emitted once for 'Overall' and once more for its class, so all
    three categories come from one scan and one aggregation."""
    base = current(facts).where(
        plan_matches(payer) & (F.col("negotiated_type") == "negotiated") & (F.col(RATE) > 0)
    )
    cls = (
        F.when(F.col("billing_class") == "institutional", F.lit("Inpatient"))
        .when(F.col("billing_class") == "professional", F.lit("Outpatient"))
    )
    rows = base.select(
        F.col(ENTITY).alias("hospital"),
        RATE,
        F.explode(F.array_compact(F.array(F.lit("Overall"), cls))).alias("category"),
    )
    s = rate_summary(rows, ["hospital", "category"]).select(
        "hospital", "category", r2("median").alias("median_rate"), F.col("n").alias("rate_count")
    )
    return s.withColumn(
        "rate_rank", F.rank().over(Window.partitionBy("category").orderBy("median_rate"))
    )


def lowest_median_per_code(
    facts: DataFrame, codes: Sequence[str], code_type: str = "CPT"
) -> DataFrame:
    """For each code, the (name, hospital) groups with the lowest median; ties kept."""
    rows = current(facts).where(
        F.col("billing_code").isin(list(codes))
        & (F.col("billing_code_type") == F.lit(code_type))
        & (F.col(RATE) > 0)
    )
    s = rate_summary(rows, ["billing_code", "name", ENTITY]).select(
        "billing_code", "name", ENTITY, r2("median").alias("median_rate"), F.col("n").alias("rate_count")
    )
    low = F.min("median_rate").over(Window.partitionBy("billing_code"))
    return s.withColumn("__low", low).where(F.col("median_rate") == F.col("__low")).drop("__low")


def share_over_threshold(
    facts: DataFrame, code: str, code_type: str, threshold: float = 20000.0
) -> DataFrame:
    """Share of hospitals whose median is above a threshold, with extremes.

    The per-hospital table is bounded by the number of hospitals, so its
    median is taken with Spark's exact ``median`` aggregate."""
    rows = code_rows(facts, code, code_type).where(F.col(RATE) > 0)
    per = rate_summary(rows, [ENTITY]).select(ENTITY, r2("median").alias("m"))
    return (
        per.agg(
            F.count(F.lit(1)).alias("total_hospitals"),
            F.count_if(F.col("m") > F.lit(threshold)).alias("hospitals_above"),
            F.median("m").alias("__mm"),
            F.min_by(ENTITY, F.struct(-F.col("m"), F.col(ENTITY))).alias("highest_median_hospital"),
            F.max("m").alias("highest_median_rate"),
            F.min_by(ENTITY, F.struct(F.col("m"), F.col(ENTITY))).alias("lowest_median_hospital"),
            F.min("m").alias("lowest_median_rate"),
        )
        .where(F.col("total_hospitals") > 0)
        .select(
            "total_hospitals",
            "hospitals_above",
            r2(F.col("hospitals_above") * 100.0 / F.col("total_hospitals")).alias("pct_above"),
            r2("__mm").alias("overall_median_rate"),
            "highest_median_hospital",
            "highest_median_rate",
            "lowest_median_hospital",
            "lowest_median_rate",
        )
    )


def widest_payer_spread(facts: DataFrame, code: str, code_type: str) -> DataFrame:
    """Hospitals ranked by the gap between their highest and lowest payer rate."""
    rows = code_rows(facts, code, code_type).where(F.col("negotiated_type") == "negotiated")
    s = rate_summary(rows, [ENTITY], distinct_of="plan_name").where(F.col("distinct") >= 2)
    out = s.select(
        ENTITY,
        F.col("distinct").cast("bigint").alias("num_payers"),
        r2("min").alias("min_rate"),
        r2("max").alias("max_rate"),
        r2(F.col("max") - F.col("min")).alias("rate_variance"),
        r2("median").alias("median_rate"),
        r2((F.col("max") - F.col("min")) / F.nullif(F.col("min"), F.lit(0.0)) * 100.0).alias(
            "pct_variance"
        ),
    )
    return out.withColumn(
        "spread_rank", F.rank().over(Window.partitionBy(F.lit(0)).orderBy(F.col("rate_variance").desc()))
    )


_STATE_LABELS = (("VA", "Virginia"), ("DC", "Washington DC"), ("MD", "Maryland"))


def top_bottom_hospitals(
    facts: DataFrame, code: str, code_type: str, rules: NetworkRules = DEFAULT_NETWORKS
) -> DataFrame:
    """Three most and three least expensive (hospital, state) groups for a code."""
    rows = code_rows(facts, code, code_type).where(F.col("negotiated_type") == "negotiated")
    s = rate_summary(rows, [ENTITY, "state_code"]).where(F.col("n") >= 3).select(
        ENTITY, "state_code", r2("median").alias("median_rate"), F.col("n").alias("rate_count")
    )
    whole = Window.partitionBy(F.lit(0))
    ranked = s.withColumn("__asc", F.rank().over(whole.orderBy(F.col("median_rate").asc()))).withColumn(
        "__desc", F.rank().over(whole.orderBy(F.col("median_rate").desc()))
    )
    label = F.col("state_code")
    state_label = None
    for code_, text in _STATE_LABELS:
        cond = F.col("state_code") == code_
        state_label = F.when(cond, text) if state_label is None else state_label.when(cond, text)
    return ranked.where((F.col("__asc") <= 3) | (F.col("__desc") <= 3)).select(
        ENTITY,
        "state_code",
        network_of(ENTITY, rules).alias("network"),
        state_label.otherwise(label).alias("state_label"),
        "median_rate",
        "rate_count",
        F.when(F.col("__asc") <= 3, F.lit("Bottom 3 (Lowest Rate)"))
        .otherwise(F.lit("Top 3 (Highest Rate)"))
        .alias("ranking_group"),
    )


def class_share_by_network(facts: DataFrame, rules: NetworkRules = DEFAULT_NETWORKS) -> DataFrame:
    """Institutional versus professional share of each named network's records."""
    rows = with_network(
        current(facts).where(F.col("billing_class").isin("institutional", "professional")), rules
    ).where(F.col("network") != OTHER)
    counts = rows.groupBy("network", "billing_class").agg(F.count(F.lit(1)).alias("record_count"))
    total = F.sum("record_count").over(Window.partitionBy("network"))
    return counts.withColumn(
        "pct_of_network", r2(F.col("record_count") * 100.0 / total)
    )


def widest_procedure_ratio(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k procedures with the largest highest-to-lowest rate ratio."""
    rows = current(facts).where(
        (F.col("negotiated_type") != "percentage") & (F.col(RATE) > 0) & F.col("name").isNotNull()
    )
    keys = ["billing_code", "billing_code_type", "name"]
    s = rate_summary(rows, keys, distinct_of=ENTITY).where(
        (F.col("distinct") >= 5) & (F.col("min") > 10)
    )
    out = s.select(
        *keys,
        F.col("distinct").cast("bigint").alias("hospital_count"),
        r2("min").alias("min_rate"),
        r2("max").alias("max_rate"),
        r2("median").alias("median_rate"),
        r2(F.col("max") / F.col("min")).alias("max_min_ratio"),
    )
    order = [
        F.col("max_min_ratio").desc(),
        F.col("billing_code_type").asc(),
        F.col("billing_code").asc(),
        F.col("name").asc(),
    ]
    return out.orderBy(*order).limit(k).withColumn(
        "ratio_rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order))
    )


def steerage_savings(
    facts: DataFrame,
    code: str,
    code_type: str,
    source: str = DEFAULT_NETWORK,
    target: str = DEFAULT_TARGET_NETWORK,
    rules: NetworkRules = DEFAULT_NETWORKS,
) -> DataFrame:
    """Per-case savings of moving a network's cases to another network's
    cheapest hospital. Both one-row parts are folded by one global aggregate."""
    rows = with_network(
        code_rows(facts, code, code_type).where(F.col("negotiated_type") == "negotiated"), rules
    )
    src = rate_summary(rows.where(F.col("network") == source), []).select(
        r2("median").alias("source_median_rate"),
        F.lit(None).cast("string").alias("target_hospital"),
        F.lit(None).cast("double").alias("target_median_rate"),
    )
    tgt = _lowest(rate_summary(rows.where(F.col("network") == target), [ENTITY]), ENTITY).select(
        F.lit(None).cast("double").alias("source_median_rate"),
        F.col(ENTITY).alias("target_hospital"),
        r2("median").alias("target_median_rate"),
    )
    both = src.unionByName(tgt).agg(
        F.max("source_median_rate").alias("source_median_rate"),
        F.max("target_hospital").alias("target_hospital"),
        F.max("target_median_rate").alias("target_median_rate"),
    )
    return both.where(
        F.col("source_median_rate").isNotNull() & F.col("target_hospital").isNotNull()
    ).withColumn("savings", r2(F.col("source_median_rate") - F.col("target_median_rate")))


def network_market_position(
    facts: DataFrame, code: str, code_type: str, network: str = DEFAULT_NETWORK,
    rules: NetworkRules = DEFAULT_NETWORKS,
) -> DataFrame:
    """Each hospital of a network against the whole market for a code.

    The market statistics (one row) are unioned with the per-hospital
    statistics (one row per hospital, so bounded by the number of hospitals)
    and spread to every hospital by a window over that small union, so no
    join without a key is needed."""
    rows = code_rows(facts, code, code_type).where(F.col("negotiated_type") == "negotiated")
    market_cols = ("median", "mean", "min", "max", "stddev")
    market = rate_summary(rows, []).select(
        F.lit(None).cast("string").alias(ENTITY),
        F.lit(True).alias("__market"),
        *[F.col(c).alias(f"m_{c}") for c in market_cols],
        F.lit(None).cast("double").alias("median"),
        F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("bigint").alias("n"),
    )
    per = rate_summary(rows, [ENTITY]).where(network_of(ENTITY, rules) == F.lit(network)).select(
        ENTITY,
        F.lit(False).alias("__market"),
        *[F.lit(None).cast("double").alias(f"m_{c}") for c in market_cols],
        "median",
        "mean",
        "n",
    )
    whole = Window.partitionBy(F.lit(0))
    spread_market = [F.max(f"m_{c}").over(whole).alias(f"m_{c}") for c in market_cols]
    joined = (
        per.unionByName(market)
        .select(ENTITY, "__market", "median", "mean", "n", *spread_market)
        .where(~F.col("__market"))
    )
    h = r2("median")
    spread = F.col("m_max") - F.col("m_min")
    sd = F.col("m_stddev")
    return joined.select(
        ENTITY,
        h.alias("hospital_median_rate"),
        r2("mean").alias("hospital_avg_rate"),
        F.col("n").alias("rate_count"),
        r2("m_median").alias("market_median_rate"),
        r2("m_mean").alias("market_avg_rate"),
        F.when(spread != 0, round_half_away((h - F.col("m_min")) / spread * 100.0, 1)).alias(
            "pct_of_market_range"
        ),
        F.when(sd.isNotNull() & (sd != 0), r2((h - F.col("m_mean")) / sd)).alias("z_score"),
        F.when(h <= F.col("m_median"), F.lit("Below Metro Median"))
        .otherwise(F.lit("Above Metro Median"))
        .alias("vs_median_label"),
    )


def network_percentile_rank(
    facts: DataFrame, code: str, code_type: str, network: str = DEFAULT_NETWORK,
    rules: NetworkRules = DEFAULT_NETWORKS,
) -> DataFrame:
    """Percentile rank of each network hospital among all hospitals for a code."""
    rows = code_rows(facts, code, code_type).where(F.col("negotiated_type") == "negotiated")
    per = rate_summary(rows, [ENTITY]).select(ENTITY, r2("median").alias("median_rate"))
    whole = Window.partitionBy(F.lit(0))
    ranked = per.withColumn("median_rank", F.rank().over(whole.orderBy("median_rate"))).withColumn(
        "hospital_total", F.count(F.lit(1)).over(whole)
    )
    pct = F.when(
        F.col("hospital_total") == 1, F.lit(0.0)
    ).otherwise((F.col("median_rank") - 1) * 100.0 / (F.col("hospital_total") - 1))
    return ranked.where(network_of(ENTITY, rules) == F.lit(network)).select(
        ENTITY, "median_rate", "median_rank", "hospital_total", round_half_away(pct, 1).alias("percentile")
    )


def _size_tier(total: str) -> F.Column:
    t = F.col(total)
    return (
        F.when(t < 50_000, F.lit("1_Small (<50K records)"))
        .when(t < 200_000, F.lit("2_Medium (50K-200K records)"))
        .when(t < 500_000, F.lit("3_Large (200K-500K records)"))
        .otherwise(F.lit("4_Very Large (500K+ records)"))
    )


def size_median_correlation(
    facts: DataFrame, code: str, code_types: Sequence[str] = ("CPT", "HCPCS")
) -> DataFrame:
    """Hospital size (current records) against its median rate for a code."""
    cur = current(facts)
    code_part = cur.where(
        (F.col("billing_code") == F.lit(code))
        & F.col("billing_code_type").isin(list(code_types))
        & (F.col(RATE) > 0)
    )
    per = rate_summary(code_part, [ENTITY])
    sizes = cur.groupBy(ENTITY).agg(F.count(F.lit(1)).alias("total_records"))
    joined = per.join(sizes, ENTITY).select(
        ENTITY,
        "total_records",
        F.col("n").alias("code_rate_count"),
        r2("median").alias("median_rate"),
        r2("min").alias("min_rate"),
        r2("max").alias("max_rate"),
        r2(F.col("max") - F.col("min")).alias("rate_spread"),
    )
    whole = Window.partitionBy(F.lit(0))
    corr = F.corr(F.col("total_records").cast("double"), F.col("median_rate")).over(whole)
    return joined.select(
        ENTITY,
        _size_tier("total_records").alias("size_tier"),
        "total_records",
        "code_rate_count",
        "median_rate",
        "min_rate",
        "max_rate",
        "rate_spread",
        F.when(~F.isnan(corr), round_half_away(corr, 4)).alias("pearson"),
        F.rank().over(whole.orderBy(F.col("median_rate").asc())).alias("rank_by_median"),
        F.rank().over(whole.orderBy(F.col("total_records").desc())).alias("rank_by_size"),
    )


# -- all-code summaries ------------------------------------------------------


def market_summary(facts: DataFrame, state: str = "VA") -> DataFrame:
    """One state's negotiated rates by entity, normalised name, code and class."""
    rows = current(facts).where(
        (F.col("state_code") == F.lit(state)) & (F.col("negotiated_type") == "negotiated")
    ).select(
        F.col(ENTITY).alias("network"),
        "normalized_name",
        F.concat(F.col("billing_code_type"), F.lit(" "), F.col("billing_code")).alias("code"),
        "billing_class",
        RATE,
    )
    keys = ["network", "normalized_name", "code", "billing_class"]
    return rate_summary(rows, keys).select(
        *keys,
        F.col("n").alias("rate_count"),
        r2("min").alias("min_rate"),
        r2("max").alias("max_rate"),
        r2("median").alias("median_rate"),
        r2("mean").alias("avg_rate"),
        r2("stddev").alias("stddev_rate"),
    )


def payer_breakdown(
    facts: DataFrame, network: str, code: str, code_type: str, rules: NetworkRules = DEFAULT_NETWORKS
) -> DataFrame:
    """Median of one code by plan label across one network's hospitals."""
    rows = in_network(code_rows(facts, code, code_type), network, rules).where(
        F.col("plan_name").isNotNull()
    )
    return rate_summary(rows, ["plan_name"], distinct_of=ENTITY).select(
        "plan_name",
        r2("median").alias("median_rate"),
        F.col("n").alias("rate_count"),
        F.col("distinct").cast("bigint").alias("hospital_count"),
    )


def code_hospital_medians(facts: DataFrame) -> DataFrame:
    """Per (code type, code, hospital) statistics of all current rows, with
    each hospital's rank within its code. The shared base of the questions;
    materialise it (e.g. ``write.partitionBy('billing_code_type')``) to answer
    many single-code questions from one pass."""
    keys = ["billing_code_type", "billing_code", ENTITY]
    s = rate_summary(current(facts), keys).select(
        *keys,
        F.col("n").alias("rate_count"),
        r2("min").alias("min_rate"),
        r2("median").alias("median_rate"),
        r2("max").alias("max_rate"),
        r2("mean").alias("avg_rate"),
    )
    w = Window.partitionBy("billing_code_type", "billing_code").orderBy("median_rate")
    return s.withColumn("code_rank", F.rank().over(w))


def network_code_medians(facts: DataFrame, rules: NetworkRules = DEFAULT_NETWORKS) -> DataFrame:
    """Each network's median for every code, ranked within the code."""
    rows = with_network(current(facts).where(F.col("negotiated_type") == "negotiated"), rules)
    keys = ["network", "billing_code_type", "billing_code"]
    s = rate_summary(rows, keys, distinct_of=ENTITY).select(
        *keys,
        r2("median").alias("median_rate"),
        F.col("n").alias("rate_count"),
        F.col("distinct").cast("bigint").alias("hospital_count"),
    )
    w = Window.partitionBy("billing_code_type", "billing_code").orderBy("median_rate")
    return s.withColumn("network_rank", F.rank().over(w))


def approx_code_medians(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate per-hospital medians for every code.

    ``percentile_approx`` keeps a bounded quantile sketch per group (no sort,
    no per-group value list) and returns an actual input value whose rank is
    within n / accuracy of the middle; counts and keys are exact."""
    keys = ["billing_code_type", "billing_code", ENTITY]
    return current(facts).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rate_count"),
        F.percentile_approx(RATE, 0.5, accuracy).alias("approx_median"),
    )


def approx_plan_counts(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct plan labels per entity."""
    rows = current(facts).where(F.col("plan_name").isNotNull())
    return rows.groupBy(ENTITY).agg(
        F.count(F.lit(1)).alias("rate_count"),
        F.approx_count_distinct("plan_name", rsd).alias("approx_plans"),
    )


def network_case(facts: DataFrame, rules: NetworkRules = DEFAULT_NETWORKS) -> DataFrame:
    """Network label of every distinct reporting entity name."""
    names = facts.select(ENTITY).distinct()
    return names.select(ENTITY, network_of(ENTITY, rules).alias("network"))


# -- standing reports with default parameters --------------------------------

LOWEST_PER_CODE_CODES = ("20602", "14084", "67491")


def run_lowest_median_hospital(spark: SparkSession, folder: str) -> DataFrame:
    return lowest_median_hospital(_facts(spark, folder), DEFAULT_CODE, DEFAULT_CODE_TYPE)


def run_global_code_median(spark: SparkSession, folder: str) -> DataFrame:
    return global_code_median(_facts(spark, folder), DEFAULT_CODE, DEFAULT_CODE_TYPE)


def run_hospital_code_median_max(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_code_median_max(_facts(spark, folder), DEFAULT_CODE, DEFAULT_CODE_TYPE)


def run_global_code_min(spark: SparkSession, folder: str) -> DataFrame:
    return global_code_min(_facts(spark, folder), DEFAULT_CODE, DEFAULT_CODE_TYPE)


def run_hospital_plan_count(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_plan_count(_facts(spark, folder), DEFAULT_HOSPITAL_FRAGMENT)


def run_hospitals_missing_code(spark: SparkSession, folder: str) -> DataFrame:
    return hospitals_missing_code(_facts(spark, folder), DEFAULT_CODE, DEFAULT_CODE_TYPE)


def run_hospital_code_median(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_code_median(
        _facts(spark, folder), DEFAULT_CODE, DEFAULT_CODE_TYPE, DEFAULT_HOSPITAL_FRAGMENT
    )


def run_code_rates_ascending(spark: SparkSession, folder: str) -> DataFrame:
    return code_rates_ascending(_facts(spark, folder), DEFAULT_CODE, DEFAULT_CODE_TYPE)


def run_records_per_hospital(spark: SparkSession, folder: str) -> DataFrame:
    return records_per_hospital(_facts(spark, folder))


def run_highest_single_rate(spark: SparkSession, folder: str) -> DataFrame:
    return highest_single_rate(_facts(spark, folder))


def run_network_median_compare(spark: SparkSession, folder: str) -> DataFrame:
    return network_median_compare(_facts(spark, folder), DEFAULT_CODE, DEFAULT_CODE_TYPE)


def run_payer_rates_at_network(spark: SparkSession, folder: str) -> DataFrame:
    return payer_rates_at_network(
        _facts(spark, folder), DEFAULT_PAYER, DEFAULT_NETWORK, DEFAULT_CODE, DEFAULT_CODE_TYPE
    )


def run_lowest_median_network(spark: SparkSession, folder: str) -> DataFrame:
    return lowest_median_network(_facts(spark, folder), DEFAULT_CODE, DEFAULT_CODE_TYPE)


def run_payer_network_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    return payer_network_by_hospital(
        _facts(spark, folder), DEFAULT_PAYER, DEFAULT_NETWORK, DEFAULT_CODE, DEFAULT_CODE_TYPE
    )


def run_median_high_low_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return median_high_low_ratio(_facts(spark, folder), DEFAULT_CODE, DEFAULT_CODE_TYPE)


def run_state_group_compare(spark: SparkSession, folder: str) -> DataFrame:
    return state_group_compare(_facts(spark, folder), DEFAULT_CODE, DEFAULT_CODE_TYPE)


def run_lowest_median_payer(spark: SparkSession, folder: str) -> DataFrame:
    return lowest_median_payer(_facts(spark, folder), DEFAULT_CODE, DEFAULT_CODE_TYPE)


def run_network_spread_stats(spark: SparkSession, folder: str) -> DataFrame:
    return network_spread_stats(_facts(spark, folder), DEFAULT_CODE, DEFAULT_CODE_TYPE)


def run_top_code_types(spark: SparkSession, folder: str) -> DataFrame:
    return top_code_types(_facts(spark, folder))


def run_lowest_hospital_payer_class(spark: SparkSession, folder: str) -> DataFrame:
    return lowest_hospital_payer_class(_facts(spark, folder), DEFAULT_NETWORK, DEFAULT_PAYER)


def run_payer_median_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return payer_median_by_class(_facts(spark, folder), DEFAULT_PAYER)


def run_lowest_median_per_code(spark: SparkSession, folder: str) -> DataFrame:
    return lowest_median_per_code(_facts(spark, folder), LOWEST_PER_CODE_CODES, DEFAULT_CODE_TYPE)


def run_share_over_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return share_over_threshold(_facts(spark, folder), DEFAULT_CODE, DEFAULT_CODE_TYPE)


def run_widest_payer_spread(spark: SparkSession, folder: str) -> DataFrame:
    return widest_payer_spread(_facts(spark, folder), DEFAULT_CODE, DEFAULT_CODE_TYPE)


def run_top_bottom_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    return top_bottom_hospitals(_facts(spark, folder), DEFAULT_CODE, DEFAULT_CODE_TYPE)


def run_class_share_by_network(spark: SparkSession, folder: str) -> DataFrame:
    return class_share_by_network(_facts(spark, folder))


def run_widest_procedure_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return widest_procedure_ratio(_facts(spark, folder))


def run_steerage_savings(spark: SparkSession, folder: str) -> DataFrame:
    return steerage_savings(_facts(spark, folder), DEFAULT_CODE, DEFAULT_CODE_TYPE)


def run_network_market_position(spark: SparkSession, folder: str) -> DataFrame:
    return network_market_position(_facts(spark, folder), DEFAULT_CODE, DEFAULT_CODE_TYPE)


def run_network_percentile_rank(spark: SparkSession, folder: str) -> DataFrame:
    return network_percentile_rank(_facts(spark, folder), DEFAULT_CODE, DEFAULT_CODE_TYPE)


def run_size_median_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return size_median_correlation(_facts(spark, folder), DEFAULT_CODE)


def run_market_summary(spark: SparkSession, folder: str) -> DataFrame:
    return market_summary(_facts(spark, folder))


def run_payer_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return payer_breakdown(_facts(spark, folder), DEFAULT_NETWORK, DEFAULT_CODE, DEFAULT_CODE_TYPE)


def run_code_hospital_medians(spark: SparkSession, folder: str) -> DataFrame:
    return code_hospital_medians(_facts(spark, folder))


def run_network_code_medians(spark: SparkSession, folder: str) -> DataFrame:
    return network_code_medians(_facts(spark, folder))


def run_approx_code_medians(spark: SparkSession, folder: str) -> DataFrame:
    return approx_code_medians(_facts(spark, folder))


def run_approx_plan_counts(spark: SparkSession, folder: str) -> DataFrame:
    return approx_plan_counts(_facts(spark, folder))


def run_network_case(spark: SparkSession, folder: str) -> DataFrame:
    return network_case(_facts(spark, folder))
