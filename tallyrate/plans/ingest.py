"""Ingest jobs: landed files in, price rows out.

The DataFrame functions here are pure (they read DataFrames and return one);
the ``*_job`` functions at the end add the side effects of a production run
(append to the fact table, retire superseded rows, write per-file status and
quarantine tables) and always write to fresh paths, never over a path that
the same job reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrate.functions import fold_name, rate_from_text, safe_date, strip_ws
from tallyrate.functions.text import field_at
from tallyrate.sources import charges as C
from tallyrate.sources import network as N
from tallyrate.tables import (
    CHARGE_FILES,
    FACT_NOT_NULL,
    HOSPITAL_REGISTRY,
    NETWORK_FILES,
    TOC_FILES,
    read_table,
)

STANDARD_CHARGE_OUTPUT = (
    "source_file_id",
    "ingest_id",
    "reporting_entity_name",
    "last_updated_on",
    "schema_version",
    "plan_name",
    "billing_code_type",
    "billing_code",
    "name",
    "billing_class",
    "negotiated_type",
    "negotiated_rate",
    "state_code",
    "ein",
    "is_current",
)

# Size above which a landed file is set aside rather than parsed (5 GiB).
DEFAULT_CAP_BYTES = 5 * 1024**3


def file_ingest_id(file_id: Column, location: Column, landed_at: Column) -> Column:
    """Identifier of the ingest of one landed file, UUID-shaped.

    It is derived from the file's identity rather than drawn at random, so a
    retried or resumed run gives a file the same ingest id and never loads it
    under two ids."""
    h = F.sha2(F.concat_ws("|", file_id.cast("string"), location, landed_at.cast("string")), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def standard_charge_rows(charge_files: DataFrame, registry: DataFrame) -> DataFrame:
    """Price rows of every landed standard-charge file (wide, tall, JSON)."""
    csv = C.csv_price_rows(C.file_layouts(charge_files), registry).drop("line_no")
    return csv.unionByName(C.json_price_rows(charge_files, registry))


def current_files(charge_files: DataFrame, rows: DataFrame) -> DataFrame:
    """For each hospital the latest-landed file that yields rows (ties: the
    larger file id). One row per hospital: hospital_id, file_id."""
    loaded = rows.select(F.col("source_file_id").alias("file_id")).distinct()
    files = charge_files.select("file_id", "hospital_id", "landed_at").join(loaded, "file_id")
    return files.groupBy("hospital_id").agg(
        F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id")
    )


def charge_rows_with_ids(charge_files: DataFrame, registry: DataFrame) -> DataFrame:
    """Price rows of all landed standard-charge files with their file's
    ingest id (no current flag yet)."""
    rows = standard_charge_rows(charge_files, registry)
    ids = charge_files.select(
        F.col("file_id").alias("source_file_id"),
        file_ingest_id(F.col("file_id"), F.col("location"), F.col("landed_at")).alias("ingest_id"),
    )
    return rows.join(ids, "source_file_id")


def with_current_flag(charge_files: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows flagged current when they come from their hospital's
    latest-landed file that yields rows. The per-hospital winner table has one
    row per hospital and is joined back on the file id."""
    latest = current_files(charge_files, rows).select(
        F.col("file_id").alias("source_file_id"), F.lit(True).alias("is_current")
    )
    out = rows.join(latest, "source_file_id", "left")
    return out.withColumn("is_current", F.coalesce(F.col("is_current"), F.lit(False)))


def ingest_standard_charges(charge_files: DataFrame, registry: DataFrame) -> DataFrame:
    """New price rows of all landed standard-charge files, one ingest per
    file, current only for each hospital's latest file that yields rows.

    As one lazy plan the parse feeds both the output and the per-hospital
    winner, so Spark evaluates it twice (column pruning makes the two
    branches differ, so no exchange can be shared). The production run
    (:func:`tallyrate.plans.jobs.run_standard_charge_ingest`) writes the parsed
    rows once to storage and computes the flags from them."""
    rows = with_current_flag(charge_files, charge_rows_with_ids(charge_files, registry))
    return rows.select(*STANDARD_CHARGE_OUTPUT)


# -- file checks ---------------------------------------------------------------


def ingest_stats(charge_files: DataFrame, network_files: DataFrame, registry: DataFrame) -> DataFrame:
    """Dry run: per landed file its parse outcome and row count; writes nothing."""
    status = C.file_status(charge_files)
    charge_counts = standard_charge_rows(charge_files, registry).groupBy(
        F.col("source_file_id").alias("file_id")
    ).agg(F.count(F.lit(1)).alias("n"))
    charge = status.join(charge_counts, "file_id", "left").select(
        F.lit("charge").alias("source"),
        "file_id",
        "status",
        F.when(F.col("status") == "ok", F.coalesce(F.col("n"), F.lit(0))).otherwise(0).cast("bigint").alias("rows"),
    )
    docs = N.in_network_documents(network_files).select("file_id", "valid")
    net_counts = N.in_network_rows(network_files).groupBy(F.col("source_file_id").alias("file_id")).agg(
        F.count(F.lit(1)).alias("n")
    )
    net = docs.join(net_counts, "file_id", "left").select(
        F.lit("network").alias("source"),
        "file_id",
        F.when(F.col("valid"), "ok").otherwise("failed").alias("status"),
        F.when(F.col("valid"), F.coalesce(F.col("n"), F.lit(0))).otherwise(0).cast("bigint").alias("rows"),
    )
    return charge.unionByName(net)


def corrupt_records(charge_files: DataFrame, network_files: DataFrame) -> DataFrame:
    """Landed files that cannot be parsed, with the reason and byte size.

    Files are picked inside a generator (explode of a one-element array
    when the file is bad) so the decoded document is not re-decoded by a
    pushed-down filter."""
    status = C.file_status(charge_files)
    bad_charge = (F.col("format") == C.FORMAT_SHORT) | (
        (F.col("format") == C.FORMAT_JSON) & (F.col("status") == "failed")
    )
    reason = F.when(F.col("format") == C.FORMAT_JSON, "invalid_json").otherwise("too_short")
    charge = status.select(
        F.lit("charge").alias("source"),
        "file_id",
        F.inline(F.when(bad_charge, F.array(F.struct(reason.alias("reason"), F.col("content_bytes").alias("bytes"))))),
    )
    docs = N.in_network_documents(network_files).join(
        network_files.select("file_id", F.octet_length("content").cast("bigint").alias("size")), "file_id"
    )
    net = docs.select(
        F.lit("network").alias("source"),
        "file_id",
        F.inline(
            F.when(
                ~F.col("valid"),
                F.array(F.struct(F.lit("invalid_json").alias("reason"), F.col("size").alias("bytes"))),
            )
        ),
    )
    return charge.unionByName(net)


def oversized_files(
    charge_files: DataFrame, network_files: DataFrame, cap_bytes: int = DEFAULT_CAP_BYTES
) -> DataFrame:
    """Landed files larger than the cap (UTF-8 bytes of the content)."""

    def over(df: DataFrame, source: str) -> DataFrame:
        sized = df.select("file_id", "location", F.octet_length("content").cast("bigint").alias("bytes"))
        return sized.where(F.col("bytes") > F.lit(cap_bytes)).select(
            F.lit(source).alias("source"), "file_id", "location", "bytes"
        )

    return over(charge_files, "charge").unionByName(over(network_files, "network"))


def charge_file_ids(charge_files: DataFrame, registry: DataFrame) -> DataFrame:
    """Text file id of each standard-charge file: the last path segment of its
    location without '.csv' (registry format csv) or '.json' (format json)."""
    reg = registry.select("hospital_id", "fmt")
    seg = F.substring_index(F.col("location"), "/", -1)
    return charge_files.select("file_id", "hospital_id", "location").join(reg, "hospital_id", "left").select(
        "file_id",
        F.when(F.col("fmt") == "csv", F.replace(seg, F.lit(".csv"), F.lit("")))
        .when(F.col("fmt") == "json", F.replace(seg, F.lit(".json"), F.lit("")))
        .otherwise(seg)
        .alias("derived_id"),
    )


def network_file_id(location: Column, network_id: str = "payer") -> Column:
    """Text file id of an in-network file: network id + '_' + the last path
    segment without its final extension."""
    seg = F.substring_index(location, "/", -1)
    return F.concat(F.lit(f"{network_id}_"), F.regexp_replace(seg, r"\.[^.]*$", ""))


def derive_file_id(
    charge_files: DataFrame, network_files: DataFrame, registry: DataFrame, network_id: str = "payer"
) -> DataFrame:
    """Text file identifier the loaders store in the fact table."""
    charge = charge_file_ids(charge_files, registry).select(F.lit("charge").alias("source"), "file_id", "derived_id")
    net = network_files.select(
        F.lit("network").alias("source"), "file_id", network_file_id(F.col("location"), network_id).alias("derived_id")
    )
    return charge.unionByName(net)


def duplicate_landings(charge_files: DataFrame) -> DataFrame:
    """Files that landed again with identical content for the same hospital.

    Content is grouped by its SHA-256 digest and byte length rather than by
    the text itself, so only ~40 bytes per file are shuffled; each group's
    first landing is found with a pre-aggregated ``min_by`` (no per-group
    window, so a group of many copies costs no single task more than its
    partial aggregate) and joined back to the group's files."""
    keyed = charge_files.select(
        "file_id",
        "hospital_id",
        "landed_at",
        F.sha2(F.col("content"), 256).alias("digest"),
        F.octet_length("content").alias("size"),
    )
    keys = ["hospital_id", "digest", "size"]
    firsts = (
        keyed.groupBy(*keys)
        .agg(
            F.min_by("file_id", F.struct("landed_at", "file_id")).alias("first_file_id"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    return (
        keyed.join(firsts, keys)
        .where(F.col("file_id") != F.col("first_file_id"))
        .select("file_id", "hospital_id", "first_file_id")
    )


# -- distinct-text reports of the normalisers ----------------------------------


def _csv_lines(charge_files: DataFrame, formats: Sequence[str]) -> DataFrame:
    return C.csv_data_lines(C.file_layouts(charge_files), formats)


def _json_payers(charge_files: DataFrame) -> DataFrame:
    items = C.json_items(charge_files)
    charges = items.select(F.explode("item.standard_charges").alias("ch"))
    return charges.select(F.col("ch.setting").alias("setting"), F.explode("ch.payers_information").alias("p"))


def billing_class_report(charge_files: DataFrame) -> DataFrame:
    """Every distinct setting text with its class under both rules."""
    csv = _csv_lines(charge_files, C.CSV_WITH_HEADER).select(
        field_at(F.col("fields"), F.col("p_setting")).alias("setting")
    )
    items = C.json_items(charge_files)
    js = items.select(F.explode("item.standard_charges").alias("ch")).select(
        F.coalesce(F.col("ch.setting"), F.lit("")).alias("setting")
    )
    settings = csv.unionByName(js).distinct()
    return settings.select(
        "setting",
        C.csv_billing_class(F.col("setting")).alias("csv_class"),
        C.json_billing_class(F.col("setting")).alias("json_class"),
    )


def _wide_pair_fields(charge_files: DataFrame) -> DataFrame:
    lines = _csv_lines(charge_files, (C.FORMAT_WIDE,))
    fields = F.col("fields")
    return lines.select(
        F.explode(
            F.transform(
                F.col("pairs"),
                lambda p: F.struct(
                    field_at(fields, p["position"]).alias("dollar"), field_at(fields, p["method_pos"]).alias("method")
                ),
            )
        ).alias("f")
    ).select("f.dollar", "f.method")


def methodology_report(charge_files: DataFrame) -> DataFrame:
    """Every distinct contracting-method text with its negotiated type."""
    wide = _wide_pair_fields(charge_files).select(F.col("method").alias("methodology"))
    tall = _csv_lines(charge_files, (C.FORMAT_TALL,)).select(
        field_at(F.col("fields"), F.col("p_methodology")).alias("methodology")
    )
    js = _json_payers(charge_files).select(F.coalesce(F.col("p.methodology"), F.lit("")).alias("methodology"))
    texts = wide.unionByName(tall).unionByName(js).distinct()
    return texts.select("methodology", C.methodology_type(F.col("methodology")).alias("negotiated_type"))


def rate_bounds_report(charge_files: DataFrame) -> DataFrame:
    """Every distinct dollar text of CSV files with its parsed rate."""
    wide = _wide_pair_fields(charge_files).select(F.col("dollar").alias("raw"))
    tall = _csv_lines(charge_files, (C.FORMAT_TALL,)).select(
        field_at(F.col("fields"), F.col("p_dollar")).alias("raw")
    )
    texts = wide.unionByName(tall).distinct()
    return texts.select("raw", rate_from_text(F.col("raw")).alias("rate"))


def plan_label_report(charge_files: DataFrame) -> DataFrame:
    """Every distinct (rule, payer, plan) with its plan label."""
    wide = C.payer_plan_discovery(charge_files).select(F.lit("wide").alias("rule"), "payer", "plan")
    fields = F.col("fields")
    payer = strip_ws(field_at(fields, F.col("p_payer_name")))
    pair = F.struct(payer.alias("payer"), strip_ws(field_at(fields, F.col("p_plan_name"))).alias("plan"))
    tall = (
        _csv_lines(charge_files, (C.FORMAT_TALL,))
        .select(F.explode(F.when(payer != "", F.array(pair))).alias("t"))
        .select(F.lit("tall").alias("rule"), "t.payer", "t.plan")
    )
    js = _json_payers(charge_files).select(
        F.lit("json").alias("rule"), strip_ws(F.col("p.payer_name")).alias("payer"), strip_ws(F.col("p.plan_name")).alias("plan")
    )
    pairs = wide.unionByName(tall).unionByName(js).distinct()
    label = (
        F.when(F.col("rule") == "wide", C.wide_plan_label(F.col("payer"), F.col("plan")))
        .when(F.col("rule") == "tall", C.tall_plan_label(F.col("payer"), F.col("plan")))
        .otherwise(C.json_plan_label(F.col("payer"), F.col("plan")))
    )
    return pairs.select("rule", "payer", "plan", label.alias("plan_name"))


def publication_date_report(charge_files: DataFrame) -> DataFrame:
    """Every distinct publication-date text of charge files with its date."""
    csv = C.csv_header_meta(charge_files).select(F.col("last_updated_on").alias("raw"))
    docs = C.json_documents(charge_files)
    js = docs.select(F.explode(F.when(F.col("valid"), F.array("doc.last_updated_on"))).alias("raw"))
    texts = csv.unionByName(js).where(F.col("raw").isNotNull()).distinct()
    return texts.select("raw", safe_date(F.col("raw")).alias("date"))


# -- payer market ingest -----------------------------------------------------------

NETWORK_MARKET_OUTPUT = (
    "toc_id",
    "source_file_id",
    "plan_name",
    "plan_market_type",
    "reporting_entity_name",
    "billing_code_type",
    "billing_code",
    "negotiated_type",
    "negotiated_rate",
    "billing_class",
    "npi",
    "provider_group_id",
    "tin_type",
    "tin_value",
    "ein",
    "state_code",
)


def undiscovered_landings(toc_files: DataFrame, network_files: DataFrame) -> DataFrame:
    """Files listed in tables of contents that have not landed."""
    entries = N.toc_discover(toc_files)
    return entries.join(network_files.select("location"), "location", "left_anti")


def ingest_network_market(
    toc_files: DataFrame,
    network_files: DataFrame,
    state: str,
    skip_types: Sequence[str] = N.DEFAULT_SKIP_MARKET_TYPES,
) -> DataFrame:
    """Price rows of every discovered and landed in-network file, tagged with
    each listing plan and the market state; a file listed under k plans
    yields its rows k times."""
    entries = N.toc_discover(toc_files, skip_types)
    landed = entries.join(network_files.select(F.col("file_id").alias("source_file_id"), "location"), "location")
    rows = N.in_network_rows(network_files)
    joined = landed.select("toc_id", "source_file_id", "plan_name", "plan_market_type").join(rows, "source_file_id")
    return joined.withColumn("state_code", F.lit(state)).select(*NETWORK_MARKET_OUTPUT)


# -- standing runs --------------------------------------------------------------


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def run_ingest_standard_charges(spark: SparkSession, folder: str) -> DataFrame:
    files, reg = _read(spark, folder, CHARGE_FILES, HOSPITAL_REGISTRY)
    return ingest_standard_charges(files, reg)


def run_ingest_wide_csv(spark: SparkSession, folder: str) -> DataFrame:
    files, reg = _read(spark, folder, CHARGE_FILES, HOSPITAL_REGISTRY)
    return C.wide_csv_rows(C.file_layouts(files), reg)


def run_ingest_tall_csv(spark: SparkSession, folder: str) -> DataFrame:
    files, reg = _read(spark, folder, CHARGE_FILES, HOSPITAL_REGISTRY)
    return C.tall_csv_rows(C.file_layouts(files), reg)


def run_ingest_charges_json(spark: SparkSession, folder: str) -> DataFrame:
    files, reg = _read(spark, folder, CHARGE_FILES, HOSPITAL_REGISTRY)
    return C.json_charge_rows(files, reg)


def run_sniff_file_format(spark: SparkSession, folder: str) -> DataFrame:
    return C.sniff_file_format(read_table(spark, folder, CHARGE_FILES))


def run_csv_header_meta(spark: SparkSession, folder: str) -> DataFrame:
    return C.csv_header_meta(read_table(spark, folder, CHARGE_FILES))


def run_payer_plan_discovery(spark: SparkSession, folder: str) -> DataFrame:
    return C.payer_plan_discovery(read_table(spark, folder, CHARGE_FILES))


def run_best_code_csv(spark: SparkSession, folder: str) -> DataFrame:
    return C.best_code_csv(read_table(spark, folder, CHARGE_FILES))


def run_best_code_json(spark: SparkSession, folder: str) -> DataFrame:
    return C.best_code_json(read_table(spark, folder, CHARGE_FILES))


def run_billing_class(spark: SparkSession, folder: str) -> DataFrame:
    return billing_class_report(read_table(spark, folder, CHARGE_FILES))


def run_methodology_map(spark: SparkSession, folder: str) -> DataFrame:
    return methodology_report(read_table(spark, folder, CHARGE_FILES))


def run_rate_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return rate_bounds_report(read_table(spark, folder, CHARGE_FILES))


def run_plan_label(spark: SparkSession, folder: str) -> DataFrame:
    return plan_label_report(read_table(spark, folder, CHARGE_FILES))


def run_safe_date(spark: SparkSession, folder: str) -> DataFrame:
    return publication_date_report(read_table(spark, folder, CHARGE_FILES))


def run_ingest_stats(spark: SparkSession, folder: str) -> DataFrame:
    files, net, reg = _read(spark, folder, CHARGE_FILES, NETWORK_FILES, HOSPITAL_REGISTRY)
    return ingest_stats(files, net, reg)


def run_corrupt_records(spark: SparkSession, folder: str) -> DataFrame:
    files, net = _read(spark, folder, CHARGE_FILES, NETWORK_FILES)
    return corrupt_records(files, net)


def run_oversized_files(spark: SparkSession, folder: str) -> DataFrame:
    files, net = _read(spark, folder, CHARGE_FILES, NETWORK_FILES)
    return oversized_files(files, net)


def run_derive_file_id(spark: SparkSession, folder: str) -> DataFrame:
    files, net, reg = _read(spark, folder, CHARGE_FILES, NETWORK_FILES, HOSPITAL_REGISTRY)
    return derive_file_id(files, net, reg)


def run_duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_landings(read_table(spark, folder, CHARGE_FILES))


def run_ingest_in_network(spark: SparkSession, folder: str) -> DataFrame:
    return N.in_network_rows(read_table(spark, folder, NETWORK_FILES))


def run_provider_resolve(spark: SparkSession, folder: str) -> DataFrame:
    return N.provider_resolve(read_table(spark, folder, NETWORK_FILES))


def run_toc_discover(spark: SparkSession, folder: str) -> DataFrame:
    return N.toc_discover(read_table(spark, folder, TOC_FILES))


def run_landing_name(spark: SparkSession, folder: str) -> DataFrame:
    return N.landing_name(N.toc_discover(read_table(spark, folder, TOC_FILES)))


def run_undiscovered_landings(spark: SparkSession, folder: str) -> DataFrame:
    toc, net = _read(spark, folder, TOC_FILES, NETWORK_FILES)
    return undiscovered_landings(toc, net)


def run_ingest_network_market(spark: SparkSession, folder: str) -> DataFrame:
    toc, net = _read(spark, folder, TOC_FILES, NETWORK_FILES)
    return ingest_network_market(toc, net, "VA")


# -- production runs with side effects ---------------------------------------------


def not_null_violation(df: DataFrame) -> Column:
    """True for rows that break the fact table's never-null promise."""
    cond = F.lit(False)
    for c in FACT_NOT_NULL:
        if c in df.columns:
            cond = cond | F.col(c).isNull()
    return cond


def entity_key(name: Column) -> Column:
    return fold_name(name)
