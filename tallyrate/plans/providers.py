"""From when to when payers listed providers under which tax id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrate.functions import fold_name, safe_date
from tallyrate.sources.network import decode_json
from tallyrate.tables import NETWORK_FILES, read_table

_GROUPS = (
    "reporting_entity_name string, last_updated_on string, "
    "provider_references array<struct<npi array<string>, tin struct<type string, value string>>>"
)
LISTING = ["payer", "npi", "tin_type", "tin_value"]


def provider_history(network_files: DataFrame) -> DataFrame:
    """Periods in which a payer's published files list an NPI under a tax id.

    All files of a payer with the same publication date form one snapshot, whenever they
    landed, so late and repeated files find their place. A period lasts from the first
    snapshot with the listing to the next one without it; ``valid_to`` is null while the
    listing stands. Files without a payer, provider groups or a valid date are left out."""
    docs = decode_json(network_files.select("content"), _GROUPS).select(
        fold_name("doc.reporting_entity_name").alias("payer"),
        safe_date("doc.last_updated_on").alias("date"),
        F.when(F.col("valid"), F.col("doc.provider_references")).alias("groups"),
    )
    docs = docs.where("payer != '' and date is not null and groups is not null")
    by_date = Window.partitionBy("payer").orderBy("date")
    snapshots = docs.select("payer", "date").distinct()
    snapshots = snapshots.select("*", F.row_number().over(by_date).alias("place"), F.lead("date").over(by_date).alias("next"))

    groups = docs.select("payer", "date", F.explode("groups").alias("g"))
    tin = [F.coalesce(f"g.tin.{part}", F.lit("")).alias(f"tin_{part}") for part in ("type", "value")]
    listed = groups.select("payer", "date", F.explode("g.npi").alias("npi"), *tin).where("npi != ''").distinct()
    # In an unbroken run, a snapshot's place less its rank among the listing's stays equal.
    placed = listed.join(snapshots, ["payer", "date"])
    run = F.col("place") - F.row_number().over(Window.partitionBy(*LISTING).orderBy("place"))
    periods = placed.withColumn("run", run).groupBy(*LISTING, "run")
    return periods.agg(
        F.min("date").alias("valid_from"), F.max_by("next", "place").alias("valid_to"), F.count("*").alias("snapshot_count")
    ).drop("run")


def run_provider_history(spark: SparkSession, folder: str) -> DataFrame:
    return provider_history(read_table(spark, folder, NETWORK_FILES))
