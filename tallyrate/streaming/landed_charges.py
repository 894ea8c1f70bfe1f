"""Continuous ingest of standard-charge files as they land.

Landed files arrive as Parquet part files (rows of the charge-file table) in a
landing folder. A Structured Streaming query reads the folder with the file
source, which remembers processed files in its checkpoint, and hands every
micro-batch to :func:`process_batch`:

* the batch's files are parsed by the same code as the batch ingest;
* the price rows are written under ``<out>/rows/batch_id=<n>`` and a manifest
  row per file (hospital, landed time, status, row count) under
  ``<out>/files/batch_id=<n>``; unparseable files also go to
  ``<out>/quarantine/batch_id=<n>``.

* the rows are added to the price fact table, where older current rows of the same
  hospitals are retired. Which of a hospital's files is the latest is read from the
  manifest, so a file that arrives late doesn't retire a newer one.

Each batch writes only its own ``batch_id`` folders, with overwrite, and its rows in the
fact table carry ids that follow from the file. A batch that Spark replays after a failure
replaces its earlier output instead of adding to it: no file is lost or loaded twice
across stops and restarts.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyrate.plans.ingest import STANDARD_CHARGE_OUTPUT, file_ingest_id, not_null_violation, standard_charge_rows
from tallyrate.plans.jobs import FACT_SCHEMA, loaded_hospitals, stage, standard_charge_fact_rows
from tallyrate.plans.refresh import merge_into_facts
from tallyrate.sources import charges as C

CHARGE_FILE_SCHEMA = "file_id bigint, hospital_id string, location string, landed_at timestamp, content string"


def _batch_path(out_dir: str, table: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/{table}/batch_id={batch_id}"


def process_batch(batch: DataFrame, batch_id: int, registry: DataFrame, out_dir: str, facts: str) -> None:
    """Parse one micro-batch of landed files, write its rows, manifest and quarantine
    entries, and bring the fact table at ``facts`` up to date (idempotent per batch id)."""
    spark = batch.sparkSession
    files = batch.select("file_id", "hospital_id", "location", "landed_at", "content")
    rows = standard_charge_rows(files, registry)
    ids = files.select(
        F.col("file_id").alias("source_file_id"),
        file_ingest_id(F.col("file_id"), F.col("location"), F.col("landed_at")).alias("ingest_id"),
    )
    out_rows = rows.join(ids, "source_file_id").select(
        *[c for c in STANDARD_CHARGE_OUTPUT if c != "is_current"], "service_code"
    )
    rows_path = _batch_path(out_dir, "rows", batch_id)
    out_rows.write.mode("overwrite").parquet(rows_path)

    written = spark.read.parquet(rows_path)
    counts = written.groupBy(F.col("source_file_id").alias("file_id")).agg(F.count(F.lit(1)).alias("rows"))
    status = C.file_status(files).select("file_id", "format", "content_bytes", "status")
    manifest = (
        files.select("file_id", "hospital_id", "landed_at")
        .join(status, "file_id", "left")
        .join(counts, "file_id", "left")
        .select(
            "file_id",
            "hospital_id",
            "landed_at",
            "format",
            "content_bytes",
            "status",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )
    files_path = _batch_path(out_dir, "files", batch_id)
    manifest.write.mode("overwrite").parquet(files_path)
    # Quarantine entries come from the written manifest, not from a second
    # parse of the batch's files.
    bad = spark.read.parquet(files_path).where(
        (F.col("format") == C.FORMAT_SHORT) | ((F.col("format") == C.FORMAT_JSON) & (F.col("status") == "failed"))
    )
    bad.select(
        F.lit("charge").alias("source"),
        "file_id",
        F.when(F.col("format") == C.FORMAT_JSON, "invalid_json").otherwise("too_short").alias("reason"),
        F.col("content_bytes").alias("bytes"),
    ).write.mode("overwrite").parquet(_batch_path(out_dir, "quarantine", batch_id))

    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run = f"{out_dir.rstrip('/')}/loads/{batch_id}-{uuid.uuid4().hex}"
    loaded = standard_charge_fact_rows(files, registry, now, written)
    latest = files.select("file_id", file_ingest_id(F.col("file_id"), F.col("location"), F.col("landed_at")).alias("ingest_id"))
    latest = latest.join(latest_files(spark, out_dir), "file_id").select("ingest_id", F.lit(True).alias("latest"))
    loaded = loaded.join(latest, "ingest_id", "left").withColumn("is_current", F.col("latest").isNotNull())
    loaded = stage(loaded.select(*FACT_SCHEMA.names), f"{run}/rows")
    bad = not_null_violation(loaded)
    loaded.where(bad).write.mode("overwrite").parquet(_batch_path(out_dir, "quarantine_rows", batch_id))
    good = loaded.where(~bad)
    retired = loaded_hospitals(good.where("is_current"), files, registry)
    merge_into_facts(spark, facts, good, retired, f"{run}/states")


def latest_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """file_id of each hospital's latest-landed file that produced rows, of all batches so
    far (ties: larger file id)."""
    files = spark.read.parquet(f"{out_dir.rstrip('/')}/files").where(F.col("rows") > 0)
    latest = files.groupBy("hospital_id").agg(F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id"))
    return latest.select("file_id")


def start_landed_charge_stream(
    spark: SparkSession,
    landing_dir: str,
    registry: DataFrame,
    out_dir: str,
    facts: str,
    checkpoint_location: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream from a landing folder into the fact table at ``facts``.

    ``available_now`` processes everything that has landed (in as many
    batches as ``files_per_batch`` dictates) and stops; otherwise the query
    keeps polling. Restarting with the same ``checkpoint_location`` resumes
    after the last committed batch."""
    source = (
        spark.readStream.schema(CHARGE_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    writer = source.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(df, batch_id, registry, out_dir, facts)
    ).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_charge_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows loaded by the stream so far, with ``is_current`` true exactly
    for each hospital's latest-landed file that produced rows (ties: larger
    file id)."""
    rows = spark.read.parquet(f"{out_dir.rstrip('/')}/rows").drop("batch_id")
    latest = latest_files(spark, out_dir).select(F.col("file_id").alias("source_file_id"), F.lit(True).alias("is_current"))
    out = rows.join(latest, "source_file_id", "left")
    return out.withColumn("is_current", F.coalesce(F.col("is_current"), F.lit(False))).select(
        *STANDARD_CHARGE_OUTPUT
    )
