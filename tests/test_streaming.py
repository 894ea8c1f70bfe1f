"""The streaming ingest ends with exactly the batch ingest's rows, across a
stop and restart and a replayed micro-batch."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyrate.plans.ingest import ingest_standard_charges
from tallyrate.streaming import landed_charge_result, process_batch, start_landed_charge_stream
from tallyrate.tables import read_table

from .compare import assert_same_rows
from .conftest import data_dir


def _land(files, landing, drops, first, last):
    staged = files.withColumn("__drop", F.ntile(drops).over(Window.orderBy("landed_at", "file_id")))
    for d in range(first, last):
        staged.where(F.col("__drop") == d + 1).drop("__drop").coalesce(1).write.mode("append").parquet(landing)


def test_stream_with_restart_equals_batch_ingest(spark, scratch_dir):
    folder = data_dir("sf0.01")
    files = read_table(spark, folder, "charge_files")
    registry = read_table(spark, folder, "hospital_registry")
    landing, out, facts, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "out", "facts", "ckpt"))
    _land(files, landing, 3, 0, 1)
    start_landed_charge_stream(spark, landing, registry, out, facts, ckpt).awaitTermination()
    first = landed_charge_result(spark, out).count()
    _land(files, landing, 3, 1, 3)
    start_landed_charge_stream(spark, landing, registry, out, facts, ckpt).awaitTermination()
    # a restart with nothing new must not load anything again
    start_landed_charge_stream(spark, landing, registry, out, facts, ckpt).awaitTermination()
    got = landed_charge_result(spark, out)
    want = ingest_standard_charges(files, registry)
    assert 0 < first < want.count()
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    stored, want = spark.read.parquet(facts), want.where("state_code is not null")
    columns = [c for c in want.columns if c != "source_file_id"]
    assert_same_rows([tuple(r) for r in stored.select(columns).collect()], [tuple(r) for r in want.select(columns).collect()])


def test_replayed_batch_replaces_its_output(spark, scratch_dir):
    folder = data_dir("sf0.001")
    files = read_table(spark, folder, "charge_files")
    registry = read_table(spark, folder, "hospital_registry")
    out, facts = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "facts")
    process_batch(files, 0, registry, out, facts)
    once, stored = landed_charge_result(spark, out).count(), spark.read.parquet(facts).count()
    process_batch(files, 0, registry, out, facts)
    assert spark.read.parquet(facts).count() == stored > 0
    assert landed_charge_result(spark, out).count() == once == ingest_standard_charges(files, registry).count()
