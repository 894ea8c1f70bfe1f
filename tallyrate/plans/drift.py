"""How the fields of published files change from one schema version to the next."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrate.functions import drop_bom
from tallyrate.functions.text import is_json_object
from tallyrate.sources.charges import CSV_WITH_HEADER, DEFAULT_SCHEMA_VERSION, file_layouts, starts_json
from tallyrate.tables import CHARGE_FILES, NETWORK_FILES, read_table

_FIELDS = "source string, schema_version string, landed_at timestamp, fields array<struct<field:string,type:string>>"
_TYPES = {str: "string", bool: "boolean", float: "number", int: "number", dict: "object", list: "list"}


def _fields(value: object, name: str = "") -> Iterator[tuple[str, str]]:
    """(field, type) of everything below a JSON value that isn't null."""
    if isinstance(value, dict):
        below = [(f"{name}.{key}" if name else key, entry) for key, entry in value.items()]
    else:
        below = [(f"{name}[]", entry) for entry in value]
    for field, entry in below:
        if entry is not None:
            yield field, _TYPES[type(entry)]
            if isinstance(entry, dict | list):
                yield from _fields(entry, field)


def _document_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pair = pa.struct([("field", pa.string()), ("type", pa.string())])
    for batch in batches:
        found = []
        for text in batch.column("text").to_pylist():
            # Numbers of any length are numbers, so that their digits needn't be read.
            document = json.loads(text, parse_int=lambda digits: 0)
            found.append([{"field": f, "type": t} for f, t in sorted(set(_fields(document)))])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("source", "schema_version", "landed_at")), pa.array(found, pa.list_(pair))],
            names=["source", "schema_version", "landed_at", "fields"],
        )


def published_fields(charge_files: DataFrame, network_files: DataFrame) -> DataFrame:
    """Source, schema version, landing time and distinct typed fields of each readable
    file. JSON fields are named by their path, with ``[]`` for the entries of a list; in
    CSV headers, payer and plan within a column name become ``*``."""
    text = drop_bom(F.col("content")).alias("text")
    charge = charge_files.select(F.lit("json").alias("source"), F.lit(DEFAULT_SCHEMA_VERSION).alias("default"), "landed_at", text)
    network = network_files.select(F.lit("network").alias("source"), F.lit("unknown").alias("default"), "landed_at", text)
    valid = charge.where(starts_json(F.col("text"))).union(network).where(is_json_object("text"))
    version = F.coalesce(F.get_json_object("text", "$.version"), "default").alias("schema_version")
    documents = valid.select("source", version, "landed_at", "text").mapInArrow(_document_fields, _FIELDS)

    parts = lambda cell: F.split(cell, r"\|", -1)
    general = lambda cell: F.when(
        F.size(parts(cell)) == 4, F.concat(parts(cell)[0], F.lit("|*|*|"), parts(cell)[3])
    ).otherwise(cell)
    named = F.transform(
        F.array_distinct(F.transform("header", general)), lambda f: F.struct(f.alias("field"), F.lit("string").alias("type"))
    )
    csv = file_layouts(charge_files).where(F.col("format").isin(*CSV_WITH_HEADER))
    version = F.coalesce("meta_version", F.lit(DEFAULT_SCHEMA_VERSION))
    return documents.union(csv.select(F.lit("csv"), version, "landed_at", named))


def schema_drift(charge_files: DataFrame, network_files: DataFrame) -> DataFrame:
    """Fields of each source and schema version, compared with the version before.

    Versions follow each other by when their first file landed. A field is new, missing,
    retyped (another set of types) or the same; all are first if there is no version
    before. document_count counts this version's files with the field."""
    version = ["source", "schema_version"]
    files = published_fields(charge_files, network_files)
    order = Window.partitionBy("source").orderBy("landed", "schema_version")
    versions = files.groupBy(*version).agg(F.min("landed_at").alias("landed"))
    versions = versions.select(*version, F.row_number().over(order).alias("place"))

    # Types by file first, so that a file with a field of two types counts once.
    typed = files.select(*version, F.explode("fields").alias("f")).select(*version, "f.field", "f.type")
    by_type = typed.groupBy(*version, "field").agg(F.sort_array(F.collect_set("type")).alias("types"))
    each = files.select(*version, F.explode(F.array_distinct(F.transform("fields", lambda f: f["field"]))).alias("field"))
    stats = each.groupBy(*version, "field").agg(F.count("*").alias("document_count")).join(by_type, [*version, "field"])
    stats = stats.join(versions, version)

    now = stats.select("source", "place", "field", "document_count", "types")
    past = stats.select("source", (F.col("place") + 1).alias("place"), "field", F.col("types").alias("before"))
    both = now.join(past, ["source", "place", "field"], "full").join(versions, ["source", "place"])
    change = (
        F.when(F.col("place") == 1, "first")
        .when(F.col("before").isNull(), "new")
        .when(F.col("types").isNull(), "missing")
        .when(F.col("types") != F.col("before"), "retyped")
        .otherwise("same")
    )
    return both.select(
        *version,
        "field",
        F.coalesce("document_count", F.lit(0)).cast("long").alias("document_count"),
        F.coalesce("types", F.array().cast("array<string>")).alias("types"),
        change.alias("change"),
    )


def run_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return schema_drift(read_table(spark, folder, CHARGE_FILES), read_table(spark, folder, NETWORK_FILES))
