"""Ingest of a folder of landed files, whatever their size or compression.

The files are read once, into records that are stored below the run's folder. All price
rows and the list of unreadable files come from these. The rules for columns, codes and
rates are those of the other ingests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tallyrate.functions import csv_fields, strip_ws
from tallyrate.plans.jobs import hospital_row_columns
from tallyrate.sources import charges as C
from tallyrate.sources import network as N
from tallyrate.sources.landed import read_landed_files
from tallyrate.tables import FACT_NOT_NULL

# Lines from which a CSV file's format and header are read, and one more.
HEAD_LINES = 5

OUTPUT = (
    "source string, source_file_id bigint, file_url string, reporting_entity_name string, reporting_entity_type string, "
    "last_updated_on date, schema_version string, plan_name string, plan_market_type string, billing_code_type string, "
    "billing_code string, billing_code_type_version string, name string, description string, negotiated_type string, "
    "negotiated_rate double, expiration_date date, service_code array<string>, billing_class string, "
    "additional_generic_notes string, npi array<string>, provider_group_id bigint, tin_type string, tin_value string, "
    "ein string, state_code string"
)


def _complete(source: str, rows: DataFrame, urls: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``rows`` in the columns of the output; what isn't given is null."""
    given = columns | {"source": F.lit(source), "source_file_id": F.col("source_file_id"), "file_url": F.col("location")}
    named = rows.join(urls.select(F.col("file_id").alias("source_file_id"), "location"), "source_file_id")
    return named.select(
        *[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(OUTPUT)]
    )


def _entry_type(schema: str, name: str) -> DataType:
    return StructType.fromDDL(schema)[name].dataType.elementType


class Landing:
    """Stored records of a folder, with the list of its files.

    ``files`` names each file (``file``, its path below the folder), its ``source``
    (charge or network), file_id, hospital_id, location and landed_at. Files that aren't
    listed are passed over."""

    def __init__(self, records: DataFrame, files: DataFrame):
        self.files = {k: files.where(F.col("source") == k) for k in ("charge", "network")}
        self.records = records

    def _of(self, source: str, *kinds: str) -> DataFrame:
        ids = self.files[source].select("file", "file_id")
        return self.records.where(F.col("kind").isin(*kinds)).join(ids, "file")

    def csv_layouts(self) -> DataFrame:
        """Format, metadata and header of each text file, from its first lines."""
        first = self._of("charge", "line").where(f"part = 0 and pos < {HEAD_LINES}")
        lines = F.sort_array(F.collect_list(F.struct("pos", "text")))["text"]
        heads = first.groupBy("file_id").agg(F.concat(F.array_join(lines, "\n"), F.lit("\n")).alias("content"))
        return C.file_layouts(self.files["charge"].join(heads, "file_id"))

    def csv_rows(self, registry: DataFrame) -> DataFrame:
        """Price rows of CSV files. Each range's first line number is the count of lines
        before it; ranges without an end are those of broken files."""
        before = Window.partitionBy("file_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        ranges = self._of("charge", "end").select(
            "file_id", "part", F.coalesce(F.sum("pos").over(before), F.lit(0)).alias("before")
        )
        priced = self.csv_layouts().where(F.col("format").isin(*C.CSV_PRICED))
        headed = C.with_file_columns(priced, registry).select("file_id", *C.LAYOUT_COLUMNS, *C.FILE_COLUMNS)
        lines = self._of("charge", "line").select("file_id", "part", "pos", "text")
        numbered = lines.join(ranges, ["file_id", "part"]).withColumn("line_no", (F.col("before") + F.col("pos") + 1).cast("int"))
        data = numbered.where("line_no > 3").join(headed, "file_id")
        return C.line_price_rows(data.withColumn("fields", csv_fields("text")))

    def _heads(self, source: str, schema: str) -> DataFrame:
        short = ", ".join(f"{f.name} string" for f in StructType.fromDDL(schema) if f.dataType.simpleString() == "string")
        heads = self._of(source, "head").withColumn("doc", F.from_json("text", short))
        return heads.select("file_id", "doc")

    def charge_json_rows(self, registry: DataFrame) -> DataFrame:
        """Price rows of standard-charges JSON files."""
        item_type = _entry_type(C.CHARGES_JSON_SCHEMA, "standard_charge_information")
        heads = self._heads("charge", C.CHARGES_JSON_SCHEMA).join(self.files["charge"].select("file_id", "hospital_id"), "file_id")
        heads = heads.select(
            "file_id",
            "hospital_id",
            strip_ws(F.col("doc.hospital_name")).alias("meta_hospital_name"),
            F.col("doc.last_updated_on").alias("meta_last_updated_on"),
            F.col("doc.version").alias("meta_version"),
        )
        whole = self._of("charge", "item").select("file_id", F.from_json("text", item_type).alias("item"))
        split = self._of("charge", "split").select("file_id", "item", F.from_json("text", item_type).alias("rest"))
        charge_type = item_type["standard_charges"].dataType.elementType
        entries = self._of("charge", "entry").select("file_id", "item", F.from_json("text", charge_type).alias("charge"))
        cut = entries.join(split, ["file_id", "item"]).select(
            "file_id", F.col("rest").withField("standard_charges", F.array("charge")).alias("item")
        )
        items = whole.union(cut).join(C.with_file_columns(heads, registry), "file_id")
        return C.item_price_rows(items.withColumn("best", C.json_best_code(F.col("item.code_information"))))

    def network_rows(self) -> DataFrame:
        """Price rows of payer in-network files."""
        heads = self._heads("network", N.IN_NETWORK_SCHEMA).select("file_id", N.document_header().alias("head"))
        item_type = _entry_type(N.IN_NETWORK_SCHEMA, "in_network")
        place = (F.col("item") + 1).cast("int").alias("item_pos")
        parsed = F.from_json("text", item_type).alias("item")
        items = self._of("network", "item").select("file_id", place, parsed).join(heads, "file_id")
        whole = items.select("file_id", "head", "item_pos", "item", F.posexplode("item.negotiated_rates").alias("r", "rate"))
        rate = F.from_json("text", item_type["negotiated_rates"].dataType.elementType).alias("rate")
        split = self._of("network", "split").select("file_id", place, parsed).join(heads, "file_id")
        cut = self._of("network", "entry").select("file_id", place, F.col("pos").cast("int").alias("r"), rate)
        cut = cut.join(split, ["file_id", "item_pos"]).select(whole.columns)
        entries = whole.union(cut).withColumn("rate_pos", F.col("r") + 1)
        group = F.from_json("text", _entry_type(N.IN_NETWORK_SCHEMA, "provider_references")).alias("grp")
        groups = self._of("network", "group").select("file_id", F.col("item").alias("g"), group)
        return N.entry_price_rows(entries, N.group_definitions(groups))

    def unreadable(self) -> DataFrame:
        """Listed files that yield no rows because of a fault: source, file_id, location
        and reason (invalid_gzip, invalid_json, too_short or missing)."""
        listed = self.files["charge"].union(self.files["network"])
        seen = self.records.where("kind in ('head', 'end', 'fault')").groupBy("file").agg(
            F.max(F.when(F.col("kind") == "fault", F.col("text"))).alias("fault"),
            F.every(F.col("kind") == "head").alias("document"),
            F.sum(F.when(F.col("kind") == "end", F.col("pos"))).alias("lines"),
        )
        short = self.csv_layouts().where(F.col("format") == C.FORMAT_SHORT).select("file_id", F.lit("charge").alias("source"), F.lit(True).alias("short"))
        empty = ~F.col("document") & F.col("fault").isNull()
        reason = (
            F.when(F.col("document").isNull(), "missing")
            .when(F.col("fault").isNotNull(), F.col("fault"))
            .when(empty & (F.col("source") == "network"), "invalid_json")
            .when(F.col("short") | (F.col("lines") == 0), "too_short")
        )
        judged = listed.join(seen, "file", "left").join(short, ["source", "file_id"], "left")
        return judged.select("source", "file_id", "location", reason.alias("reason")).where("reason is not null")


def ingest_landed_folder(
    spark: SparkSession, folder: str, files: DataFrame, registry: DataFrame, out: str, **options: int
) -> dict[str, str]:
    """Read the files below ``folder`` that ``files`` lists (see :class:`Landing`) and
    write below ``out``, which must not exist: ``rows`` with the price rows of all
    readable files, ``quarantine_files`` with the others and the reason, and
    ``quarantine_rows`` with hospital rows that lack a value every price needs.

    A file yields all its rows or none. Returns the paths by name."""
    records = read_landed_files(spark, folder, **options)
    records.write.partitionBy("kind").parquet(f"{out}/records")
    landing = Landing(spark.read.schema(records.schema).parquet(f"{out}/records"), files)

    parsed = landing.csv_rows(registry).drop("line_no").unionByName(landing.charge_json_rows(registry))
    columns = {k: v for k, v in hospital_row_columns().items() if k not in ("ingest_id", "is_current")}
    hospital = _complete("charge", parsed, landing.files["charge"], columns)
    payer = landing.network_rows()
    payer = _complete("network", payer, landing.files["network"], {c: F.col(c) for c in payer.columns})
    needed = [c for c in FACT_NOT_NULL if c in hospital.columns]
    lacking = F.lit(False)
    for c in needed:
        lacking = lacking | F.col(c).isNull()
    hospital.write.parquet(f"{out}/hospital_rows")
    hospital = spark.read.schema(hospital.schema).parquet(f"{out}/hospital_rows")
    hospital.where(lacking).write.parquet(f"{out}/quarantine_rows")
    hospital.where(~lacking).union(payer).write.parquet(f"{out}/rows")
    landing.unreadable().write.parquet(f"{out}/quarantine_files")
    return {name: f"{out}/{name}" for name in ("rows", "quarantine_files", "quarantine_rows")}
