"""Standard-charge files (wide CSV, tall CSV, standard-charges JSON).

Landed files arrive as rows of a table with the whole file text in
``content``. Parsing is split in two levels:

* **file level** (one row per file): drop the byte-order mark, take the first
  three lines with anchored regular expressions (so deciding the format never
  splits the whole file), decide the format, read the metadata and the header
  line, and turn the header into a *layout*: the 1-based positions of the
  columns the parsers need and the list of payer-plan column groups;
* **line level**: a single generator splits the file into lines (once) and
  emits its data lines, carrying the file's layout and per-file output
  columns along, so there is no join back to the file table.

Catalyst pushes filters below projections by substituting the projected
expressions, which would re-run the line parser inside every pushed filter.
Rows are therefore selected inside generator expressions (``explode`` of a
``filter``-ed array, or of ``when(condition, array)``) and never by a
``where`` on a parsed column: each file is split once and each line parsed
once.

JSON files are decoded with an explicit schema (every scalar read as text, so
an unexpected number or string never voids a whole document). A document is
valid only when it is one complete object with nothing before or after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrate.functions import (
    csv_fields,
    drop_bom,
    is_blank,
    rate_from_text,
    safe_date,
    split_lines,
    strip_ws,
    title_case,
)
from tallyrate.functions.text import PLAN_SEPARATOR, field_at, is_json_object

# Code systems preferred when a CSV line carries several codes.
CSV_PREFERRED_TYPES = ("CPT", "HCPCS", "MS-DRG", "APR-DRG", "ICD-10-CM", "NDC")
# Code systems preferred in standard-charges JSON items.
JSON_PREFERRED_TYPES = ("CPT", "HCPCS", "MS-DRG")
# Contracting-method phrases (trimmed, lower case) and the fact table's
# negotiated type for each; anything else maps to 'negotiated'.
METHODOLOGY_TYPES = (
    ("fee schedule", "negotiated"),
    ("case rate", "bundle"),
    ("percent of total billed charges", "percentage"),
    ("per diem", "per_diem"),
    ("other", "other"),
)
# Settings that make a charge institutional.
INSTITUTIONAL_SETTINGS = ("inpatient", "both")
DEFAULT_SCHEMA_VERSION = "2.0.0"
CODE_SLOTS = 3

CHARGES_JSON_SCHEMA = (
    "hospital_name string, last_updated_on string, version string, "
    "standard_charge_information array<struct<description string, "
    "code_information array<struct<code string, type string>>, "
    "standard_charges array<struct<setting string, payers_information array<struct<"
    "payer_name string, plan_name string, standard_charge_dollar string, methodology string>>>>>>, "
    "_corrupt_record string"
)

FORMAT_JSON = "json"
FORMAT_WIDE = "wide_csv"
FORMAT_TALL = "tall_csv"
FORMAT_SHORT = "short_csv"
FORMAT_UNKNOWN = "unknown"
CSV_WITH_HEADER = (FORMAT_WIDE, FORMAT_TALL, FORMAT_UNKNOWN)
CSV_PRICED = (FORMAT_WIDE, FORMAT_TALL)

RAW_COLUMNS = ("file_id", "hospital_id", "location", "landed_at", "content")

# The first three lines of a text (a line ends at LF or CRLF).
_HEAD3 = r"^([^\n]*?)\r?\n([^\n]*?)\r?\n([^\n]*?)\r?(?:\n|\z)"
_AT_LEAST_3_LINES = r"^(?:[^\n]*\n){2}[\s\S]"
_AT_LEAST_4_LINES = r"^(?:[^\n]*\n){3}[\s\S]"


# -- column rules -------------------------------------------------------------


def methodology_type(text: Column) -> Column:
    """Negotiated type of a contracting-method text (case and blanks ignored)."""
    t = F.lower(strip_ws(F.coalesce(text, F.lit(""))))
    expr = None
    for phrase, kind in METHODOLOGY_TYPES:
        expr = F.when(t == phrase, kind) if expr is None else expr.when(t == phrase, kind)
    return expr.otherwise(F.lit("negotiated"))


def csv_billing_class(setting: Column) -> Column:
    """CSV rule: the trimmed setting, case-sensitive."""
    s = strip_ws(F.coalesce(setting, F.lit("")))
    return F.when(s.isin(*INSTITUTIONAL_SETTINGS), "institutional").otherwise("professional")


def json_billing_class(setting: Column) -> Column:
    """JSON rule: the lower-cased setting, untrimmed."""
    s = F.lower(F.coalesce(setting, F.lit("")))
    return F.when(s.isin(*INSTITUTIONAL_SETTINGS), "institutional").otherwise("professional")


def wide_plan_label(payer: Column, plan: Column) -> Column:
    return F.concat(title_case(payer), F.lit(PLAN_SEPARATOR), title_case(plan))


def tall_plan_label(payer: Column, plan: Column) -> Column:
    return F.when(is_blank(plan), payer).otherwise(F.concat(payer, F.lit(PLAN_SEPARATOR), plan))


def json_plan_label(payer: Column, plan: Column) -> Column:
    return F.when(is_blank(plan), title_case(payer)).otherwise(
        F.concat(title_case(payer), F.lit(PLAN_SEPARATOR), title_case(plan))
    )


def _csv_best_code(slots: list[tuple[Column, Column]]) -> Column:
    """First slot with a preferred type and a non-blank code; else slot 1 with
    its type or 'OTHER'. Codes and types are already trimmed/upper-cased."""
    picks = [
        F.when(t.isin(*CSV_PREFERRED_TYPES) & (c != ""), F.struct(c.alias("code"), t.alias("type")))
        for c, t in slots
    ]
    c1, t1 = slots[0]
    fallback = F.struct(c1.alias("code"), F.when(t1 == "", "OTHER").otherwise(t1).alias("type"))
    return F.coalesce(*picks, fallback)


def json_best_code(entries: Column) -> Column:
    """Chosen (code, type) of a JSON item's code list, or null."""
    preferred = F.filter(
        entries,
        lambda e: F.upper(e["type"]).isin(*JSON_PREFERRED_TYPES) & (strip_ws(e["code"]) != ""),
    )
    first_pref = F.try_element_at(preferred, F.lit(1))
    first = F.try_element_at(entries, F.lit(1))
    chosen = F.when(
        first_pref.isNotNull(),
        F.struct(strip_ws(first_pref["code"]).alias("code"), F.upper(first_pref["type"]).alias("type")),
    ).when(
        first.isNotNull(),
        F.struct(
            first["code"].alias("code"),
            F.coalesce(F.nullif(F.upper(first["type"]), F.lit("")), F.lit("OTHER")).alias("type"),
        ),
    )
    return F.when(F.coalesce(chosen["code"], F.lit("")) != "", chosen)


# -- file level ---------------------------------------------------------------


def _pos(header: Column, name: Column | str) -> Column:
    """1-based position of a header field, null when absent."""
    target = F.lit(name) if isinstance(name, str) else name
    return F.nullif(F.array_position(header, target), F.lit(0)).cast("int")


def _meta_value(keys: Column, values: Column, key: str) -> Column:
    """Value paired with ``key`` by position (the last pairing wins, like a
    dict built from zipped lines); null when absent or unpaired."""
    pairs = F.zip_with(keys, values, lambda k, v: F.struct(k.alias("k"), v.alias("v")))
    hits = F.filter(pairs, lambda p: (p["k"] == key) & p["v"].isNotNull())
    return F.try_element_at(hits, F.lit(-1))["v"]


def starts_json(text: Column) -> Column:
    """After leading white space, the text starts with '{' (anchored, so only
    the start of the file is examined)."""
    return F.regexp_extract(text, r"^\s*(\S)", 1) == "{"


def file_layouts(charge_files: DataFrame) -> DataFrame:
    """One row per landed charge file with its format, metadata and layout.

    Columns: file_id, hospital_id, location, landed_at, text (BOM dropped),
    format, pair_count, header, pairs (position, payer, plan, method_pos),
    meta_hospital_name, meta_last_updated_on, meta_version, header_fields and
    the positions of the named CSV columns. Only the first three lines are
    examined here.
    """
    base = (
        charge_files.select(*RAW_COLUMNS)
        .withColumn("text", drop_bom(F.col("content")))
        .withColumn("content_bytes", F.octet_length("content").cast("bigint"))
        .drop("content")
    )
    text = F.col("text")
    base = base.select(
        "*",
        starts_json(text).alias("is_json"),
        text.rlike(_AT_LEAST_3_LINES).alias("has3"),
        text.rlike(_AT_LEAST_4_LINES).alias("has4"),
        F.regexp_extract(text, _HEAD3, 1).alias("line1"),
        F.regexp_extract(text, _HEAD3, 2).alias("line2"),
        F.regexp_extract(text, _HEAD3, 3).alias("line3"),
    )
    base = base.withColumn("header", F.when(F.col("has3"), csv_fields("line3")))
    indexed = F.transform(
        F.coalesce(F.col("header"), F.array().cast("array<string>")),
        lambda f, i: F.struct((i + 1).alias("position"), F.split(f, r"\|", -1).alias("parts")),
    )
    pairs = F.transform(
        F.filter(
            indexed,
            lambda e: (F.size(e["parts"]) == 4)
            & (e["parts"][0] == "standard_charge")
            & (e["parts"][3] == "negotiated_dollar"),
        ),
        lambda e: F.struct(
            e["position"].alias("position"),
            e["parts"][1].alias("payer"),
            e["parts"][2].alias("plan"),
            wide_plan_label(e["parts"][1], e["parts"][2]).alias("label"),
            _pos(
                F.col("header"),
                F.concat(F.lit("standard_charge|"), e["parts"][1], F.lit("|"), e["parts"][2], F.lit("|methodology")),
            ).alias("method_pos"),
        ),
    )
    base = base.withColumn("pairs", pairs)
    fmt = (
        F.when(F.col("is_json"), F.lit(FORMAT_JSON))
        .when(~F.col("has4"), F.lit(FORMAT_SHORT))
        .when(F.size("pairs") > 0, F.lit(FORMAT_WIDE))
        .when(F.array_contains("header", "payer_name"), F.lit(FORMAT_TALL))
        .otherwise(F.lit(FORMAT_UNKNOWN))
    )
    base = base.withColumn("format", fmt)
    keys = F.transform(csv_fields("line1"), lambda x: strip_ws(x))
    values = F.transform(csv_fields("line2"), lambda x: strip_ws(x))
    h = F.col("header")
    return base.select(
        "file_id",
        "hospital_id",
        "location",
        "landed_at",
        "text",
        "content_bytes",
        "format",
        F.when(F.col("format") == FORMAT_WIDE, F.size("pairs")).otherwise(0).cast("int").alias("pair_count"),
        "header",
        "pairs",
        _meta_value(keys, values, "hospital_name").alias("meta_hospital_name"),
        _meta_value(keys, values, "last_updated_on").alias("meta_last_updated_on"),
        _meta_value(keys, values, "version").alias("meta_version"),
        F.size(h).cast("int").alias("header_fields"),
        _pos(h, "description").alias("p_description"),
        _pos(h, "setting").alias("p_setting"),
        _pos(h, "payer_name").alias("p_payer_name"),
        _pos(h, "plan_name").alias("p_plan_name"),
        _pos(h, "standard_charge|negotiated_dollar").alias("p_dollar"),
        _pos(h, "standard_charge|methodology").alias("p_methodology"),
        *[_pos(h, f"code|{k}").alias(f"p_code{k}") for k in range(1, CODE_SLOTS + 1)],
        *[_pos(h, f"code|{k}|type").alias(f"p_type{k}") for k in range(1, CODE_SLOTS + 1)],
    )


def file_status(charge_files: DataFrame) -> DataFrame:
    """Per landed file: format, UTF-8 byte size, JSON validity and parse
    status ('failed' for JSON that is not one complete document, 'skipped'
    for short or unrecognised CSV, else 'ok'). JSON is decoded only for files
    that look like JSON."""
    layouts = file_layouts(charge_files)
    doc = F.from_json(
        F.col("text"), CHARGES_JSON_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
    )
    is_json = F.col("format") == FORMAT_JSON
    decoded = layouts.select("file_id", "format", "content_bytes", "text", F.when(is_json, doc).alias("doc"))
    valid = F.when(is_json, is_json_object("text")).otherwise(False)
    return decoded.select(
        "file_id",
        "format",
        "content_bytes",
        valid.alias("valid"),
        F.when(is_json & ~valid, "failed")
        .when(F.col("format").isin(FORMAT_SHORT, FORMAT_UNKNOWN), "skipped")
        .otherwise("ok")
        .alias("status"),
    )


def sniff_file_format(charge_files: DataFrame) -> DataFrame:
    """Format of every landed charge file and its payer-plan group count."""
    return file_layouts(charge_files).select("file_id", "format", "pair_count")


def csv_header_meta(charge_files: DataFrame) -> DataFrame:
    """Metadata values and header width of every CSV file with a header."""
    return (
        file_layouts(charge_files)
        .where(F.col("format").isin(*CSV_WITH_HEADER))
        .select(
            "file_id",
            F.col("meta_hospital_name").alias("hospital_name"),
            F.col("meta_last_updated_on").alias("last_updated_on"),
            F.col("meta_version").alias("version"),
            "header_fields",
        )
    )


def payer_plan_discovery(charge_files: DataFrame) -> DataFrame:
    """Payer-plan column groups declared in wide CSV headers."""
    layouts = file_layouts(charge_files)
    groups = F.when(F.col("format") == FORMAT_WIDE, F.col("pairs"))
    return layouts.select("file_id", F.explode(groups).alias("p")).select(
        "file_id",
        F.col("p.position").cast("int").alias("position"),
        F.col("p.payer").alias("payer"),
        F.col("p.plan").alias("plan"),
    )


FILE_COLUMNS = ("reporting_entity_name", "last_updated_on", "schema_version", "state_code", "ein")


def with_file_columns(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the per-file output columns (entity name, publication date, schema
    version, registry state and EIN) to a file-level frame that carries
    ``hospital_id`` and the ``meta_*`` metadata columns. The registry is a
    bounded dimension (one row per configured hospital), so it is broadcast."""
    reg = F.broadcast(
        registry.select(
            "hospital_id",
            F.col("name").alias("__registry_name"),
            F.col("state_code").alias("state_code"),
            F.col("ein").alias("ein"),
        )
    )
    name = strip_ws(F.col("meta_hospital_name"))
    version = F.col("meta_version")
    return (
        files.join(reg, "hospital_id", "left")
        .withColumn("reporting_entity_name", F.when(is_blank(name), F.col("__registry_name")).otherwise(name))
        .withColumn("last_updated_on", safe_date("meta_last_updated_on"))
        .withColumn("schema_version", F.when(is_blank(version), F.lit(DEFAULT_SCHEMA_VERSION)).otherwise(version))
        .drop("__registry_name")
    )


# -- line level ---------------------------------------------------------------

LAYOUT_COLUMNS = (
    "format",
    "pairs",
    "p_description",
    "p_setting",
    "p_payer_name",
    "p_plan_name",
    "p_dollar",
    "p_methodology",
    *[f"p_code{k}" for k in range(1, CODE_SLOTS + 1)],
    *[f"p_type{k}" for k in range(1, CODE_SLOTS + 1)],
)


def csv_data_lines(
    layouts: DataFrame, formats: Sequence[str] = CSV_WITH_HEADER, carry: Sequence[str] = ()
) -> DataFrame:
    """Data lines (line 4 on) of CSV files of the given formats, parsed into
    fields. Columns: file_id, the layout columns, ``carry`` columns,
    line_no, fields. Files of other formats yield no lines; the file is split
    into lines inside the generator, exactly once."""
    keep = [c for c in (*LAYOUT_COLUMNS, *carry) if c != "file_id"]
    lines = F.when(F.col("format").isin(*formats), split_lines(F.col("text")))
    exploded = layouts.select("file_id", *keep, F.posexplode(lines).alias("idx", "line"))
    return exploded.where(F.col("idx") >= 3).select(
        "file_id", *keep, (F.col("idx") + 1).cast("int").alias("line_no"), csv_fields("line").alias("fields")
    )


def _with_codes(lines: DataFrame) -> DataFrame:
    fields = F.col("fields")
    slots = [
        (
            strip_ws(field_at(fields, F.col(f"p_code{k}"))),
            F.upper(strip_ws(field_at(fields, F.col(f"p_type{k}")))),
        )
        for k in range(1, CODE_SLOTS + 1)
    ]
    return lines.withColumn("best", _csv_best_code(slots))


def best_code_csv(charge_files: DataFrame) -> DataFrame:
    """Billing code chosen for every CSV data line that has one."""
    lines = _with_codes(csv_data_lines(file_layouts(charge_files)))
    picked = F.when(F.col("best.code") != "", F.array(F.col("best")))
    return lines.select("file_id", "line_no", F.explode(picked).alias("b")).select(
        "file_id", "line_no", F.col("b.code").alias("billing_code"), F.col("b.type").alias("billing_code_type")
    )


def _listed(setting: Column) -> Column:
    """A care setting as the fact table keeps it: a list, empty if there is none."""
    return F.when(setting != "", F.array(setting)).otherwise(F.array().cast("array<string>")).alias("service_code")


CSV_OUTPUT = (
    "source_file_id",
    "line_no",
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
)


def csv_price_rows(layouts: DataFrame, registry: DataFrame, formats: Sequence[str] = CSV_PRICED) -> DataFrame:
    """Price rows of wide and tall CSV files in one pass."""
    files = with_file_columns(layouts, registry)
    return line_price_rows(csv_data_lines(files, formats, FILE_COLUMNS))


def line_price_rows(lines: DataFrame) -> DataFrame:
    """Price rows of parsed CSV data lines (file_id, line_no, fields) that carry their
    file's layout (:data:`LAYOUT_COLUMNS`) and :data:`FILE_COLUMNS`.

    A wide line yields one candidate charge per payer-plan column group (its
    plan label was built once, from the header); a tall line yields one
    whose payer and plan come from its columns. Each
    candidate carries its parsed rate, and the line's charges are filtered
    (valid rate, a payer for tall lines, a chosen code) inside the generator.
    """
    lines = _with_codes(lines)
    fields = F.col("fields")
    wide = F.transform(
        F.col("pairs"),
        lambda p: F.struct(
            p["payer"].alias("payer"),
            p["label"].alias("label"),
            field_at(fields, p["position"]).alias("dollar"),
            field_at(fields, p["method_pos"]).alias("method"),
        ),
    )
    payer = strip_ws(field_at(fields, F.col("p_payer_name")))
    plan = strip_ws(field_at(fields, F.col("p_plan_name")))
    tall = F.array(
        F.struct(
            payer.alias("payer"),
            tall_plan_label(payer, plan).alias("label"),
            field_at(fields, F.col("p_dollar")).alias("dollar"),
            field_at(fields, F.col("p_methodology")).alias("method"),
        )
    )
    is_wide = F.col("format") == FORMAT_WIDE
    candidates = F.transform(
        F.when(is_wide, wide).otherwise(tall),
        lambda c: F.struct(
            c["payer"].alias("payer"),
            c["label"].alias("label"),
            c["method"].alias("method"),
            rate_from_text(c["dollar"]).alias("rate"),
        ),
    )
    valid = F.filter(candidates, lambda c: c["rate"].isNotNull() & (is_wide | (c["payer"] != "")))
    charges = F.when(F.col("best.code") != "", valid)
    exploded = lines.select(
        "file_id",
        "line_no",
        "format",
        "best",
        *FILE_COLUMNS,
        strip_ws(field_at(fields, F.col("p_description"))).alias("name"),
        csv_billing_class(field_at(fields, F.col("p_setting"))).alias("billing_class"),
        _listed(strip_ws(field_at(fields, F.col("p_setting")))),
        F.explode(charges).alias("c"),
    )
    return exploded.select(
        F.col("file_id").alias("source_file_id"),
        "line_no",
        "reporting_entity_name",
        "last_updated_on",
        "schema_version",
        F.col("c.label").alias("plan_name"),
        F.col("best.type").alias("billing_code_type"),
        F.col("best.code").alias("billing_code"),
        "name",
        "billing_class",
        methodology_type(F.col("c.method")).alias("negotiated_type"),
        F.col("c.rate").alias("negotiated_rate"),
        "state_code",
        "ein",
        "service_code",
    )


def wide_csv_rows(layouts: DataFrame, registry: DataFrame) -> DataFrame:
    """Price rows of wide CSV files: one per data line and payer-plan group
    with a valid dollar rate."""
    return csv_price_rows(layouts, registry, (FORMAT_WIDE,)).select(*CSV_OUTPUT)


def tall_csv_rows(layouts: DataFrame, registry: DataFrame) -> DataFrame:
    """Price rows of tall CSV files: one per data line with a payer and a
    valid dollar rate."""
    return csv_price_rows(layouts, registry, (FORMAT_TALL,)).select(*CSV_OUTPUT)


# -- JSON -----------------------------------------------------------------------


def json_documents(charge_files: DataFrame) -> DataFrame:
    """Every landed charge file with ``is_json``, the decoded document
    (``doc``, decoded only for JSON files) and ``valid``."""
    text = drop_bom(F.col("content"))
    base = charge_files.select("file_id", "hospital_id", text.alias("text")).withColumn(
        "is_json", starts_json(F.col("text"))
    )
    doc = F.from_json(
        F.col("text"), CHARGES_JSON_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
    )
    decoded = base.withColumn("doc", F.when(F.col("is_json"), doc))
    valid = F.when(F.col("is_json"), is_json_object("text")).otherwise(False)
    return decoded.withColumn("valid", valid).drop("text")


def _items_of(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Items of valid documents with 1-based ``item_pos`` and chosen code."""
    items = F.when(F.col("valid"), F.col("doc.standard_charge_information"))
    exploded = docs.select("file_id", "hospital_id", *carry, F.posexplode(items).alias("idx", "item"))
    return exploded.select(
        "file_id",
        "hospital_id",
        *carry,
        (F.col("idx") + 1).cast("int").alias("item_pos"),
        "item",
        json_best_code(F.col("item.code_information")).alias("best"),
    )


def json_items(charge_files: DataFrame) -> DataFrame:
    """One row per item of every valid JSON charge file, with ``item_pos``
    and the chosen code (``best``, null when none)."""
    return _items_of(json_documents(charge_files))


def best_code_json(charge_files: DataFrame) -> DataFrame:
    """Billing code chosen for every JSON item that has one."""
    items = json_items(charge_files)
    return items.select("file_id", "item_pos", F.explode(F.when(F.col("best").isNotNull(), F.array("best"))).alias("b")).select(
        "file_id", "item_pos", F.col("b.code").alias("billing_code"), F.col("b.type").alias("billing_code_type")
    )


def json_price_rows(charge_files: DataFrame, registry: DataFrame) -> DataFrame:
    """Price rows of standard-charges JSON files: one per item, charge and
    payer entry with a valid dollar rate. Each document is decoded once and
    its header columns travel with its items."""
    docs = json_documents(charge_files).select(
        "file_id",
        "hospital_id",
        "doc",
        "valid",
        strip_ws(F.col("doc.hospital_name")).alias("meta_hospital_name"),
        F.col("doc.last_updated_on").alias("meta_last_updated_on"),
        F.col("doc.version").alias("meta_version"),
    )
    return item_price_rows(_items_of(with_file_columns(docs, registry), FILE_COLUMNS))


def item_price_rows(items: DataFrame) -> DataFrame:
    """Price rows of items of standard-charges JSON files (file_id, item, its chosen code
    ``best``) that carry their file's :data:`FILE_COLUMNS`."""
    charges = items.select(
        "file_id",
        *FILE_COLUMNS,
        "best",
        F.col("item.description").alias("description"),
        F.explode(F.when(F.col("best").isNotNull(), F.col("item.standard_charges"))).alias("ch"),
    )
    priced = F.filter(
        F.transform(
            F.col("ch.payers_information"),
            lambda p: F.struct(
                p["payer_name"].alias("payer"),
                p["plan_name"].alias("plan"),
                p["methodology"].alias("method"),
                rate_from_text(p["standard_charge_dollar"]).alias("rate"),
            ),
        ),
        lambda p: p["rate"].isNotNull(),
    )
    payers = charges.select(
        "file_id",
        *FILE_COLUMNS,
        "best",
        "description",
        F.col("ch.setting").alias("setting"),
        F.explode(priced).alias("p"),
    )
    return payers.select(
        F.col("file_id").alias("source_file_id"),
        "reporting_entity_name",
        "last_updated_on",
        "schema_version",
        json_plan_label(strip_ws(F.col("p.payer")), strip_ws(F.col("p.plan"))).alias("plan_name"),
        F.col("best.type").alias("billing_code_type"),
        F.col("best.code").alias("billing_code"),
        strip_ws(F.col("description")).alias("name"),
        json_billing_class(F.col("setting")).alias("billing_class"),
        methodology_type(F.col("p.method")).alias("negotiated_type"),
        F.col("p.rate").alias("negotiated_rate"),
        "state_code",
        "ein",
        _listed(F.lower(F.col("setting"))),
    )


def json_charge_rows(charge_files: DataFrame, registry: DataFrame) -> DataFrame:
    """:func:`json_price_rows` without the care setting."""
    return json_price_rows(charge_files, registry).drop("service_code")
