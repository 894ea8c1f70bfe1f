"""Column expressions against Python references, with awkward inputs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyrate.functions.text import is_json_object
from tallyrate.functions import (
    csv_fields,
    drop_bom,
    round_half_away,
    split_lines,
    strip_ws,
    title_case,
)
from tallyrate.plans.lookup import compare_prices, format_rate, is_code_query
from tallyrate.tables import read_table

from .conftest import data_dir


def _one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_round_half_away_matches_exact_decimal(spark):
    rng = random.Random(7)
    values = [1.005, 0.285, 0.125, -0.125, 2.675, 179.885, -2.5, 0.0, 1e-9, 99999.995]
    values += [round(rng.uniform(0, 1e7), rng.randint(1, 4)) for _ in range(3000)]
    values += [rng.uniform(-1e6, 1e6) for _ in range(1000)]
    df = _one_col(spark, values, "double")
    got = df.select("v", *[round_half_away("v", d).alias(f"r{d}") for d in (0, 1, 2, 4)]).collect()
    for row in got:
        for d in (0, 1, 2, 4):
            want = float(Decimal(row.v).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_UP))
            assert row[f"r{d}"] == want, (row.v, d)


def test_title_case_and_strip(spark):
    texts = ["blue-cross o'neil", "ACME hmo", "", None, "x2y", "  élan vital "]
    got = [r[0] for r in _one_col(spark, texts, "string").select(title_case("v")).collect()]
    assert got == ["Blue-Cross O'Neil", "Acme Hmo", "", None, "X2Y", "  Élan Vital "]
    # made-up padding with tabs, no-break and ideographic spaces
    padded = [" a ", "\t\nb\r\n", "\xa0c　", "  ", None, "d e", "\x1cx\x1f"]
    got = [r[0] for r in _one_col(spark, padded, "string").select(strip_ws("v")).collect()]
    assert got == [None if t is None else t.strip() for t in padded]


def test_csv_fields_and_lines(spark):
    lines = ['"MRI, brain",70553,CPT,,', 'a,"he said ""hi""",', ',x,,y', "", "plain"]
    got = [r[0] for r in _one_col(spark, lines, "string").select(csv_fields("v")).collect()]
    assert got[:3] == [["MRI, brain", "70553", "CPT", "", ""], ["a", 'he said "hi"', ""], ["", "x", "", "y"]]
    assert got[4] == ["plain"]
    texts = ["﻿a\r\nb\nc\n", "a\n\n", "a\nb"]
    got = [r[0] for r in _one_col(spark, texts, "string").select(split_lines(drop_bom("v"))).collect()]
    assert got == [["a", "b", "c"], ["a", ""], ["a", "b"]]


def test_format_rate_examples(spark):
    facts = spark.createDataFrame(
        [(1234.5, True), (45.67, True), (1234.0, True), (0.05, True), (2.5, False)],
        "negotiated_rate double, is_current boolean",
    )
    got = {r.negotiated_rate: (r.currency_text, r.percent_text) for r in format_rate(facts).collect()}
    assert got[1234.5] == ("$1,235", "1,234.5%")
    assert got[45.67] == ("$46", "45.7%")
    assert got[1234.0] == ("$1,234", "1,234.0%")
    assert got[0.05] == ("$0", "0.1%")
    assert 2.5 not in got


def test_code_or_text_routing():
    assert is_code_query("27447") and is_code_query("MRI") and is_code_query("G-0121")
    assert not is_code_query("knee replacement") and not is_code_query("123456789") and not is_code_query("--")


def test_compare_prices_text_path_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    facts = read_table(spark, folder, "price_facts")
    got = [r.negotiated_rate for r in compare_prices(facts, "Knee joint", "va", 200).collect()]
    rows = pq.read_table(f"{folder}/price_facts.parquet", columns=["state_code", "name", "normalized_name",
                                                                  "negotiated_rate"]).to_pylist()
    hits = sorted(
        r["negotiated_rate"] for r in rows
        if r["state_code"] == "VA" and any(v is not None and "knee joint" in v.lower() for v in (r["name"], r["normalized_name"]))
    )
    assert got == hits[:200]
    assert got


def test_csv_fields_take_long_and_unclosed_quotes(spark):
    long, unclosed = '"' + "x" * 100_000 + '",b', 'a,"' + "y," * 5_000
    rows = spark.createDataFrame([(long,), (unclosed,)], "line string").select(csv_fields("line").alias("f")).collect()
    assert [len(rows[0].f), rows[0].f[0], rows[0].f[1]] == [2, "x" * 100_000, "b"]
    assert rows[1].f[0] == "a"


def test_json_objects_are_told_strictly(spark):
    cases = {
        '{"a": 1}': True,
        ' {"unknown": {"b": [1, null]}} \n': True,
        "{'a': 1}": False,
        '{"a": NaN}': False,
        '{"a": 1} {"a": 2}': False,
        '{"a": 1}, {"a": 2}': False,
        '{"a": [1, 2': False,
        "": False,
    }
    rows = spark.createDataFrame([(x,) for x in cases], "t string").select("t", is_json_object("t").alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == cases
