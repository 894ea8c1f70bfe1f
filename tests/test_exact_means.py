"""Rate summaries of the test tables against fractions, with no SQL or floating sums."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal, localcontext
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tallyrate.plans.pricing import run_code_hospital_medians, run_market_summary

from .conftest import data_dir


def cents(x: Fraction | float) -> float:
    """Rounded to cents, halves up, judged on the nearest double."""
    return math.floor(Fraction(float(x)) * 100 + Fraction(1, 2)) / 100


def groups(folder: str, key) -> dict[tuple, list[Fraction]]:
    out = defaultdict(list)
    for r in pq.read_table(f"{folder}/price_facts.parquet").to_pylist():
        if r["is_current"] and key(r):
            out[key(r)].append(Fraction(repr(r["negotiated_rate"])))
    return {k: sorted(v) for k, v in out.items()}


def middle(values: list[Fraction]) -> float:
    low, high = values[(len(values) - 1) // 2], values[len(values) // 2]
    return cents((float(low) + float(high)) / 2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_code_hospital_medians(spark, scale):
    want = groups(data_dir(scale), lambda r: (r["billing_code_type"], r["billing_code"], r["reporting_entity_name"]))
    got = {tuple(r)[:3]: tuple(r)[3:8] for r in run_code_hospital_medians(spark, data_dir(scale)).collect()}
    assert got == {k: (len(v), cents(v[0]), middle(v), cents(v[-1]), cents(sum(v) / len(v))) for k, v in want.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_market_summary(spark, scale):
    def key(r):
        if r["state_code"] == "VA" and r["negotiated_type"] == "negotiated":
            return r["reporting_entity_name"], r["normalized_name"], f"{r['billing_code_type']} {r['billing_code']}", r["billing_class"]

    want = {}
    for k, v in groups(data_dir(scale), key).items():
        mean, deviation = sum(v) / len(v), None
        if len(v) > 1:
            variance = sum((x - mean) ** 2 for x in v) / (len(v) - 1)
            with localcontext(prec=60):
                deviation = cents(Fraction((Decimal(variance.numerator) / variance.denominator).sqrt()))
        want[k] = (len(v), cents(v[0]), cents(v[-1]), middle(v), cents(mean), deviation)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in run_market_summary(spark, data_dir(scale)).collect()}
    assert got == want
