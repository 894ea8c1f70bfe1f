"""Approximate jobs stay within their stated error bounds (checked against
exact brute-force values on the test tables)."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest

from tallyrate.plans.pricing import approx_code_medians, approx_plan_counts
from tallyrate.tables import read_table

from .conftest import data_dir


def _current_rows(folder, cols):
    rows = pq.read_table(f"{folder}/price_facts.parquet", columns=[*cols, "is_current"]).to_pylist()
    return [r for r in rows if r["is_current"]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_median_rank_within_window(spark, scale):
    folder = data_dir(scale)
    groups = collections.defaultdict(list)
    for r in _current_rows(folder, ["billing_code_type", "billing_code", "reporting_entity_name", "negotiated_rate"]):
        groups[(r["billing_code_type"], r["billing_code"], r["reporting_entity_name"])].append(r["negotiated_rate"])
    got = approx_code_medians(read_table(spark, folder, "price_facts")).collect()
    assert len(got) == len(groups)
    for row in got:
        values = sorted(groups[(row.billing_code_type, row.billing_code, row.reporting_entity_name)])
        n = len(values)
        assert row.rate_count == n
        ranks = [i + 1 for i, v in enumerate(values) if v == row.approx_median]
        assert ranks and any(abs(r - n / 2) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_plan_counts_within_bound(spark, scale):
    folder = data_dir(scale)
    plans = collections.defaultdict(set)
    counts = collections.Counter()
    for r in _current_rows(folder, ["reporting_entity_name", "plan_name"]):
        if r["plan_name"] is not None:
            plans[r["reporting_entity_name"]].add(r["plan_name"])
            counts[r["reporting_entity_name"]] += 1
    got = approx_plan_counts(read_table(spark, folder, "price_facts")).collect()
    assert len(got) == len(plans)
    for row in got:
        exact = len(plans[row.reporting_entity_name])
        assert row.rate_count == counts[row.reporting_entity_name]
        assert abs(row.approx_plans - exact) <= max(1, 0.1 * exact)
