"""Hospital price levels against a dense least-squares solution, on made-up rates."""

from __future__ import annotations

import random

import numpy as np

from tallyrate.plans.price_index import hospital_price_index

SCHEMA = "reporting_entity_name string, reporting_entity_type string, negotiated_type string, is_current boolean, billing_code_type string, billing_code string, negotiated_rate double"


def dense(rates: list[tuple]) -> dict[str, tuple]:
    """hospital to (group, index, rates, codes); rates are (hospital, code, rate)."""
    hospitals, codes = sorted({h for h, _, _ in rates}), sorted({c for _, c, _ in rates})
    rows = np.zeros((len(rates), len(hospitals) + len(codes)))
    for k, (h, c, _) in enumerate(rates):
        rows[k, hospitals.index(h)] = rows[k, len(hospitals) + codes.index(c)] = 1
    found = np.linalg.lstsq(rows, np.log([r for *_, r in rates]), rcond=None)[0]
    group = {h: h for h in hospitals}
    for _ in hospitals:
        for c in codes:
            sharing = {h for h, code, _ in rates if code == c}
            low = min(group[h] for h in sharing)
            group |= {h: low for h in sharing}
    out = {}
    for k, h in enumerate(hospitals):
        peers = [found[hospitals.index(x)] for x, _, _ in rates if group[x] == group[h]]
        mine = [c for x, c, _ in rates if x == h]
        out[h] = (group[h], 100 * np.exp(found[k] - np.mean(peers)), len(mine), len(set(mine)))
    return out


def test_equals_dense_solution(spark):
    draw = random.Random(9)
    rates = []
    for area, hospitals, codes in (("x", 12, 30), ("y", 3, 4)):
        for h in range(hospitals):
            for c in draw.sample(range(codes), draw.randrange(1, 4)):
                rates += [(f"{area}{h}", f"{area}c{c}", round(draw.lognormvariate(3 + c / 5 + h / 20, 0.4), 2)) for _ in range(draw.randrange(1, 5))]
    rates += [("alone", "own", 5.0)]
    usual = ("hospital", "negotiated", True, "CPT")
    rows = [(draw.choice([h, f" {h.upper()} "]), *usual, c, r) for h, c, r in rates]
    rows += [("other", "hospital", "percentage", True, "CPT", "xc1", 5.0), ("other", "hospital", "negotiated", False, "CPT", "xc1", 5.0), ("other", *usual, "xc1", float("nan")), ("other", *usual, "xc1", 0.0)]
    got = {r.hospital: r for r in hospital_price_index(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = dense(rates)
    assert got.keys() == want.keys()
    for h, (group, index, n, codes) in want.items():
        assert (got[h].group_name, got[h].rate_count, got[h].code_count) == (group, n, codes)
        assert abs(got[h].price_index / index - 1) < 1e-9
    assert hospital_price_index(spark.createDataFrame([], SCHEMA)).count() == 0
