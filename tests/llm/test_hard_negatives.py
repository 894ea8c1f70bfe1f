"""Hard negatives against brute force, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyrate.llm import hard_negatives as module
from tallyrate.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, weights int"


def brute_force(rows: list[tuple], every: int) -> list[tuple]:
    valid = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, mine, label in {i: r for r in valid for i in [r[0]] if i % every == 0}.values():
        scored = sorted((-sum(a * b for a, b in zip(mine, v)), i, other) for i, v, other in valid if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, i) for s, i, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p]
            out += [(anchor, positive, k + 1, i, -p, -s) for k, (s, i) in enumerate(near[:5])]
    return sorted(out)


def clustered(n: int, width: int) -> list[tuple]:
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(12)]
    out = []
    for i in range(n):
        k = draw.randrange(12)
        out.append((i, [x + draw.gauss(0, 0.4) for x in centres[k]], (k + (draw.random() < 0.3)) % 5))
    return out


@pytest.mark.parametrize("row_block,anchor_block,width", [(16_384, 1024, 16), (100, 10, 7)])
def test_equals_brute_force(spark, monkeypatch, row_block, anchor_block, width):
    monkeypatch.setattr(module, "ROW_BLOCK", row_block)
    monkeypatch.setattr(module, "ANCHOR_BLOCK", anchor_block)
    monkeypatch.setattr(module, "ROWS_AT_ONCE", 16)
    rows = clustered(900, width)
    # Repeated vectors, short, empty, huge and invalid ones.
    rows += [(2000 + i, rows[0][1], i % 3) for i in range(60)]
    rows += [(3000, [1.0], 1), (3020, [], 1), (3001, None, 1), (3040, [math.nan], 1), (3003, [math.inf], 1), (3004, [None, 1.0], 1), (3060, [1.0] * width, None), (None, [1.0] * width, 1)]
    rows += [(4000 + i, [1e6 * (i + 1)] * width, i % 2) for i in range(8)]
    got = hard_negatives(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), "vec_id % 20 = 0")
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 20)


def test_search_stops_early():
    rows = clustered(8000, 16)
    weights = [[math.floor(256 * x) for x in v] for _, v, _ in rows]
    table = pa.table({"vec_id": [r[0] for r in rows], "label": [r[2] for r in rows], "weights": weights})
    sample = np.array(weights, float)
    index = module._Index(table, (module._codebook(sample[:, :8]), module._codebook(sample[:, 8:])))
    scored = []
    count = index._scores
    index._scores = lambda rows, anchor: scored.append(len(rows)) or count(rows, anchor)
    index.search(np.array(weights[0]), lambda rows: index.ids[rows] != 0, [(-np.inf, np.inf)], 5)
    assert sum(scored) < 4000


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 20 = 0").count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1, "x", 1)], SCHEMA)
    assert hard_negatives(alone, "vec_id % 20 = 0").count() == 0
