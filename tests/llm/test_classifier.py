"""Quality scores on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyrate.llm.classifier import VECTORS, _parts, learn_quality, score_quality
from tallyrate.llm.words import text_blocks

LABELLED = "doc_id long, text string, good int, score string, adds long"


def prose(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("aeioudnrst", k=draw.randrange(2, 9))) for _ in range(n))


def example(i: int) -> tuple[str, int]:
    draw = random.Random(i)
    text = prose(draw, 5 + i % 90)
    kind = i % 6
    if kind == 0:
        return " ".join(w + "§§" for w in text.split()), 0
    if kind == 1:
        return " ".join(f"{w} {w} {w}" for w in text.split()), 0
    return text, 1


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, *example(i), "x", 1) for i in range(1200)]
    odd = [(5000, None, 1, "x", 1), (5001, "", 0, "x", 1), (5002, "unlabelled", None, "x", 1)]
    return learn_quality(spark.createDataFrame(rows + odd, LABELLED), sample_docs=500)


def test_held_out_texts_are_told_apart(spark, model):
    asked = {i: example(i) for i in range(2000, 2600)}
    scores = score_quality(spark.createDataFrame([(i, t) for i, (t, _) in asked.items()], "doc_id long, text string"), model)
    right = [(r.score >= 0.3) == asked[r.doc_id][1] for r in scores.collect()]
    assert len(right) == 600 and np.mean(right) > 0.97


def test_odd_texts(spark, model):
    long = " ".join(example(i)[0] for i in range(2, 12_000, 6))
    rows = [(1, None), (2, ""), (3, " \n "), (4, "漢字 é"), (4, "漢字 é"), (None, "a"), (5, long)]
    got = score_quality(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int"), model).collect()
    scores = {}
    for r in got:
        assert 0 <= r.score <= 1 and scores.setdefault(r.doc_id, r.score) == r.score
    assert len(got) == len(rows) and scores[1] == scores[2] == scores[3] == 0.5 and scores[5] > 0.9


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], LABELLED)
    model = learn_quality(empty)
    assert score_quality(empty, model).count() == 0
    assert score_quality(spark.createDataFrame([(1, "a")], "doc_id long, text string"), model).first().score == 0.5


def test_parts_do_not_depend_on_neighbours():
    texts = ["a bcd", "", "bcd bcd é", "x"]

    def parts_of(column: list[str]) -> list[list[int]]:
        ((_, block),) = text_blocks(pa.array(column))
        docs, parts = _parts(block)
        assert parts.max() < VECTORS
        return [sorted(parts[docs == k]) for k in range(len(column))]

    assert parts_of(texts) == [parts_of([t])[0] if t else [] for t in texts]
