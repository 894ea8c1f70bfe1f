"""Ranked search against plain Python. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tallyrate.llm.lexical_search import search_documents


def terms(text: str | None) -> list[str]:
    plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", plain)


def brute_force(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    read = [(i, Counter(terms(t))) for i, t, *_ in docs if i is not None]
    read = [(i, c) for i, c in read if c]
    count, total = len(read), sum(c.total() for _, c in read)
    df = Counter(t for _, c in read for t in c)
    out = []
    for item in sorted({i for i, _ in items if i is not None}):
        asked = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for i, c in read:
            m = 10 + 90 * c.total() * count // total
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in asked
                if c[t]
            )
            if score:
                scores.append((-score, i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])]
    return out


def made_up(seed: int, n: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{int(draw.paretovariate(0.6)) % words}é" for _ in range(n))


@pytest.mark.parametrize("top,block_terms,batch", [(10, 1 << 20, 10_000), (3, 50, 40)])
def test_ranks_like_brute_force(spark, top, block_terms, batch):
    docs = [(i, made_up(i, 1 + i % 50)) for i in range(300)]
    docs += [(400, None), (401, ""), (402, " !? "), (403, "W1É w1é-w2é"), (404, made_up(9, 20_000)), (None, "w1é"), *[(500 + i, made_up(7, 30)) for i in range(30)]]
    items = [(i, made_up(1000 + i, 20)) for i in range(20)]
    items += [(20, None), (21, "absent"), (22, made_up(5, 900, 400)), (3, "w50é w51é"), (3, "w50é w51é"), (None, "w1é"), (23, "w1é")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = search_documents(
            spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n int, terms string"),
            spark.createDataFrame(items, "item_id long, text string"),
            top,
            block_terms,
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got)) == brute_force(docs, items, top)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert search_documents(docs.where("false"), items).count() == 0
    assert search_documents(docs, items.where("false")).count() == 0
