"""Result comparison helpers for tests: order-insensitive multiset equality
with a tight relative tolerance on floating-point columns."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "price_facts",
    "hospital_registry",
    "charge_files",
    "network_files",
    "toc_files",
    "file_index",
    "code_candidates",
)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n", None)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("s", str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> None:
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: tuple(_norm(v) for v in r))
        want = sorted(want, key=lambda r: tuple(_norm(v) for v in r))
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
