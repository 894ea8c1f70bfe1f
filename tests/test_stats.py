"""The bucketed exact median and moments against brute force, on made-up
groups: one hot group spread over many buckets, repeated values, negative
values, values beyond the bucket clamp, a single-row group and a null key."""

from __future__ import annotations

import math
import random
import statistics
from decimal import Decimal, localcontext
from fractions import Fraction

from tallyrate.operators import rate_summary


def _rows():
    rng = random.Random(11)
    rows = []
    # made-up data for the test
    rows += [("hot", round(rng.uniform(0, 5000), 2)) for _ in range(4001)]
    rows += [("hot", 250.0)] * 300
    rows += [("neg", v) for v in (-3.5, -3.5, -0.25, 0.0, 2.75, 1e16, -1e16, 7.0)]
    rows += [("one", 42.42)]
    rows += [(None, v) for v in (1.0, 2.0, 3.0, 10.0)]
    rows += [("even", v) for v in (1.10, 2.20, 3.30, 4.40)]
    return rows


def _mean(values):
    """The double nearest to the true mean of the numbers as written."""
    return float(sum(Fraction(repr(v)) for v in values) / len(values))


def test_rate_summary_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r for r in rate_summary(df, ["k"], "v").collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        r = got[k]
        s = sorted(values)
        n = len(s)
        assert r.n == n and r.min == s[0] and r.max == s[-1]
        assert r.median == (s[(n - 1) // 2] + s[n // 2]) / 2
        if max(map(abs, values)) < 1e9:
            assert r.mean == _mean(values)
        else:
            assert math.isclose(r.mean, _mean(values), abs_tol=1.0)
        if n > 1:
            assert math.isclose(r.stddev, statistics.stdev(s), rel_tol=1e-9, abs_tol=1e-9)
        else:
            assert r.stddev is None


def test_global_summary_and_distinct(spark):
    rows = _rows()
    df = spark.createDataFrame([(k, v, f"p{i % 7}") for i, (k, v) in enumerate(rows)], "k string, v double, p string")
    (whole,) = rate_summary(df, [], "v", distinct_of="p").collect()
    s = sorted(v for _, v in rows)
    assert whole.n == len(s) and whole.median == (s[(len(s) - 1) // 2] + s[len(s) // 2]) / 2
    assert whole.distinct == 7
    empty = rate_summary(df.where("v > 1e20"), [], "v")
    assert empty.count() == 0


def _cents(x: Fraction) -> int:
    """Halves away from zero, judged on the nearest double."""
    return math.floor(Fraction(float(x)) * 100 + Fraction(1, 2))


def test_moments_are_exact(spark):
    rng = random.Random(5)
    # Made-up amounts; means and deviations of many groups lie on half cents.
    groups = {k: [round(rng.choice([3.01, 812.4, 9_999_990.0]) + rng.randrange(4) / 100, 2) for _ in range(rng.choice([2, 4, 8, 9, 40]))] for k in range(400)}
    groups[400] = [0.01] * 7 + [0.0, 0.02]
    groups[401] = [1234.5678] * 3 + [0.123456789]
    df = spark.createDataFrame([(k, v) for k, g in groups.items() for v in g], "k long, v double")
    for r in rate_summary(df, ["k"], "v").collect():
        values = [Fraction(repr(v)) for v in groups[r.k]]
        mean = sum(values) / len(values)
        assert r.mean == float(mean)
        with localcontext(prec=60):
            variance = sum((v - mean) ** 2 for v in values) / (len(values) - 1)
            deviation = Fraction((Decimal(variance.numerator) / variance.denominator).sqrt())
        assert math.isclose(r.stddev, deviation, rel_tol=1e-13, abs_tol=1e-9)
        assert _cents(Fraction(r.stddev)) == _cents(deviation)
