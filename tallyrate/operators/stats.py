"""Exact order statistics that stay safe when one group holds most rows.

Spark's ``median``/``percentile`` aggregate keeps every distinct value of a
group in one in-memory buffer on the final reducer; with a hot key (one
hospital or one code carrying a third of the table) that buffer cannot spill
and that one task does all the work. :func:`rate_summary` instead

1. counts rows into a (group, value) histogram, where repeated rates combine
   before the shuffle, and puts every value into an exact bucket
   (``floor(value)``, clamped), so that a hot group is split over as many
   tasks as it has buckets;
2. orders values only within their (group, bucket);
3. accumulates counts per group over *bucket* rows (few per group) to find the
   one or two buckets that hold the middle ranks, and reads the median values
   from those buckets only. For an even count the median is ``(a + b) / 2``,
   the interpolating median.

Means and deviations come from exact sums. Rates are amounts of money, so each one
is taken as the decimal number it was written as, and sums of decimals don't depend
on the order of rows. Only groups with values too large or too finely divided for the
decimal types are summed as doubles, relative to each bucket's lower bound.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket bounds: values beyond +-1e15 share the outermost buckets.
_CLAMP = 1.0e15

# Decimal types whose products keep all digits. A value times its count (up to ten
# digits) fits 38 digits, and so does the square of an amount times its count.
_VALUE = "decimal(27,18)"
_AMOUNT = "decimal(11,4)"
_COUNT = "decimal(10,0)"
_ROWS = "decimal(12,0)"


def value_bucket(v: Column) -> Column:
    """Exact, monotone bucket of a value: its floor, clamped to +-1e15."""
    return F.floor(F.least(F.greatest(v, F.lit(-_CLAMP)), F.lit(_CLAMP)))


def _holds(first_rank: Column, last_rank: Column, rank: Column) -> Column:
    return (first_rank <= rank) & (last_rank >= rank)


def _exact_deviation(n: Column, total: Column, squares: Column) -> Column:
    """Sample standard deviation from the exact sums of amounts and of their squares.

    Both are first taken relative to the mean rounded down to an amount, which keeps the
    numbers short. The variance has twelve decimals; the root is drawn in hundredths, so
    that half cents come out exact."""
    n = n.cast(_ROWS)
    near = (F.floor(total / n * 10000) / F.lit(10000)).cast(_AMOUNT)
    rest = (total - near * n).cast("decimal(16,4)")
    around = squares.cast("decimal(35,8)") - (near * near).cast("decimal(22,8)") * n - (rest * near).cast("decimal(28,8)") * F.lit(2)
    centred = around.cast("decimal(33,8)") - (rest * rest / n).cast("decimal(20,12)")
    variance = (centred / (n - 1)).cast("decimal(30,12)")
    return F.sqrt((variance * F.lit(10000)).cast("double")) / 100


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on key columns with null-safe equality (a null key is a group of
    its own, as in ``groupBy``), keeping the left side's key columns."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        eq = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = eq if cond is None else (cond & eq)
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def rate_summary(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "negotiated_rate",
    distinct_of: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Per-group exact statistics of ``value``.

    Returns the key columns plus ``{prefix}n``, ``min``, ``max``, ``median``,
    ``mean``, ``stddev`` (sample, null for one row) and, when ``distinct_of``
    is given, ``{prefix}distinct`` (number of distinct non-null values of that
    column in the group). Rows with a null ``value`` are ignored. With no keys
    the result has one row when there is input and none otherwise.
    """
    keys = list(keys)
    gkeys = keys if keys else ["__all"]
    base = df.where(F.col(value).isNotNull())
    if not keys:
        base = base.withColumn("__all", F.lit(0))
    v = F.col("__v")
    c = F.col("__c")

    base = base.withColumn("__b", value_bucket(F.col(value)))
    if distinct_of:
        fine = base.groupBy(*gkeys, "__b", distinct_of, value).agg(F.count(F.lit(1)).alias("__c"))
        hist = fine.repartition(*gkeys, "__b").groupBy(*gkeys, "__b", value).agg(F.sum("__c").alias("__c"))
        distinct = (
            fine.where(F.col(distinct_of).isNotNull())
            .groupBy(*gkeys, distinct_of)
            .agg(F.count(F.lit(1)).alias("__k"))
            .groupBy(*gkeys)
            .agg(F.count(F.lit(1)).alias("__distinct"))
        )
    else:
        hist = base.groupBy(*gkeys, "__b", value).agg(F.count(F.lit(1)).alias("__c"))
    hist = hist.withColumnRenamed(value, "__v")

    # Within (group, bucket): running count in ascending order.
    in_bucket = Window.partitionBy(*gkeys, "__b").orderBy("__v")
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = hist.select(*gkeys, "__b", v, c, F.sum(c).over(running).alias("__bcum"))
    exact, amount = v.try_cast(_VALUE), v.try_cast(_AMOUNT)
    amount = F.when(amount.cast("double") == v, amount)
    above = v - F.col("__b")
    buckets = rows.groupBy(*gkeys, "__b").agg(
        F.sum(c).alias("__bn"),
        F.min("__v").alias("__bmin"),
        F.max("__v").alias("__bmax"),
        F.sum(exact * c.cast(_COUNT)).alias("__bsum"),
        F.sum((amount * amount).cast("decimal(22,8)") * c.cast(_COUNT)).alias("__bsquares"),
        F.every(exact.isNotNull()).alias("__bexact"),
        F.every(amount.isNotNull()).alias("__bamounts"),
        F.sum(above * c).alias("__babove"),
        F.sum(above * above * c).alias("__babove2"),
    )

    # Across a group's buckets (few rows per group): positions.
    by_bucket = Window.partitionBy(*gkeys).orderBy("__b")
    b_running = by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b_whole = by_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    loose_sum = F.sum(F.col("__b") * F.col("__bn").cast("double") + F.col("__babove"))
    g = buckets.select(
        "*",
        F.sum("__bn").over(b_running).alias("__gcum"),
        F.sum("__bn").over(b_whole).alias("__n"),
        loose_sum.over(b_whole).alias("__loose"),
    )
    n = F.col("__n")
    first_rank = F.col("__gcum") - F.col("__bn") + 1
    middle = _holds(first_rank, F.col("__gcum"), F.floor((n - 1) / 2) + 1) | _holds(
        first_rank, F.col("__gcum"), F.floor(n / 2) + 1
    )
    g = g.withColumn("__middle", middle)

    from_mean = F.col("__b") - F.col("__loose") / n
    groups = g.groupBy(*gkeys).agg(
        F.first("__n").alias("n"),
        F.min("__bmin").alias("min"),
        F.max("__bmax").alias("max"),
        F.sum("__bsum").alias("__sum"),
        F.sum("__bsquares").alias("__squares"),
        F.every("__bexact").alias("__exact"),
        F.every("__bamounts").alias("__amounts"),
        F.first("__loose").alias("__loose"),
        F.sum(
            F.col("__babove2") + 2 * F.col("__babove") * from_mean + F.col("__bn") * from_mean * from_mean
        ).alias("__m2"),
    )
    n = F.col("n")
    mean = F.when(F.col("__exact"), (F.col("__sum") / n.cast(_ROWS)).cast("double")).otherwise(F.col("__loose") / n)
    loose = F.sqrt(F.greatest(F.col("__m2"), F.lit(0.0)) / (n - 1))
    total = F.col("__sum").try_cast("decimal(24,4)")
    stddev = F.when(F.col("__amounts"), _exact_deviation(n, total, F.col("__squares"))).otherwise(loose)
    groups = groups.select(*gkeys, "n", "min", "max", mean.alias("mean"), F.when(n > 1, stddev).alias("stddev"))

    # Median values, read from the one or two buckets holding the middle ranks.
    targets = g.where("__middle").select(
        *gkeys, "__b", (F.col("__gcum") - F.col("__bn")).alias("__offset"), F.col("__n").alias("__tn")
    )
    cand = _join_on_keys(rows.select(*gkeys, "__b", v, c, "__bcum"), targets, [*gkeys, "__b"])
    cum = F.col("__offset") + F.col("__bcum")
    start = cum - c + 1
    tn = F.col("__tn")
    covers_lo = _holds(start, cum, F.floor((tn - 1) / 2) + 1)
    covers_hi = _holds(start, cum, F.floor(tn / 2) + 1)
    medians = (
        cand.where(covers_lo | covers_hi)
        .groupBy(*gkeys)
        .agg(((F.max(F.when(covers_lo, v)) + F.max(F.when(covers_hi, v))) / 2).alias("median"))
    )

    if keys:
        out = _join_on_keys(groups, medians, gkeys)
        if distinct_of:
            out = _join_on_keys(out, distinct, gkeys, "left")
    else:
        # One row each and no key to join on: an aggregate folds them into one.
        parts = [groups, medians, *([distinct] if distinct_of else [])]
        parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        out = parts.groupBy("__all").agg(*[F.max(name).alias(name) for name in parts.columns if name != "__all"])
    cols = [
        F.col("n").alias(f"{prefix}n"),
        F.col("min").alias(f"{prefix}min"),
        F.col("max").alias(f"{prefix}max"),
        F.col("median").alias(f"{prefix}median"),
        F.col("mean").alias(f"{prefix}mean"),
        F.col("stddev").alias(f"{prefix}stddev"),
    ]
    if distinct_of:
        cols.append(F.coalesce(F.col("__distinct"), F.lit(0)).alias(f"{prefix}distinct"))
    return out.select(*keys, *cols)


def exact_median(df: DataFrame, keys: Sequence[str], value: str = "negotiated_rate") -> DataFrame:
    """Key columns plus ``median`` and ``n`` (see :func:`rate_summary`)."""
    s = rate_summary(df, keys, value)
    return s.select(*keys, "median", "n")


def values_at(hist: DataFrame, keys: Sequence[str], places: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """Values at given places of each group, without sorting a whole group in one task.

    ``hist`` counts values: the key columns, ``v`` and ``c``, each value once per group.
    With a group's n values in order at places 0 to n - 1, ``places`` names the wanted ones
    as functions of n. Returns the keys, n and a column for each name. Values may be of any
    numeric type and keep it."""
    keys = list(keys)
    hist = hist.select(*keys, value_bucket(F.col("v")).alias("__b"), "v", "c")
    up_to = (Window.unboundedPreceding, Window.currentRow)
    in_bucket = Window.partitionBy(*keys, "__b").orderBy("v").rowsBetween(*up_to)
    by_bucket = Window.partitionBy(*keys).orderBy("__b").rowsBetween(*up_to)
    buckets = hist.groupBy(*keys, "__b").agg(F.sum("c").alias("__bn"))
    buckets = buckets.select(
        *keys,
        "__b",
        (F.sum("__bn").over(by_bucket) - F.col("__bn")).alias("__before"),
        F.sum("__bn").over(Window.partitionBy(*keys)).alias("n"),
    )
    rows = _join_on_keys(hist.withColumn("__upto", F.sum("c").over(in_bucket)), buckets, [*keys, "__b"])
    end = F.col("__before") + F.col("__upto")
    found = [
        F.max(F.when(_holds(end - F.col("c"), end - 1, place), F.col("v"))).alias(name)
        for name, place in places(F.col("n")).items()
    ]
    return rows.groupBy(*keys, "n").agg(*found)


def middle_places(n: Column) -> dict[str, Column]:
    """Where the two middle values stand; the same place twice if n is odd."""
    return {"low": F.floor((n - 1) / 2), "high": F.floor(n / 2)}


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], percents: Sequence[int], value: str = "negotiated_rate"
) -> DataFrame:
    """Key columns, ``n`` and the exact percentiles ``p<percent>`` of ``value``.

    A percentile is the value at its share of n - 1, interpolated linearly between the two
    neighbours. Hot groups are split by value, see :func:`values_at`. Rows with a null
    ``value`` are ignored."""
    keys = list(keys)
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("v")).agg(F.count("*").alias("c"))

    def rest(p: int, n: Column) -> Column:
        return p * (n - 1) % 100

    def places(n: Column) -> dict[str, Column]:
        low = {p: ((p * (n - 1) - rest(p, n)) / 100).cast("long") for p in percents}
        return {f"low{p}": at for p, at in low.items()} | {f"high{p}": F.least(at + 1, n - 1) for p, at in low.items()}

    columns = []
    for p in percents:
        low, high, part = F.col(f"low{p}"), F.col(f"high{p}"), rest(p, F.col("n"))
        between = low * (1 - part / 100) + high * (part / 100)
        columns.append(F.when((part == 0) | (low == high), low).otherwise(between).alias(f"p{p}"))
    return values_at(hist, keys, places).select(*keys, "n", *columns)


def rank_smaller(order_col: str, partition: Sequence[str] = ()) -> Column:
    """1 + number of rows in the partition with a strictly smaller value."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(0))
    return F.rank().over(w.orderBy(F.col(order_col).asc()))


def rank_larger(order_col: str, partition: Sequence[str] = ()) -> Column:
    """1 + number of rows in the partition with a strictly larger value."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(0))
    return F.rank().over(w.orderBy(F.col(order_col).desc()))
