"""Price levels of hospitals over all billing codes at once.

Hospitals publish different codes, so their average rates don't compare. Here each rate is
explained by a level of its hospital and one of its code: ln(rate) = h + c, with the h and
c that leave the smallest sum of squares. For given h the best c of a code is a mean, which
leaves equations for h alone. They are solved by conjugate gradients: the tasks hold the
codes and sum up what each adds, and only a number for each hospital travels between them
and the driver. Hospitals are few, codes and rates may be many."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrate.functions import fold_name
from tallyrate.plans.common import ENTITY, RATE, current
from tallyrate.tables import PRICE_FACTS, read_table, staged

CODE = ["billing_code_type", "billing_code"]
# Share of the first error at which the solution counts as found.
PRECISION = 1e-13
OUTPUT = "hospital string, group_name string, price_index double, rate_count long, code_count long"


class _Codes:
    """Rates by code: for each code its hospitals, how many rates each has, and the sum of
    their logarithms."""

    def __init__(self, codes: DataFrame, hospitals: int):
        self.codes, self.hospitals = codes, hospitals

    def combined(self, part: Callable, into: np.ufunc, *vectors: np.ndarray) -> np.ndarray:
        """One number for each hospital: what ``part`` (hospital, n, total, first entry of
        each code, its length, vectors) gives for each of its entries, combined by ``into``."""
        hospitals, neutral = self.hospitals, np.inf if into is np.minimum else 0.0

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.full(hospitals, neutral)
            for batch in batches:
                lists = batch.column("entries")
                place, n, total = (f.to_numpy() for f in lists.flatten().flatten())
                size = np.diff(lists.offsets.to_numpy())
                if len(place):
                    into.at(out, place, part(place, n, total, np.cumsum(size) - size, size, *vectors))
            yield pa.RecordBatch.from_arrays([pa.array([out])], names=["found"])

        parts = self.codes.mapInArrow(run, "found array<double>").toArrow().column("found").to_pylist()
        return into.reduce(np.array(parts), axis=0)


def _left(place, n, total, first, size, levels) -> np.ndarray:
    """Of each entry's total, what its hospital's level and its code's best one leave."""
    rest = total - n * levels[place]
    return rest - n * np.repeat(np.add.reduceat(rest, first) / np.add.reduceat(n, first), size)


def _lowest(place, n, total, first, size, groups) -> np.ndarray:
    return np.repeat(np.minimum.reduceat(groups[place], first), size)


def _levels(codes: _Codes, weight: np.ndarray) -> np.ndarray:
    """Solve for the hospitals' levels, up to a constant in each group."""
    levels = np.zeros(codes.hospitals)
    error = codes.combined(_left, np.add, levels)
    # What is left for levels alone, without the rates themselves.
    alone = lambda place, n, total, first, size, v: -_left(place, n, 0.0 * total, first, size, v)
    step = error / weight
    size = start = error @ step
    for _ in range(10 * codes.hospitals):
        if size <= start * PRECISION**2 or size == 0:
            break
        change = codes.combined(alone, np.add, step)
        along = step @ change
        if along <= 0:
            break
        levels += size / along * step
        error -= size / along * change
        size, before = error @ (error / weight), size
        step = error / weight + size / before * step
    return levels


def hospital_price_index(facts: DataFrame) -> DataFrame:
    """Each hospital's price level from its current negotiated rates, 100 for the average
    rate of its group.

    Hospitals that share a code, directly or through others, form a group, named after its
    first hospital; levels compare only within a group."""
    spark = facts.sparkSession
    usable = (F.col("reporting_entity_type") == "hospital") & (F.col("negotiated_type") == "negotiated")
    usable = usable & (F.col(RATE) > 0) & (F.col(RATE) < float("inf"))
    cells = current(facts).where(usable).groupBy(fold_name(ENTITY).alias("hospital"), *CODE)
    cells = staged(cells.agg(F.count("*").cast("double").alias("n"), F.sum(F.log(RATE)).alias("total")), "code-rates")
    known = cells.groupBy("hospital").agg(F.sum("n").alias("n"), F.count("*").alias("codes")).orderBy("hospital").collect()
    if not known:
        return spark.createDataFrame([], OUTPUT)
    places = spark.createDataFrame([(r.hospital, k) for k, r in enumerate(known)], "hospital string, place long")
    entry = F.struct("place", "n", "total")
    entries = cells.join(places, "hospital").groupBy(*CODE).agg(F.collect_list(entry).alias("entries"))
    codes = _Codes(staged(entries.select("entries"), "codes"), len(known))

    weight = np.array([r.n for r in known])
    groups, before = np.arange(len(known), dtype=float), None
    while before is None or (groups != before).any():
        groups, before = codes.combined(_lowest, np.minimum, groups), groups
    groups = groups.astype(int)
    levels = _levels(codes, weight)
    mean = np.bincount(groups, weight * levels) / np.maximum(np.bincount(groups, weight), 1)
    index = 100 * np.exp(levels - mean[groups])
    rows = [
        (r.hospital, known[g].hospital, float(x), int(r.n), r.codes) for r, g, x in zip(known, groups.tolist(), index)
    ]
    return spark.createDataFrame(rows, OUTPUT)


def run_hospital_price_index(spark: SparkSession, folder: str) -> DataFrame:
    return hospital_price_index(read_table(spark, folder, PRICE_FACTS))
