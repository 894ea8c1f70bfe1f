"""Connected components of a link table, as a loop of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stage import staged


def components(links: DataFrame) -> DataFrame:
    """Group the ends of ``links`` (two columns of longs) that links connect.

    Returns (node, root) for every node with a link to another one; ``root`` is the
    smallest node of its group and isn't listed itself. Alternately each node hands
    its larger and its smaller neighbours to the smallest node it knows, until only
    stars are left; the number of turns grows with the logarithm of the longest
    chain. Null ends, loops and repeated links don't matter.
    """
    links = links.toDF("a", "b")
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    stars = staged(stars.where("a is not null and b is not null and node != root").distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars
        before = state
        both = stars.union(stars.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), "node").alias("root"))
        large = both.where("near > node").join(least, "node").select(F.col("near").alias("node"), "root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        pairs = large.join(least, "node")
        small = pairs.select("node", F.col("least").alias("root")).union(
            pairs.where("root != least").select("root", "least")
        )
        stars = staged(small.distinct(), "links")
