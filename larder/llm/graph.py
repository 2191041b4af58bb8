"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import stored


def _reversed(links: DataFrame) -> DataFrame:
    return links.select(F.col("b").alias("a"), F.col("a").alias("b"))


def _to_least(sides: DataFrame) -> DataFrame:
    """Each row (a, b) with the least node that ``a`` is linked with, itself included."""
    least = sides.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return sides.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has the columns a and b. Alternating large-star and small-star steps
    rewire all links to the smallest node; each step is an aggregation and a join, so
    no component has to fit in one task, and the number of steps grows slowly with the
    longest path. Links to null or to the same node are ignored.
    """
    now = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hash")).first()
        if state == before or not state.n:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        large = _to_least(now.unionByName(_reversed(now))).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _to_least(large.filter("a != b").distinct())
        own = small.select("a", F.col("least").alias("b"))
        others = small.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = stored(own.unionByName(others).distinct(), "links")
