"""Connected components of a large set of links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.llm.common import saved


def _state(links: DataFrame) -> tuple:
    """Row count and order-free digest of the links; equal states mean that a step changed nothing."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b: long) but the smallest of its component: ``a`` and that smallest node ``root``.

    Each round first ties a node's larger neighbours to its smallest one, then
    its smaller neighbours and itself (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). Minima are combined before the shuffle, so a
    node with many links needs no large group. Rounds grow with the logarithm of
    the components' size.
    """
    current = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    before = _state(current)
    while before[0]:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        # Here every link points down, so a node's neighbours are all smaller than itself.
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))).alias("l")).select("l.*")
        current = saved(small.filter("a != b").distinct())
        after = _state(current)
        if after == before:
            break
        before = after
    return current.select("a", F.col("b").alias("root"))
