"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.common import stage


def _largest_star(links: DataFrame) -> DataFrame:
    """Every node hands the smallest id around it to its larger neighbours."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("node"), F.least("least", "high").alias("least"))
    return both.join(least, both.high == least.node).filter("low > high") \
        .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def _smallest_star(links: DataFrame) -> DataFrame:
    """Every node hands the smallest id below it to the others below it."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").filter("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """node and root (the smallest node reachable) for every node that has links, but for the roots.

    ``links`` has columns high and low with high > low. Two star operations a round shorten all paths
    until each node hangs on its root; the rounds grow with the logarithm of the longest path.
    """
    links, before = stage(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        links = stage(_smallest_star(_largest_star(links)), "links")
