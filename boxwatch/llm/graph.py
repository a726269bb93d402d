"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwatch.llm.common import written


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)``; the component is its smallest node.

    Alternates the large-star and small-star steps until the edges form stars.
    Each step is written to the shared folder, so a lost executor repeats one
    step at most. Nodes without an edge are not listed.
    """
    def downward(df):
        return (df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def lowest(df):
        return df.groupBy("a").agg(F.min("b").alias("low"))

    current, before = written(downward(edges), "components"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        before = state
        both = current.union(current.select("b", "a"))
        large = (both.join(lowest(both).withColumn("low", F.least("a", "low")), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = lowest(large)
        small = large.join(low, "a").select("b", "low").union(low.select("a", "low")).toDF("a", "b")
        current = written(downward(small), "components")
