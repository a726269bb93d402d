"""Mixing sources to target weights, down to the word."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxwatch.llm.common import WORD

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, target`` from the size of each source.

    Sources in code-point order, null last, take the weights in turn and share
    the total size. A target stops at ``max_epochs`` times its source; what is
    left over goes to the others by weight. In order of that limit per unit of
    weight, a source is capped as long as giving everyone its level fits the total.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").isNull(), "source")
    by_limit = everything.orderBy("ratio", F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    limit = F.col("source_size") * max_epochs
    return (sizes.withColumn("weight", weight.cast("double"))
            .withColumn("ratio", limit / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("used", F.coalesce(F.sum(limit).over(before), F.lit(0)))
            .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("capped", F.col("used") + F.col("ratio") * F.col("open") <= F.col("total"))
            .withColumn("level", F.min_by((F.col("total") - F.col("used")) / F.col("open"),
                                          F.when(~F.col("capped"), F.col("used"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("capped"), limit.cast("double"))
                    .otherwise(F.col("level") * F.col("weight")).alias("target")))


def mix(df: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS, key: str = "doc_id",
        text: str = "text", source: str = "source") -> DataFrame:
    """One row per row of ``df``: key, ``source``, ``size``, ``source_size``, ``target``, ``taken``.

    Size is the number of words; null texts have 0. Every source repeats whole
    epochs while they fit its target. The rest is taken in the order of a hash of
    the key, cut at the exact word. Running sums are made per range of the hash
    and joined to the sums of the ranges before it, so no source is one task.
    Reruns agree. Rows that repeat a key are ordered by size.
    """
    rows = (df.select(F.col(key).alias("_id"), F.col(source).alias("source"),
                      F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
            .withColumn("place", F.xxhash64("_id"))
            .withColumn("range", F.shiftrightunsigned("place", 52))
            .withColumn("name", F.concat(F.when(F.col("source").isNull(), "0").otherwise("1"),
                                         F.coalesce("source", F.lit("")))))
    ranges = rows.groupBy("name", "source", "range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    earlier = Window.partitionBy("name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(sizes, weights, max_epochs).withColumnRenamed("source", "_source")
    ranges = (ranges.withColumn("start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .join(targets, F.col("source").eqNullSafe(F.col("_source")))
              .select("name", "range", "start", "source_size", "target"))
    inside = (Window.partitionBy("name", "range").orderBy("place", "_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    budget = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - epochs * F.col("source_size") - F.col("start") - F.col("before")
    return (rows.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(ranges, ["name", "range"])
            .select(F.col("_id").alias(key), "source", "size", "source_size", "target",
                    (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left)))
                    .cast("bigint").alias("taken")))


def mixed_documents(df: DataFrame, weights=WEIGHTS, max_epochs: int = MAX_EPOCHS, key: str = "doc_id",
                    text: str = "text", source: str = "source") -> DataFrame:
    """The rows of ``df`` as often as the mix takes them, with all their columns.

    The document in which a source's budget ends is taken whole. Keys should be unique.
    """
    taken = (mix(df, weights, max_epochs, key, text, source).where("taken > 0")
             .select(F.col(key).alias("_key"), F.ceil(F.col("taken") / F.col("size")).cast("int").alias("_times")))
    return (df.join(taken, F.col(key).eqNullSafe(F.col("_key")))
            .withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*df.columns))
