"""Load-cell sample series: baselines, stability, tares, clocks, sessions and feed quality.

Samples are ``(device_id, ts, seq, uptime_ms, grams)``; a re-delivered
``(device_id, seq)`` counts once and each device is ordered by ``(ts, seq)``.
All ordered work goes through :mod:`boxwatch.operators.sequence`, so a busy
device is split into time chunks instead of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwatch.config import LiveRules
from boxwatch.operators import sequence as S
from boxwatch.session import partitions_for

SAMPLE_COLUMNS = ["device_id", "ts", "seq", "uptime_ms", "grams"]
WRAP = 1 << 32


def given(col: Column) -> Column:
    """Neither null nor NaN; what stands for an overload, infinity, passes."""
    return col.isNotNull() & ~F.isnan(col)


def weighable(col: Column) -> Column:
    """A reading the visit detector can follow: a number, not infinite."""
    return given(col) & (F.abs(col) < float("inf"))


def distinct_samples(samples: DataFrame, chunk_s: int = S.DEFAULT_CHUNK_S) -> DataFrame:
    """Chunked, de-duplicated samples."""
    return S.chunked(samples.select(*SAMPLE_COLUMNS), chunk_s=chunk_s, distinct_on=["seq"],
                     parts=partitions_for(samples))


def kept_samples(samples: DataFrame, chunk_s: int = S.DEFAULT_CHUNK_S) -> DataFrame:
    """Distinct samples with a reading."""
    return distinct_samples(samples, chunk_s).filter(given(F.col("grams")))


def rolling_baseline(samples: DataFrame, rules: LiveRules = LiveRules()) -> DataFrame:
    """Mean of each kept sample and up to 19 kept samples before it."""
    rows = S.with_index(kept_samples(samples))
    out = S.rolling_rows(rows, rules.baseline_rows, {"baseline_g": F.avg("grams"), "n": F.count("grams")})
    return out.select("device_id", "seq", "ts", "baseline_g", F.col("n").cast("int").alias("n"))


def stability_flags(samples: DataFrame, rules: LiveRules = LiveRules()) -> DataFrame:
    """Count, mean and population std of the last six kept samples; stable when six vary little."""
    rows = S.with_index(kept_samples(samples))
    out = S.rolling_rows(rows, rules.stable_rows, {
        "n": F.count("grams"), "mean_g": F.avg("grams"), "std_g": F.stddev_pop("grams")})
    return out.select("device_id", "seq", "ts", F.col("n").cast("int").alias("n"), "mean_g", "std_g",
                      ((F.col("n") == rules.stable_rows) & (F.col("std_g") < rules.stable_max_std))
                      .alias("stable"))


def unwrap_uptime(samples: DataFrame) -> DataFrame:
    """Elapsed device time: running sum of unsigned 32-bit clock steps, 0 at the first row."""
    rows = S.with_previous(distinct_samples(samples), ["uptime_ms"])
    step = F.when(F.col("_prev").isNull(), F.lit(0)).otherwise(
        F.pmod(F.col("uptime_ms") - F.col("_prev.uptime_ms"), F.lit(WRAP)))
    out = S.with_running(rows, {"elapsed_ms": step})
    return out.select("device_id", "seq", "ts", F.col("elapsed_ms").cast("long"))


def capture_sessions(samples: DataFrame, gap_s: float = 60.0) -> DataFrame:
    """Sessions of each device's feed split at gaps over ``gap_s``: span, rows and peak load."""
    rows = S.with_previous(distinct_samples(samples), ["ts"])
    gap = F.unix_micros("ts") - F.unix_micros(F.col("_prev.ts"))
    starts = F.when(F.col("_prev").isNull() | (gap > int(gap_s * 1_000_000)), 1).otherwise(0)
    numbered = S.with_running(rows, {"session_no": starts})
    return (numbered.groupBy("device_id", "session_no")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("rows"),
                 F.max(F.when(given(F.col("grams")), F.col("grams"))).alias("max_grams"))
            .select("device_id", F.col("session_no").cast("long"), "start_ts", "end_ts", "rows", "max_grams"))


def sample_quality_report(samples: DataFrame, seq_chunk: int = 100_000) -> DataFrame:
    """Per device: rows, re-deliveries, late arrivals, null and NaN readings, time range.

    A row is late when some row of the device with a smaller ``seq`` has a
    later ``ts``: a running maximum over ``seq`` order, chunked on ``seq``.
    """
    rows = (samples.select(*SAMPLE_COLUMNS)
            .withColumn(S.CHUNK, F.floor(F.col("seq") / seq_chunk))
            .repartition(partitions_for(samples), "device_id", S.CHUNK)
            .groupBy("device_id", S.CHUNK, "seq")
            .agg(F.any_value("ts").alias("ts"), F.any_value("grams").alias("grams"),
                 F.count(F.lit(1)).alias("_copies")))
    marked = S.with_running(rows, {}, order=("seq",), maxes={"_max_before": F.unix_micros("ts")},
                            exclusive_maxes=True)
    late = F.unix_micros("ts") < F.col("_max_before")
    return marked.groupBy("device_id").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
        F.count_if(F.col("grams").isNull()).alias("null_grams"),
        F.count_if(F.isnan("grams")).alias("nan_grams"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def approx_active_devices(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date: approximate distinct devices (HyperLogLog++) and the exact row count."""
    return (samples.groupBy(F.to_date("ts").alias("date"))
            .agg(F.approx_count_distinct("device_id", rsd).alias("devices"),
                 F.count(F.lit(1)).alias("samples")))


def device_last_seen(registry: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Latest timestamp of each registered device in each feed, and the latest of all."""
    out = registry.select("device_id", "site_id").dropDuplicates(["device_id"])
    for name, feed in feeds.items():
        latest = feed.groupBy("device_id").agg(F.max("ts").alias(name))
        out = out.join(latest, "device_id", "left")
    return out.withColumn("last_seen", F.greatest(*[F.col(n) for n in feeds]))


def tare_zero(samples: DataFrame, tares: DataFrame) -> DataFrame:
    """Samples re-zeroed at each tare or manual snapshot.

    An event anchors at the device's first kept sample at or after it and
    takes that sample's reading as the new offset.  Events are merged into
    the sample order (before samples of the same instant) and the anchor is
    the first sample walking forward, found with a reversed running value.
    """
    kept = samples.select(*SAMPLE_COLUMNS).filter(given(F.col("grams")))
    events = (tares.dropDuplicates(["device_id", "seq"])
              .select("device_id", "ts", F.lit(None).cast("long").alias("seq"), F.lit(None).cast("long").alias("uptime_ms"),
                      F.lit(None).cast("double").alias("grams"), F.col("seq").alias("_event"))
              .withColumn("_kind", F.lit(0)))
    merged = kept.withColumn("_event", F.lit(None).cast("long")).withColumn("_kind", F.lit(1)).unionByName(events)
    rows = S.chunked(merged, distinct_on=["_kind", "seq", "_event"], parts=partitions_for(samples))
    order = ("ts", "_kind", "seq", "_event")
    anchored = S.with_last_value(rows, F.when(F.col("_kind") == 1, F.col("seq")), "_anchor",
                                 order=order, reverse=True)
    counts = (anchored.filter((F.col("_kind") == 0) & F.col("_anchor").isNotNull())
              .groupBy("device_id", F.col("_anchor").alias("seq")).agg(F.count(F.lit(1)).alias("_events")))
    samples_only = anchored.filter(F.col("_kind") == 1).drop("_anchor")
    with_events = samples_only.join(counts, ["device_id", "seq"], "left").fillna({"_events": 0})
    epoch = S.with_running(with_events, {"epoch": F.col("_events")}, order=order)
    offset = S.with_last_value(epoch, F.when(F.col("_events") > 0, F.col("grams")), "_offset", order=order)
    return offset.select("device_id", "seq", "ts",
                         (F.col("grams") - F.coalesce(F.col("_offset"), F.lit(0.0))).alias("zeroed_g"),
                         F.col("epoch").cast("long"))
