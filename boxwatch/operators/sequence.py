"""Ordered per-device computations that stay parallel when one device is huge.

A device's rows are ordered by ``(ts, seq)``.  Windows over the whole device
would put a busy device in one task, so the timeline is cut into fixed time
chunks: work runs per ``(device, chunk)`` and whatever a row needs from
earlier chunks (the previous row, a running total, the last non-null value)
comes from a per-chunk summary, which holds one row per chunk and is scanned
per device.  Rows of one timestamp always share a chunk, so chunk order and
row order agree.

Every function expects the frame from :func:`chunked`, which is hash
partitioned on ``(key, _chunk)``; the windows and summary joins below reuse
that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
DEFAULT_CHUNK_S = 3600


def chunked(df: DataFrame, key: str = "device_id", ts: str = "ts", chunk_s: int = DEFAULT_CHUNK_S,
            distinct_on: list[str] | None = None, parts: int | None = None) -> DataFrame:
    """Add ``_chunk`` and partition on ``(key, _chunk)``, into ``parts`` if given; optionally drop re-delivered rows.

    Copies of a row share its timestamp and so its chunk, which lets the
    de-duplication run inside the same partitioning.
    """
    out = df.withColumn(CHUNK, chunk_of(F.col(ts), chunk_s))
    out = out.repartition(parts, key, CHUNK) if parts else out.repartition(key, CHUNK)
    if distinct_on:
        out = out.dropDuplicates([key, CHUNK, *distinct_on])
    return out


def chunk_of(ts: Column, chunk_s: int = DEFAULT_CHUNK_S) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(chunk_s * 1_000_000))


def _local(key: str, order: list) -> Window:
    return Window.partitionBy(key, CHUNK).orderBy(*order)


def _chunks(key: str) -> Window:
    return Window.partitionBy(key).orderBy(CHUNK)


def with_previous(df: DataFrame, cols: list[str], key: str = "device_id",
                  order: tuple = ("ts", "seq"), out: str = "_prev") -> DataFrame:
    """Add struct ``out`` holding ``cols`` of the previous row of the key (null on its first row)."""
    order = list(order)
    row = F.struct(*[F.col(c) for c in cols])
    local = df.withColumn(out, F.lag(row).over(_local(key, order)))
    last = (df.groupBy(key, CHUNK)
            .agg(F.max_by(row, F.struct(*order)).alias("_last"))
            .withColumn("_carry", F.lag("_last").over(_chunks(key)))
            .select(key, CHUNK, "_carry"))
    return (local.join(last, [key, CHUNK], "left")
            .withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop("_carry"))


def with_next(df: DataFrame, cols: list[str], key: str = "device_id",
              order: tuple = ("ts", "seq"), out: str = "_next") -> DataFrame:
    """Add struct ``out`` holding ``cols`` of the next row of the key (null on its last row)."""
    order = list(order)
    row = F.struct(*[F.col(c) for c in cols])
    local = df.withColumn(out, F.lead(row).over(_local(key, order)))
    first = (df.groupBy(key, CHUNK)
             .agg(F.min_by(row, F.struct(*order)).alias("_first"))
             .withColumn("_carry", F.lead("_first").over(_chunks(key)))
             .select(key, CHUNK, "_carry"))
    return (local.join(first, [key, CHUNK], "left")
            .withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop("_carry"))


def with_running(df: DataFrame, sums: dict[str, Column], key: str = "device_id",
                 order: tuple = ("ts", "seq"), maxes: dict[str, Column] | None = None,
                 exclusive_maxes: bool = False) -> DataFrame:
    """Add running (inclusive) sums, and running maxima, over the key's row order.

    ``sums`` and ``maxes`` map output names to expressions.  With
    ``exclusive_maxes`` a row's maximum covers only the rows before it.
    """
    order = list(order)
    maxes = maxes or {}
    upto = _local(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = _local(key, order).rowsBetween(Window.unboundedPreceding, -1)
    out = df
    for name, expr in sums.items():
        out = out.withColumn(f"_v_{name}", expr)
    for name, expr in maxes.items():
        out = out.withColumn(f"_m_{name}", expr)
    summary_aggs = [F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums] + \
                   [F.max(f"_m_{n}").alias(f"_x_{n}") for n in maxes]
    summary = out.groupBy(key, CHUNK).agg(*summary_aggs)
    prior = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        key, CHUNK,
        *[F.coalesce(F.sum(f"_t_{n}").over(prior), F.lit(0)).alias(f"_o_{n}") for n in sums],
        *[F.max(f"_x_{n}").over(prior).alias(f"_p_{n}") for n in maxes])
    out = out.join(carried, [key, CHUNK], "left")
    for name in sums:
        out = (out.withColumn(name, F.sum(f"_v_{name}").over(upto) + F.col(f"_o_{name}"))
               .drop(f"_v_{name}", f"_o_{name}"))
    for name in maxes:
        frame = before if exclusive_maxes else upto
        local_max = F.max(f"_m_{name}").over(frame)
        out = (out.withColumn(name, F.greatest(local_max, F.col(f"_p_{name}")))
               .drop(f"_m_{name}", f"_p_{name}"))
    return out


def with_last_value(df: DataFrame, value: Column, out: str, key: str = "device_id",
                    order: tuple = ("ts", "seq"), reverse: bool = False) -> DataFrame:
    """Add ``out``: the latest non-null ``value`` at or before each row in key order.

    With ``reverse`` the order is walked backwards, giving the first non-null
    value at or after each row.
    """
    cols = [F.col(c) for c in order]
    sort = [c.desc() for c in cols] if reverse else cols
    upto = Window.partitionBy(key, CHUNK).orderBy(*sort).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = df.withColumn("_lv", value)
    pick = F.min_by if reverse else F.max_by
    summary = (tagged.groupBy(key, CHUNK)
               .agg(pick("_lv", F.when(F.col("_lv").isNotNull(), F.struct(*cols))).alias("_cl")))
    chunk_order = F.col(CHUNK).desc() if reverse else F.col(CHUNK)
    prior = Window.partitionBy(key).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(key, CHUNK, F.last("_cl", ignorenulls=True).over(prior).alias("_pl"))
    return (tagged.join(carried, [key, CHUNK], "left")
            .withColumn(out, F.coalesce(F.last("_lv", ignorenulls=True).over(upto), F.col("_pl")))
            .drop("_lv", "_pl"))


def as_of(rows: DataFrame, at: str, history: DataFrame, out: str, key: str = "device_id",
          reverse: bool = False) -> DataFrame:
    """``rows`` with ``out``: the ``value`` of ``history (key, ts, value)`` that is the latest at or before ``at``.

    With ``reverse`` it is the first one at or after ``at``. Rows without any get
    null. ``history`` has one row per key and instant. Both are merged in time
    order, so no row meets more than one candidate.
    """
    asked = rows.select(key, F.col(at).alias("ts"), F.lit(0 if reverse else 1).alias("_kind"),
                        F.struct(*rows.columns).alias("_row"))
    known = history.select(key, "ts", F.lit(1 if reverse else 0).alias("_kind"), "value")
    merged = chunked(asked.unionByName(known, allowMissingColumns=True), key)
    found = with_last_value(merged, F.col("value"), "_found", key, ("ts", "_kind"), reverse)
    return found.filter(F.col("_row").isNotNull()).select("_row.*", F.col("_found").alias(out))


def with_index(df: DataFrame, key: str = "device_id", order: tuple = ("ts", "seq"),
               out: str = "_idx") -> DataFrame:
    """Add ``out``: the 0-based position of each row in its key's order."""
    return with_running(df, {out: F.lit(1)}, key, order).withColumn(out, F.col(out) - 1)


def rolling_rows(df: DataFrame, n: int, aggs: dict[str, Column], key: str = "device_id",
                 idx: str = "_idx", block_rows: int = 200_000) -> DataFrame:
    """Aggregates over each row and up to ``n - 1`` rows before it in key order.

    Rows are re-cut into blocks of ``block_rows`` consecutive positions; the
    last ``n - 1`` rows of a block are copied into the next block as context,
    so every frame lies inside one block and blocks run in parallel.
    """
    block = F.floor(F.col(idx) / block_rows)
    base = df.withColumn("_block", block).withColumn("_halo", F.lit(False))
    halo = (df.filter(F.pmod(F.col(idx), F.lit(block_rows)) >= block_rows - (n - 1))
            .withColumn("_block", block + 1).withColumn("_halo", F.lit(True)))
    frame = (Window.partitionBy(key, "_block").orderBy(idx)
             .rowsBetween(-(n - 1), Window.currentRow))
    both = base.unionByName(halo) if n > 1 else base
    out = both
    for name, expr in aggs.items():
        out = out.withColumn(name, expr.over(frame))
    return out.filter(~F.col("_halo")).drop("_block", "_halo")
