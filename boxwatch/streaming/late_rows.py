"""A record of the sensor rows that arrived late, behind newer rows of their device.

Devices number their rows in the order of arrival (``seq``).  The live detector
puts late rows in their place; this record shows how often it has to, and by how
much time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwatch.operators import sequence as S
from boxwatch.session import partitions_for, run_folder
from boxwatch.streaming.common import checkpoint, run_until_done, table_glob, table_stream

FEEDS = ("weight_samples", "tare_events", "cam_packets")
ROW_COLUMNS = "source string, device_id long, seq long, ts timestamp"
SEQ_CHUNK = 100_000

DETECT_VISITS_LATE_ROWS_SQL = """
WITH a AS (SELECT DISTINCT 'weight_samples' AS source, device_id, seq, ts FROM weight_samples
           UNION ALL SELECT DISTINCT 'tare_events', device_id, seq, ts FROM tare_events
           UNION ALL SELECT DISTINCT 'cam_packets', device_id, seq, ts FROM cam_packets),
  f AS (SELECT *, max(ts) OVER (PARTITION BY source, device_id ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier_ts FROM a)
SELECT source, device_id, seq, ts, frontier_ts, (epoch_us(frontier_ts) - epoch_us(ts)) / 1e6 AS late_s
FROM f WHERE ts < frontier_ts"""


def start_arrival_log(feeds: dict[str, DataFrame], out: str, run=run_until_done):
    """Append the arrival order and time of every row of ``feeds`` to a log under ``out``, each row once."""
    rows = None
    for source, feed in feeds.items():
        part = feed.select(F.lit(source).alias("source"), "device_id", "seq", "ts")
        rows = part if rows is None else rows.unionByName(part)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint(out, "arrivals"))
    return run(writer, os.path.join(out, "arrivals"))


def late_rows(spark: SparkSession, out: str, seq_chunk: int = SEQ_CHUNK) -> DataFrame:
    """Rows logged so far whose ``ts`` lies before that of a row with smaller ``seq`` of their feed and device.

    ``frontier_ts`` is the greatest time among those rows.  It follows from ``seq``
    alone, so it does not matter in which order or in which batches the stream
    delivered the rows.  Copies of a row count once.
    """
    log = spark.read.schema(ROW_COLUMNS).parquet(os.path.join(out, "arrivals"))
    rows = (log.select(F.struct("source", "device_id").alias("feed"), "seq", "ts",
                       F.floor(F.col("seq") / seq_chunk).alias(S.CHUNK))
            .repartition(partitions_for(log), "feed", S.CHUNK).dropDuplicates(["feed", S.CHUNK, "seq"]))
    marked = S.with_running(rows, {}, "feed", ("seq",), {"frontier_ts": F.col("ts")}, exclusive_maxes=True)
    late_us = F.unix_micros("frontier_ts") - F.unix_micros("ts")
    return marked.where("ts < frontier_ts").select("feed.*", "seq", "ts", "frontier_ts", (late_us / 1e6).alias("late_s"))


def detect_visits_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the visit detector's feeds that arrived late (run here until the input is used up)."""
    out = run_folder(spark, "detect_visits_late_rows")
    start_arrival_log({name: table_stream(spark, table_glob(folder, name)) for name in FEEDS}, out)
    return late_rows(spark, out)
