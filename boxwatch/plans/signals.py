"""Jobs over the load-cell sample feed and the device registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxwatch.operators import signal
from boxwatch.sources.tables import read_table

_KEPT = """k AS (SELECT DISTINCT ON (device_id, seq) device_id, ts, seq, uptime_ms, grams FROM weight_samples
  WHERE grams IS NOT NULL AND NOT isnan(grams))"""
_DISTINCT = """a AS (SELECT DISTINCT ON (device_id, seq) device_id, ts, seq, uptime_ms, grams FROM weight_samples)"""

ROLLING_BASELINE_SQL = f"""WITH {_KEPT}
SELECT device_id, seq, ts,
  avg(grams) OVER w AS baseline_g, CAST(count(grams) OVER w AS INTEGER) AS n
FROM k WINDOW w AS (PARTITION BY device_id ORDER BY ts, seq ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

STABILITY_FLAGS_SQL = f"""WITH {_KEPT},
  s AS (SELECT device_id, seq, ts, CAST(count(grams) OVER w AS INTEGER) AS n, avg(grams) OVER w AS mean_g,
               stddev_pop(grams) OVER w AS std_g
        FROM k WINDOW w AS (PARTITION BY device_id ORDER BY ts, seq ROWS BETWEEN 5 PRECEDING AND CURRENT ROW))
SELECT *, n = 6 AND std_g < 12 AS stable FROM s"""

UNWRAP_UPTIME_SQL = f"""WITH {_DISTINCT},
  d AS (SELECT *, coalesce(((uptime_ms - lag(uptime_ms) OVER w) % 4294967296 + 4294967296) % 4294967296, 0) AS step
        FROM a WINDOW w AS (PARTITION BY device_id ORDER BY ts, seq))
SELECT device_id, seq, ts, CAST(sum(step) OVER (PARTITION BY device_id ORDER BY ts, seq
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS elapsed_ms FROM d"""

CAPTURE_SESSIONS_SQL = f"""WITH {_DISTINCT},
  g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 60 SECOND THEN 1 ELSE 0 END
                  AS st FROM a WINDOW w AS (PARTITION BY device_id ORDER BY ts, seq)),
  n AS (SELECT *, sum(st) OVER (PARTITION BY device_id ORDER BY ts, seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT device_id, CAST(session_no AS BIGINT) AS session_no, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS rows, max(CASE WHEN NOT isnan(grams) THEN grams END) AS max_grams
FROM n GROUP BY device_id, session_no"""

SAMPLE_QUALITY_REPORT_SQL = """
WITH t AS (SELECT device_id, count(*) AS rows FROM weight_samples GROUP BY device_id),
  a AS (SELECT DISTINCT ON (device_id, seq) device_id, ts, seq, grams FROM weight_samples),
  l AS (SELECT *, ts < max(ts) OVER (PARTITION BY device_id ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late FROM a)
SELECT l.device_id, t.rows, count(*) AS distinct_rows, t.rows - count(*) AS repeated,
       count(*) FILTER (WHERE late) AS late, count(*) FILTER (WHERE grams IS NULL) AS null_grams,
       count(*) FILTER (WHERE isnan(grams)) AS nan_grams, min(ts) AS first_ts, max(ts) AS last_ts
FROM l JOIN t USING (device_id) GROUP BY l.device_id, t.rows"""

DEVICE_LAST_SEEN_SQL = """
WITH s AS (SELECT device_id, max(ts) AS m FROM weight_samples GROUP BY device_id),
  l AS (SELECT device_id, max(ts) AS m FROM device_logs GROUP BY device_id),
  mo AS (SELECT device_id, max(ts) AS m FROM motion_polls GROUP BY device_id),
  p AS (SELECT device_id, max(ts) AS m FROM cam_packets GROUP BY device_id)
SELECT r.device_id, r.site_id, s.m AS last_sample, l.m AS last_log, mo.m AS last_motion, p.m AS last_packet,
       greatest(s.m, l.m, mo.m, p.m) AS last_seen
FROM device_registry r LEFT JOIN s USING (device_id) LEFT JOIN l USING (device_id)
LEFT JOIN mo USING (device_id) LEFT JOIN p USING (device_id)"""

TARE_ZERO_SQL = f"""WITH {_KEPT},
  e AS (SELECT DISTINCT ON (device_id, seq) device_id, ts FROM tare_events),
  anchor AS (SELECT e.device_id, (SELECT k2.seq FROM k k2 WHERE k2.device_id = e.device_id AND k2.ts >= e.ts
                                  ORDER BY k2.ts, k2.seq LIMIT 1) AS seq FROM e),
  c AS (SELECT device_id, seq, count(*) AS ev FROM anchor WHERE seq IS NOT NULL GROUP BY device_id, seq),
  j AS (SELECT k.*, coalesce(c.ev, 0) AS ev FROM k LEFT JOIN c USING (device_id, seq)),
  r AS (SELECT *, sum(ev) OVER w AS epoch, last(CASE WHEN ev > 0 THEN grams END IGNORE NULLS) OVER w AS off
        FROM j WINDOW w AS (PARTITION BY device_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT device_id, seq, ts, grams - coalesce(off, 0) AS zeroed_g, CAST(epoch AS BIGINT) AS epoch FROM r"""


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weight_samples")


def rolling_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Each sample's mean over the device's latest 20 readings."""
    return signal.rolling_baseline(_samples(spark, folder))


def stability_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each sample marked stable when the device's last six readings vary little."""
    return signal.stability_flags(_samples(spark, folder))


def unwrap_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Elapsed time from each device's wrapping 32-bit millisecond clock."""
    return signal.unwrap_uptime(_samples(spark, folder))


def capture_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Capture sessions of each device's sample feed, split at gaps."""
    return signal.capture_sessions(_samples(spark, folder))


def sample_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """How dirty each device's sample feed is."""
    return signal.sample_quality_report(_samples(spark, folder))


def approx_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of devices sending samples each day."""
    return signal.approx_active_devices(_samples(spark, folder))


def device_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """When each registered device last sent samples, log lines, motion polls and packets."""
    feeds = {"last_sample": "weight_samples", "last_log": "device_logs", "last_motion": "motion_polls",
             "last_packet": "cam_packets"}
    return signal.device_last_seen(read_table(spark, folder, "device_registry"),
                                   {k: read_table(spark, folder, t).select("device_id", "ts")
                                    for k, t in feeds.items()})


def tare_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Samples re-zeroed at each tare or manual snapshot."""
    return signal.tare_zero(_samples(spark, folder), read_table(spark, folder, "tare_events"))
