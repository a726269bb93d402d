"""Daily per-entity features maintained from the visit stream, with alerts refreshed as days close."""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwatch.operators import alerts
from boxwatch.operators import visits as vis
from boxwatch.session import run_folder
from boxwatch.sources.sinks import replace_partitions
from boxwatch.sources.tables import read_table
from boxwatch.streaming.common import checkpoint, run_until_done, table_glob, table_stream

DAILY_COLUMNS = ["site_id", "date", "cat_id", "cat_name", "mean_weight_g", "mean_deposit_g", "visit_count",
                 "mean_duration_s"]
ALERT_COLUMNS = ["report_date", "site_id", "entity_id", "rule", "level", "value", "threshold", "msg"]


def daily_from(rows: DataFrame) -> DataFrame:
    """Daily features of distinct rows, grouped by one-day event-time windows."""
    return (rows.distinct().filter(F.col("cat_id").isNotNull() & F.col("cat_name").isNotNull())
            .groupBy("site_id", F.window("timestamp", "1 day").alias("w"), "cat_id", "cat_name")
            .agg(F.avg("cat_weight_g").alias("mean_weight_g"), F.avg("excrement_g").alias("mean_deposit_g"),
                 F.count(F.lit(1)).alias("visit_count"), F.avg("duration_s").alias("mean_duration_s"))
            .withColumn("date", F.to_date(F.col("w.start")))
            .select(*DAILY_COLUMNS))


def daily_alerts(visits: DataFrame, roster: DataFrame, days: list[date], report_days: int = 14) -> DataFrame:
    """The health alerts of a report at the end of each of ``days``, in one job.

    A visit feeds every report whose window holds it.  Sites are keyed by report
    and site, so the rules see each report as sites of their own.
    """
    site = F.struct("report_date", "site_id")
    reports = F.explode(F.sequence(F.to_date("timestamp"), F.date_add(F.to_date("timestamp"), report_days - 1)))
    v = (visits.select(*vis.VISIT_COLUMNS).where("cat_id IS NOT NULL").distinct()
         .withColumn("report_date", reports).where(F.col("report_date").isin(days))
         .withColumn("site_id", site).drop("report_date"))
    homes = (roster.withColumn("report_date", F.explode(F.array(*map(F.lit, days))))
             .withColumn("site_id", site).drop("report_date"))
    found = alerts.health_alerts(v, homes, alerts.rule_alerts(v, homes, F.col("site_id.report_date")))
    return (found.withColumn("report_date", F.col("site_id.report_date"))
            .withColumn("site_id", F.col("site_id.site_id")).select(*ALERT_COLUMNS))


def due_reports(seen: tuple, span: tuple, changed: list[date], report_days: int = 14) -> list[date]:
    """Closed days of ``span`` without a report yet, or with a changed day in their window.

    ``seen`` and ``span`` are the first and last visit dates before and after a
    batch.  The last day is still open.
    """
    closed = [span[0] + timedelta(days=i) for i in range((span[1] - span[0]).days)]
    window = timedelta(days=report_days)
    stale = {day + timedelta(days=i) for day in changed for i in range(window.days)}
    return [day for day in closed if day in stale or seen[0] is None or not seen[0] <= day < seen[1]]


def start_daily_features(visit_stream: DataFrame, roster: DataFrame, out: str, run=run_until_done,
                         report_days: int = 14):
    """Maintain ``out/daily`` (by date) and ``out/alerts`` (by report date) from a visit stream.

    Every micro-batch lands in ``out/visits``; then each date it touched is
    recomputed from all stored rows of that date and its partition replaced, so
    late rows of any age count, repeats count once, and a replayed batch changes
    nothing.  A day is closed once rows of a later day have arrived.  Every day
    that closes gets a report, and a late visit renews all reports that cover it.
    """
    raw, daily_path, alerts_path = (os.path.join(out, n) for n in ("visits", "daily", "alerts"))
    spark = visit_stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*vis.VISIT_COLUMNS).where("timestamp IS NOT NULL").withColumn("date", F.to_date("timestamp"))
        rows.write.mode("overwrite").partitionBy("date").parquet(f"{raw}/batch={batch_id}")
        stored = spark.read.schema(rows.schema.add("batch", "long")).parquet(raw).where(F.col("batch") <= batch_id)
        changed = sorted(r.date for r in stored.where(F.col("batch") == batch_id).select("date").distinct().collect())
        if not changed:
            return
        touched = stored.filter(F.col("date").isin(changed)).drop("date", "batch")
        replace_partitions(daily_from(touched).repartition("date"), daily_path, ["date"])
        span = stored.agg(F.min("date"), F.max("date")).first()
        seen = stored.where(F.col("batch") < batch_id).agg(F.min("date"), F.max("date")).first()
        due = due_reports(seen, span, changed, report_days)
        if due:
            covered = stored.where(F.col("date").between(due[0] - timedelta(days=report_days - 1), due[-1]))
            replace_partitions(daily_alerts(covered, roster, due, report_days).repartition("report_date"),
                               alerts_path, ["report_date"])

    writer = visit_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint(out, "daily"))
    return run(writer)


def _run(spark: SparkSession, folder: str, job: str) -> str:
    out = run_folder(spark, job)
    start_daily_features(table_stream(spark, table_glob(folder, "visit_records")),
                         read_table(spark, folder, "household_roster"), out)
    return out


def stream_daily_features(spark: SparkSession, folder: str) -> DataFrame:
    """Daily features maintained from the visit stream (run here until the input is used up)."""
    out = _run(spark, folder, "stream_daily_features")
    return spark.read.parquet(os.path.join(out, "daily")).select(*DAILY_COLUMNS)


def stream_alert_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Health alerts of every closed day, kept up to date from the visit stream."""
    out = _run(spark, folder, "stream_alert_refresh")
    return spark.read.parquet(os.path.join(out, "alerts")).select(*ALERT_COLUMNS)


STREAM_DAILY_FEATURES_SQL = """
WITH a AS (SELECT DISTINCT * FROM visit_records WHERE cat_id IS NOT NULL AND cat_name IS NOT NULL)
SELECT site_id, CAST(timestamp AS DATE) AS date, cat_id, cat_name, avg(cat_weight_g) AS mean_weight_g,
       avg(excrement_g) AS mean_deposit_g, count(*) AS visit_count, avg(duration_s) AS mean_duration_s
FROM a GROUP BY site_id, CAST(timestamp AS DATE), cat_id, cat_name"""
