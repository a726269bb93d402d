"""Stored visits: the report window, daily features, trends and fleet summaries.

A visit row is keyed by ``(site_id, cat_id)`` for its entity.  Roster
entities are the ``household_roster`` rows ``(site_id, entity_id)``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxwatch.config import AlertRules, ReportWindow

ENTITY = ["site_id", "cat_id"]
VISIT_COLUMNS = [
    "timestamp", "site_id", "device_id", "cat_id", "cat_name", "method", "confidence",
    "duration_s", "cat_weight_g", "excrement_g", "entry_ms", "exit_ms",
]


def in_window(visits: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Rows with ``as_of - days <= timestamp < as_of``; the bound reaches the scan."""
    start = as_of - timedelta(days=days)
    return visits.filter(
        (F.col("timestamp") >= F.lit(start).cast(T.TimestampType()))
        & (F.col("timestamp") < F.lit(as_of).cast(T.TimestampType()))
    )


def window_rows(visits: DataFrame, window: ReportWindow = ReportWindow()) -> DataFrame:
    """Distinct stored rows of the report window (a row stored twice counts once)."""
    return in_window(visits.select(*VISIT_COLUMNS), window.as_of, window.days).distinct()


def report_visits(visits: DataFrame, window: ReportWindow = ReportWindow()) -> DataFrame:
    """The report input: distinct window rows with a known ``cat_id``."""
    return window_rows(visits, window).filter(F.col("cat_id").isNotNull())


def roster_keys(roster: DataFrame) -> DataFrame:
    """One row per roster entity, as ``(site_id, cat_id)``."""
    return (roster.select("site_id", F.col("entity_id").alias("cat_id"))
            .dropDuplicates(["site_id", "cat_id"]))


def roster_entities(roster: DataFrame) -> DataFrame:
    """One roster row per ``(site_id, entity_id)``."""
    return roster.dropDuplicates(["site_id", "entity_id"])


def of_roster(rows: DataFrame, roster: DataFrame) -> DataFrame:
    """Rows whose entity is on the roster (semi-join; unknown ids stay out)."""
    return rows.join(roster_keys(roster), ENTITY, "left_semi")


def not_of_roster(rows: DataFrame, roster: DataFrame) -> DataFrame:
    """Rows whose ``(site_id, cat_id)`` has no roster row, null ids included."""
    return rows.join(roster_keys(roster), ENTITY, "left_anti")


def load_recent_visits(visits: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Stored rows of a trailing window, as stored, with ``date`` and ``hour_of_day``."""
    return (in_window(visits.select(*VISIT_COLUMNS), as_of, days)
            .withColumn("date", F.to_date("timestamp"))
            .withColumn("hour_of_day", F.hour("timestamp")))


def daily_features(v: DataFrame) -> DataFrame:
    """Per ``(site_id, date, cat_id, cat_name)``: mean weight, deposit, duration; visit count."""
    return (v.filter(F.col("cat_name").isNotNull())
            .groupBy("site_id", F.to_date("timestamp").alias("date"), "cat_id", "cat_name")
            .agg(F.avg("cat_weight_g").alias("mean_weight_g"),
                 F.avg("excrement_g").alias("mean_deposit_g"),
                 F.count(F.lit(1)).alias("visit_count"),
                 F.avg("duration_s").alias("mean_duration_s")))


def weight_trend(daily: DataFrame, roster: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """Mean, per-row slope and change of the last ``trend_rows`` daily weights per roster entity.

    Positions run 0..n-1 oldest first; gaps between dates are ignored.  With
    rank ``rn`` counted newest first, ``position = n - rn``, so the slope on
    position is minus the slope on ``rn`` and no second pass is needed.
    """
    newest = Window.partitionBy(*ENTITY).orderBy(F.desc("date"), F.desc("cat_name"))
    last = (daily.filter(F.col("mean_weight_g").isNotNull())
            .withColumn("rn", F.row_number().over(newest))
            .filter(F.col("rn") <= rules.trend_rows))
    stats = last.groupBy(*ENTITY).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("mean_weight_g").alias("mean"),
        F.regr_slope("mean_weight_g", F.col("rn").cast("double")).alias("neg_slope"),
        (F.min_by("mean_weight_g", "rn") - F.max_by("mean_weight_g", "rn")).alias("change"),
    )
    enough = F.col("n") >= rules.trend_min_rows
    return (roster_keys(roster).join(stats, ENTITY, "left")
            .select("site_id", F.col("cat_id").alias("entity_id"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("rows_used"),
                    F.when(enough, F.col("mean")).alias("recent_avg_g"),
                    F.when(enough, -F.col("neg_slope")).alias("slope_g_day"),
                    F.when(enough, F.col("change")).alias("total_change_g")))


def latest_visits(v: DataFrame, n: int = 3) -> DataFrame:
    """Each entity's ``n`` newest rows (ties: larger exit_ms, then larger entry_ms)."""
    newest = Window.partitionBy(*ENTITY).orderBy(
        F.desc("timestamp"), F.desc_nulls_last("exit_ms"), F.desc_nulls_last("entry_ms"))
    return (v.withColumn("rank", F.row_number().over(newest))
            .filter(F.col("rank") <= n)
            .select("site_id", "cat_id", "rank", "timestamp", "device_id",
                    "cat_weight_g", "excrement_g", "duration_s"))


def fleet_daily_activity(visits: DataFrame) -> DataFrame:
    """Per site and UTC date: visits, distinct entities and devices, unknown visits."""
    return (visits.select(*VISIT_COLUMNS).distinct()
            .groupBy("site_id", F.to_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.countDistinct("cat_id").alias("entities"),
                 F.countDistinct("device_id").alias("devices"),
                 F.count_if(F.col("cat_id") == 0).alias("unknown_visits")))


def approx_weight_quantiles(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile body weight per entity from a mergeable sketch.

    ``percentile_approx`` keeps rank error under ``n / accuracy`` and combines
    partial sketches map-side, so a very large entity never sits in one buffer.
    """
    rows = (visits.select(*VISIT_COLUMNS).distinct()
            .filter(F.col("cat_id").isNotNull() & F.col("cat_weight_g").isNotNull()))
    q = F.percentile_approx("cat_weight_g", [0.1, 0.5, 0.9], accuracy)
    return (rows.groupBy(*ENTITY)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(*ENTITY, "n", F.col("q")[0].alias("q10"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q90")))


def visit_duration_check(visits: DataFrame, tolerance_s: float = 0.05) -> DataFrame:
    """Stored rows whose duration disagrees with the unsigned span of their uptime clock."""
    span = (F.pmod(F.col("exit_ms") - F.col("entry_ms"), F.lit(1 << 32)) / F.lit(1000.0))
    return (visits.select(*VISIT_COLUMNS).distinct()
            .filter(F.col("entry_ms").isNotNull() & F.col("exit_ms").isNotNull())
            .withColumn("span_s", span)
            .filter(F.col("duration_s").isNull()
                    | (F.abs(F.col("duration_s") - F.col("span_s")) > tolerance_s))
            .select("timestamp", "site_id", "device_id", "entry_ms", "exit_ms",
                    "duration_s", "span_s"))


def refine_roster(v: DataFrame, roster: DataFrame, min_visits: int = 3) -> DataFrame:
    """New reference weight per roster row: the median attributed weight of its window visits."""
    attributed = v.filter(F.col("cat_weight_g").isNotNull() & F.col("method").isin("CAM", "WEIGHT"))
    stats = attributed.groupBy(*ENTITY).agg(
        F.median("cat_weight_g").alias("median_g"), F.count(F.lit(1)).alias("visits_used"))
    return (roster_entities(roster).select("site_id", F.col("entity_id").alias("cat_id"), "reference_g")
            .join(stats, ENTITY, "left")
            .select("site_id", F.col("cat_id").alias("entity_id"), "reference_g",
                    F.when(F.col("visits_used") >= min_visits, F.col("median_g"))
                    .otherwise(F.col("reference_g")).alias("new_reference_g"),
                    F.coalesce(F.col("visits_used"), F.lit(0)).alias("visits_used")))


def unattributed_visits(window_visits: DataFrame, roster: DataFrame) -> DataFrame:
    """Window rows whose entity is not on the roster: trends and alerts leave them out."""
    return (not_of_roster(window_visits, roster)
            .select("timestamp", "site_id", "device_id", "cat_id", "cat_name", "method",
                    "cat_weight_g"))
