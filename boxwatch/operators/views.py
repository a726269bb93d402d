"""Dashboard views built on real visits: daily matrix, visit history, rolling health, baseline shifts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxwatch.config import ReportWindow
from boxwatch.operators.visits import ENTITY, not_of_roster, of_roster, roster_keys


def matrix_cells(roster: DataFrame, window: ReportWindow) -> DataFrame:
    """``site_id, cat_id, date``: every roster entity on every date of the window."""
    first = window.start.date()
    last = (window.as_of - timedelta(days=1)).date()
    dates = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))
    return roster_keys(roster).select(*ENTITY, F.explode(dates).alias("date"))


def daily_weight_matrix(v: DataFrame, roster: DataFrame, window: ReportWindow = ReportWindow()) -> DataFrame:
    """Per roster site and window date: a map of every roster entity to its mean body weight, null without one."""
    weight = F.when(~F.isnan("cat_weight_g"), F.col("cat_weight_g"))
    means = of_roster(v, roster).groupBy(*ENTITY, F.to_date("timestamp").alias("date")).agg(F.avg(weight).alias("mean_g"))
    return (matrix_cells(roster, window).join(means, [*ENTITY, "date"], "left").groupBy("site_id", "date")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("cat_id", "mean_g")))).alias("weights")))


def daily_pivot(v: DataFrame, roster: DataFrame, window: ReportWindow = ReportWindow()) -> DataFrame:
    """Per roster site and window date: a map of every roster entity to its visit count."""
    cells = matrix_cells(roster, window)
    counts = (of_roster(v, roster).groupBy(*ENTITY, F.to_date("timestamp").alias("date"))
              .agg(F.count(F.lit(1)).alias("n")))
    filled = (cells.join(counts, [*ENTITY, "date"], "left")
              .withColumn("n", F.coalesce(F.col("n"), F.lit(0))))
    return (filled.groupBy("site_id", "date")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("cat_id", "n")))).alias("counts"),
                 F.sum("n").alias("total")))


def visit_history_view(v: DataFrame, flagged: DataFrame, n: int = 10) -> DataFrame:
    """Each site's ``n`` newest visits with minutes and a Normal/Anomaly status.

    ``flagged`` holds the anomaly rows (same columns as the window rows plus
    ``max_z``); a visit is an anomaly when it is one of them.
    """
    newest = Window.partitionBy("site_id").orderBy(F.desc("timestamp"), F.desc_nulls_last("exit_ms"))
    top = v.withColumn("rank", F.row_number().over(newest)).filter(F.col("rank") <= n)
    marks = flagged.select(*v.columns).distinct().withColumn("_anomaly", F.lit(True))
    return (top.join(marks, [top[c].eqNullSafe(marks[c]) for c in v.columns], "left")
            .select(top["site_id"], "rank", top["timestamp"], top["cat_id"], top["cat_name"],
                    (top["duration_s"] / 60.0).alias("minutes"),
                    F.when(F.col("_anomaly"), "Anomaly").otherwise("Normal").alias("status")))


def rolling_health(v: DataFrame, roster: DataFrame, days: int = 7) -> DataFrame:
    """Per roster entity and visit date: trailing ``days``-calendar-day weight, slope, deposit, frequency.

    Daily partial sums are computed first (one row per entity-day), so the
    range frame runs over days, not visits.
    """
    day = F.datediff(F.col("date"), F.lit("1970-01-01"))
    per_day = (of_roster(v, roster)
               .groupBy(*ENTITY, F.to_date("timestamp").alias("date"))
               .agg(F.sum("cat_weight_g").alias("_sw"), F.count("cat_weight_g").alias("_nw"),
                    F.sum("excrement_g").alias("_sd"), F.count("excrement_g").alias("_nd"),
                    F.count(F.lit(1)).alias("_rows"), F.avg("cat_weight_g").alias("_daily_w"))
               .withColumn("_day", day.cast("double")))
    frame = Window.partitionBy(*ENTITY).orderBy("_day").rangeBetween(-(days - 1), 0)
    slope = F.regr_slope("_daily_w", "_day").over(frame)
    dated = F.count("_daily_w").over(frame)
    return per_day.select(
        "site_id", F.col("cat_id").alias("entity_id"), "date",
        F.try_divide(F.sum("_sw").over(frame), F.sum("_nw").over(frame)).alias("mean_weight_g"),
        F.when(dated >= 2, slope).alias("slope_g_day"),
        F.try_divide(F.sum("_sd").over(frame), F.sum("_nd").over(frame)).alias("deposit_per_visit_g"),
        (F.sum("_rows").over(frame) / float(days)).alias("visits_per_day"))


def alert_baseline_shift(v: DataFrame, roster: DataFrame, window: ReportWindow = ReportWindow(),
                         recent_days: int = 3, duration_ratio: float = 1.5,
                         frequency_ratio: float = 1.5, weight_change_g: float = 150.0,
                         min_baseline_days: int = 3) -> DataFrame:
    """Recent behaviour against the entity's own baseline in the report window.

    The last ``recent_days`` days are compared with the days before them:
    mean visit duration and visits per day alert when they change by more
    than the given ratio either way; mean weight alerts when it moved by more
    than ``weight_change_g``.  An entity needs ``min_baseline_days`` baseline
    days with visits.  One row per alerting entity and metric.
    """
    split = window.as_of - timedelta(days=recent_days)
    recent = F.col("timestamp") >= F.lit(split).cast("timestamp")
    base_days = window.days - recent_days
    rows = of_roster(v, roster)
    stats = rows.groupBy(*ENTITY).agg(
        F.avg(F.when(recent, F.col("duration_s"))).alias("r_dur"),
        F.avg(F.when(~recent, F.col("duration_s"))).alias("b_dur"),
        (F.count_if(recent) / float(recent_days)).alias("r_freq"),
        (F.count_if(~recent) / float(base_days)).alias("b_freq"),
        F.avg(F.when(recent, F.col("cat_weight_g"))).alias("r_w"),
        F.avg(F.when(~recent, F.col("cat_weight_g"))).alias("b_w"),
        F.countDistinct(F.when(~recent, F.to_date("timestamp"))).alias("b_days"))
    stats = stats.filter(F.col("b_days") >= min_baseline_days)
    metrics = F.array(
        F.struct(F.lit("duration").alias("metric"), F.col("r_dur").alias("recent"),
                 F.col("b_dur").alias("baseline"), F.lit(duration_ratio).alias("threshold"),
                 F.try_divide(F.col("r_dur"), F.col("b_dur")).alias("shift")),
        F.struct(F.lit("frequency").alias("metric"), F.col("r_freq").alias("recent"),
                 F.col("b_freq").alias("baseline"), F.lit(frequency_ratio).alias("threshold"),
                 F.try_divide(F.col("r_freq"), F.col("b_freq")).alias("shift")),
        F.struct(F.lit("weight_change").alias("metric"), F.col("r_w").alias("recent"),
                 F.col("b_w").alias("baseline"), F.lit(weight_change_g).alias("threshold"),
                 (F.col("r_w") - F.col("b_w")).alias("shift")))
    m = stats.select(*ENTITY, F.explode(metrics).alias("m")).select(*ENTITY, "m.*")
    ratio_hit = (F.col("shift") > F.col("threshold")) | (F.col("shift") < 1.0 / F.col("threshold"))
    fired = F.when(F.col("metric") == "weight_change", F.abs(F.col("shift")) > F.col("threshold")) \
        .otherwise(ratio_hit)
    return (m.filter(F.col("shift").isNotNull() & fired)
            .select("site_id", F.col("cat_id").alias("entity_id"), "metric", "recent", "baseline",
                    "shift", "threshold", F.lit("warning").alias("level")))


def missed_visits(v: DataFrame, roster: DataFrame, registry: DataFrame, heard: DataFrame,
                  window: ReportWindow = ReportWindow()) -> DataFrame:
    """Roster entities without a visit on the window's last day, with what may explain it.

    ``v`` holds the window's stored rows, unknown animals included, and
    ``heard`` the ``device_id`` of devices that sent anything that day. A site
    with unidentified visits may have taken the animal for another, and one
    with silent devices may have missed it.
    """
    last = v.groupBy(*ENTITY).agg(F.max("timestamp").alias("last_visit"))
    absent = (roster_keys(roster).join(last, ENTITY, "left")
              .filter(F.col("last_visit").isNull() | (F.to_date("last_visit") < F.lit(window.yesterday))))
    strangers = (not_of_roster(v.filter(F.to_date("timestamp") == F.lit(window.yesterday)), roster)
                 .groupBy("site_id").agg(F.count(F.lit(1)).alias("unattributed")))
    devices = (registry.select("site_id", "device_id")
               .join(heard.select("device_id").distinct().withColumn("_heard", F.lit(1)), "device_id", "left")
               .groupBy("site_id").agg(F.count(F.lit(1)).alias("devices"), F.count("_heard").alias("devices_heard")))
    return (absent.join(strangers, "site_id", "left").join(devices, "site_id", "left")
            .select("site_id", F.col("cat_id").alias("entity_id"), F.lit("info").alias("level"), "last_visit",
                    F.coalesce(F.date_diff(F.lit(window.yesterday), "last_visit"), F.lit(window.days))
                    .cast("long").alias("days_missed"),
                    *[F.coalesce(name, F.lit(0)).cast("long").alias(name)
                      for name in ("unattributed", "devices", "devices_heard")]))
