"""Health-report jobs over the stored visit table.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
over the tables, for checking the jobs.
"""

from __future__ import annotations

import functools
import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwatch.config import AlertRules, AnomalyRules, ReportWindow
from boxwatch.operators import alerts, anomalies, identity, views
from boxwatch.operators import visits as vis
from boxwatch.session import run_folder
from boxwatch.sources.tables import read_table

WINDOW = ReportWindow()
RULES = AlertRules()

# The report window of the SQL statements below: 14 days before 2025-10-01 UTC.
_WINDOW_ROWS = """
  SELECT DISTINCT timestamp, site_id, device_id, cat_id, cat_name, method, confidence,
         duration_s, cat_weight_g, excrement_g, entry_ms, exit_ms
  FROM visit_records
  WHERE timestamp >= TIMESTAMP '2025-09-17 00:00:00' AND timestamp < TIMESTAMP '2025-10-01 00:00:00'"""
_V = f"w AS ({_WINDOW_ROWS}), v AS (SELECT * FROM w WHERE cat_id IS NOT NULL)"
_ROSTER = "r AS (SELECT DISTINCT site_id, entity_id AS cat_id FROM household_roster)"
_DAILY = """d AS (
  SELECT site_id, CAST(timestamp AS DATE) AS date, cat_id, cat_name,
         avg(cat_weight_g) AS mean_weight_g, avg(excrement_g) AS mean_deposit_g,
         count(*) AS visit_count, avg(duration_s) AS mean_duration_s
  FROM v WHERE cat_name IS NOT NULL GROUP BY site_id, CAST(timestamp AS DATE), cat_id, cat_name)"""
_TREND = """
  l AS (SELECT *, row_number() OVER (PARTITION BY site_id, cat_id ORDER BY date DESC, cat_name DESC) AS rn
        FROM d WHERE mean_weight_g IS NOT NULL),
  l7 AS (SELECT *, count(*) OVER (PARTITION BY site_id, cat_id) - rn AS pos FROM l WHERE rn <= 7),
  s AS (SELECT site_id, cat_id, count(*) AS n, avg(mean_weight_g) AS m,
               regr_slope(mean_weight_g, pos) AS slope,
               arg_max(mean_weight_g, pos) - arg_min(mean_weight_g, pos) AS change
        FROM l7 GROUP BY site_id, cat_id),
  t AS (SELECT r.site_id, r.cat_id AS entity_id, CAST(coalesce(n, 0) AS INTEGER) AS rows_used,
               CASE WHEN n >= 3 THEN m END AS recent_avg_g,
               CASE WHEN n >= 3 THEN slope END AS slope_g_day,
               CASE WHEN n >= 3 THEN change END AS total_change_g
        FROM r LEFT JOIN s USING (site_id, cat_id))"""
_ZSCORE = """
  e AS (SELECT v.* FROM v JOIN r USING (site_id, cat_id)),
  en AS (SELECT site_id, cat_id FROM e GROUP BY site_id, cat_id HAVING count(*) >= 5),
  c AS (SELECT e.* FROM e JOIN en USING (site_id, cat_id)
        WHERE cat_weight_g IS NOT NULL AND excrement_g IS NOT NULL AND duration_s IS NOT NULL),
  cs AS (SELECT site_id, cat_id, avg(cat_weight_g) AS mw, stddev_pop(cat_weight_g) AS sw,
                avg(excrement_g) AS md, stddev_pop(excrement_g) AS sd,
                avg(duration_s) AS mu, stddev_pop(duration_s) AS su
         FROM c GROUP BY site_id, cat_id),
  z AS (SELECT c.*, greatest(
           CASE WHEN sw = 0 THEN 0 ELSE abs((cat_weight_g - mw) / sw) END,
           CASE WHEN sd = 0 THEN 0 ELSE abs((excrement_g - md) / sd) END,
           CASE WHEN su = 0 THEN 0 ELSE abs((duration_s - mu) / su) END) AS max_z
        FROM c JOIN cs USING (site_id, cat_id))"""

DAILY_FEATURES_SQL = f"WITH {_V}, {_DAILY} SELECT * FROM d"

WEIGHT_TREND_SQL = f"WITH {_V}, {_ROSTER}, {_DAILY}, {_TREND} SELECT * FROM t"

ZSCORE_ANOMALIES_SQL = f"""WITH {_V}, {_ROSTER}, {_ZSCORE}
SELECT timestamp, site_id, device_id, cat_id, cat_weight_g, excrement_g, duration_s, max_z
FROM z WHERE max_z > 2.5"""

ALERT_WEIGHT_SLOPE_SQL = f"""WITH {_V}, {_ROSTER}, {_DAILY}, {_TREND}
SELECT site_id, entity_id, 'warning' AS level, slope_g_day AS value, CAST(-200.0 AS DOUBLE) / 7 AS threshold
FROM t WHERE slope_g_day < -200.0 / 7"""

ALERT_WEIGHT_DROP_SQL = f"""WITH {_V}, {_ROSTER}, {_DAILY}, {_TREND}
SELECT site_id, entity_id, 'warning' AS level, total_change_g AS value, CAST(-200.0 AS DOUBLE) AS threshold
FROM t WHERE total_change_g < -200"""

ALERT_DEPOSIT_SQL = f"""WITH {_V}, {_ROSTER},
  e AS (SELECT v.*, row_number() OVER (PARTITION BY site_id, cat_id
          ORDER BY timestamp DESC, exit_ms DESC NULLS LAST, excrement_g DESC NULLS LAST) AS rn
        FROM v JOIN r USING (site_id, cat_id)),
  k AS (SELECT site_id, cat_id, count(*) AS n, avg(excrement_g) AS m FROM e WHERE rn <= 3
        GROUP BY site_id, cat_id HAVING count(*) = 3 AND avg(excrement_g) IS NOT NULL)
SELECT site_id, cat_id AS entity_id, CASE WHEN m < 5 THEN 'low' ELSE 'high' END AS level, m AS value,
       CAST(CASE WHEN m < 5 THEN 5 ELSE 150 END AS DOUBLE) AS threshold
FROM k WHERE m < 5 OR m > 150"""

ALERT_FREQUENCY_SQL = f"""WITH {_V}, {_ROSTER},
  c AS (SELECT site_id, cat_id, count(*) AS n FROM v JOIN r USING (site_id, cat_id)
        WHERE CAST(timestamp AS DATE) = DATE '2025-09-30' GROUP BY site_id, cat_id)
SELECT site_id, cat_id AS entity_id, 'high' AS level, CAST(n AS DOUBLE) AS value, CAST(6 AS DOUBLE) AS threshold
FROM c WHERE n > 6"""

ALERT_LONG_VISIT_SQL = f"""WITH {_V}, {_ROSTER},
  e AS (SELECT v.*, row_number() OVER (PARTITION BY site_id, cat_id
          ORDER BY timestamp DESC, exit_ms DESC NULLS LAST, duration_s DESC NULLS LAST) AS rn
        FROM v JOIN r USING (site_id, cat_id))
SELECT site_id, cat_id AS entity_id, 'warning' AS level, duration_s AS value, CAST(600 AS DOUBLE) AS threshold
FROM e WHERE rn = 1 AND duration_s > 600"""

LOAD_RECENT_VISITS_SQL = """
SELECT *, CAST(timestamp AS DATE) AS date, CAST(hour(timestamp) AS INTEGER) AS hour_of_day
FROM visit_records
WHERE timestamp >= TIMESTAMP '2025-09-01 00:00:00' AND timestamp < TIMESTAMP '2025-10-01 00:00:00'"""

LATEST_VISITS_SQL = f"""WITH {_V},
  e AS (SELECT *, row_number() OVER (PARTITION BY site_id, cat_id
          ORDER BY timestamp DESC, exit_ms DESC NULLS LAST, entry_ms DESC NULLS LAST) AS rank FROM v)
SELECT site_id, cat_id, CAST(rank AS INTEGER) AS rank, timestamp, device_id, cat_weight_g, excrement_g,
       duration_s
FROM e WHERE rank <= 3"""

FLEET_DAILY_ACTIVITY_SQL = """
WITH a AS (SELECT DISTINCT * FROM visit_records)
SELECT site_id, CAST(timestamp AS DATE) AS date, count(*) AS visits, count(DISTINCT cat_id) AS entities,
       count(DISTINCT device_id) AS devices, count(*) FILTER (WHERE cat_id = 0) AS unknown_visits
FROM a GROUP BY site_id, CAST(timestamp AS DATE)"""

VISIT_DURATION_CHECK_SQL = """
WITH a AS (SELECT DISTINCT * FROM visit_records WHERE entry_ms IS NOT NULL AND exit_ms IS NOT NULL),
  s AS (SELECT *, (((exit_ms - entry_ms) % 4294967296 + 4294967296) % 4294967296) / 1000.0 AS span_s FROM a)
SELECT timestamp, site_id, device_id, entry_ms, exit_ms, duration_s, span_s
FROM s WHERE duration_s IS NULL OR abs(duration_s - span_s) > 0.05"""

UNATTRIBUTED_VISITS_SQL = f"""WITH w AS ({_WINDOW_ROWS}), {_ROSTER}
SELECT timestamp, site_id, device_id, cat_id, cat_name, method, cat_weight_g
FROM w WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.site_id = w.site_id AND r.cat_id = w.cat_id)"""

REFINE_ROSTER_SQL = f"""WITH w AS ({_WINDOW_ROWS}),
  ro AS (SELECT DISTINCT site_id, entity_id, reference_g FROM household_roster),
  s AS (SELECT site_id, cat_id, median(cat_weight_g) AS med, count(*) AS n FROM w
        WHERE cat_weight_g IS NOT NULL AND method IN ('CAM', 'WEIGHT') GROUP BY site_id, cat_id)
SELECT ro.site_id, ro.entity_id, ro.reference_g,
       CASE WHEN n >= 3 THEN med ELSE ro.reference_g END AS new_reference_g, coalesce(n, 0) AS visits_used
FROM ro LEFT JOIN s ON s.site_id = ro.site_id AND s.cat_id = ro.entity_id"""

IDENTIFY_BY_WEIGHT_SQL = f"""WITH w AS ({_WINDOW_ROWS}),
  ro AS (SELECT DISTINCT site_id, entity_id, priority, reference_g, coalesce(tolerance_g, 300) AS tol
         FROM household_roster),
  m AS (SELECT w.*, ro.entity_id AS eid, row_number() OVER (PARTITION BY w.timestamp, w.site_id, w.device_id,
          w.cat_id, w.cat_name, w.method, w.confidence, w.duration_s, w.cat_weight_g, w.excrement_g,
          w.entry_ms, w.exit_ms ORDER BY ro.priority, ro.entity_id) AS rn
        FROM w LEFT JOIN ro ON ro.site_id = w.site_id AND abs(w.cat_weight_g - ro.reference_g) <= ro.tol)
SELECT timestamp, site_id, device_id, cat_id AS in_id, cat_weight_g, coalesce(eid, 0) AS weight_id,
       CAST(CASE WHEN eid IS NOT NULL THEN 0.85 ELSE 0 END AS DOUBLE) AS conf
FROM m WHERE rn = 1"""

IDENTIFY_NEAREST_SQL = f"""WITH w AS ({_WINDOW_ROWS}),
  q AS (SELECT *, row_number() OVER () AS qid FROM w
        WHERE (cat_id = 0 OR cat_id IS NULL) AND cat_weight_g IS NOT NULL),
  lab AS (SELECT * FROM w WHERE cat_id > 0 AND cat_weight_g IS NOT NULL),
  nn AS (SELECT q.qid, lab.cat_id, row_number() OVER (PARTITION BY q.qid
           ORDER BY abs(lab.cat_weight_g - q.cat_weight_g), lab.timestamp, lab.cat_id) AS rk
         FROM q JOIN lab ON lab.site_id = q.site_id),
  k AS (SELECT qid, cat_id, count(*) AS c FROM nn WHERE rk <= 5 GROUP BY qid, cat_id),
  best AS (SELECT qid, arg_max(cat_id, c * 1000000 - cat_id) AS nearest_id, max(c) AS c, sum(c) AS taken
           FROM k GROUP BY qid)
SELECT q.timestamp, q.site_id, q.device_id, q.cat_weight_g, coalesce(best.nearest_id, 0) AS nearest_id,
       coalesce(best.c / best.taken, CAST(0 AS DOUBLE)) AS share
FROM q LEFT JOIN best USING (qid)"""

ROSTER_BAND_OVERLAPS_SQL = """
WITH ro AS (SELECT DISTINCT site_id, entity_id, priority, reference_g, coalesce(tolerance_g, 300) AS tol
            FROM household_roster)
SELECT a.site_id, a.entity_id AS entity_a, b.entity_id AS entity_b,
       a.tol + b.tol - abs(a.reference_g - b.reference_g) AS overlap_g,
       CASE WHEN a.priority < b.priority OR (a.priority = b.priority AND a.entity_id < b.entity_id)
            THEN a.entity_id ELSE b.entity_id END AS winner
FROM ro a JOIN ro b ON a.site_id = b.site_id AND a.entity_id < b.entity_id
WHERE a.tol + b.tol - abs(a.reference_g - b.reference_g) >= 0"""

DAILY_PIVOT_SQL = f"""WITH {_V}, {_ROSTER},
  days AS (SELECT CAST(unnest(generate_series(DATE '2025-09-17', DATE '2025-09-30', INTERVAL 1 DAY)) AS DATE) AS date),
  cells AS (SELECT r.site_id, r.cat_id, days.date FROM r, days),
  c AS (SELECT site_id, cat_id, CAST(timestamp AS DATE) AS date, count(*) AS n FROM v GROUP BY ALL),
  f AS (SELECT cells.*, coalesce(c.n, 0) AS n FROM cells LEFT JOIN c USING (site_id, cat_id, date))
SELECT site_id, date, map_from_entries(list(struct_pack(k := cat_id, v := n) ORDER BY cat_id)) AS counts,
       sum(n) AS total
FROM f GROUP BY site_id, date"""

VISIT_HISTORY_VIEW_SQL = f"""WITH {_V}, {_ROSTER}, {_ZSCORE},
  top AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY timestamp DESC, exit_ms DESC NULLS LAST)
                 AS rank FROM v),
  flag AS (SELECT DISTINCT * EXCLUDE (max_z) FROM z WHERE max_z > 2.5)
SELECT top.site_id, CAST(top.rank AS INTEGER) AS rank, top.timestamp, top.cat_id, top.cat_name,
       top.duration_s / 60.0 AS minutes,
       CASE WHEN EXISTS (SELECT 1 FROM flag f WHERE f.timestamp = top.timestamp AND f.site_id = top.site_id
                AND f.device_id = top.device_id AND f.cat_id = top.cat_id
                AND f.cat_name IS NOT DISTINCT FROM top.cat_name AND f.method IS NOT DISTINCT FROM top.method
                AND f.confidence IS NOT DISTINCT FROM top.confidence AND f.duration_s = top.duration_s
                AND f.cat_weight_g = top.cat_weight_g AND f.excrement_g = top.excrement_g
                AND f.entry_ms IS NOT DISTINCT FROM top.entry_ms AND f.exit_ms IS NOT DISTINCT FROM top.exit_ms)
            THEN 'Anomaly' ELSE 'Normal' END AS status
FROM top WHERE rank <= 10"""

ROLLING_HEALTH_SQL = f"""WITH {_V}, {_ROSTER},
  e AS (SELECT v.* FROM v JOIN r USING (site_id, cat_id)),
  pd AS (SELECT site_id, cat_id, CAST(timestamp AS DATE) AS date, avg(cat_weight_g) AS dw FROM e GROUP BY ALL),
  fr AS (SELECT a.site_id, a.cat_id, a.date, e.cat_weight_g, e.excrement_g, CAST(e.timestamp AS DATE) AS d
         FROM pd a JOIN e ON e.site_id = a.site_id AND e.cat_id = a.cat_id
          AND CAST(e.timestamp AS DATE) BETWEEN a.date - 6 AND a.date),
  agg AS (SELECT site_id, cat_id, date, avg(cat_weight_g) AS mean_weight_g,
                 avg(excrement_g) AS deposit_per_visit_g, count(*) / 7.0 AS visits_per_day
          FROM fr GROUP BY site_id, cat_id, date),
  sl AS (SELECT a.site_id, a.cat_id, a.date,
                CASE WHEN count(b.dw) >= 2 THEN regr_slope(b.dw, b.date - DATE '1970-01-01') END AS slope_g_day
         FROM pd a JOIN pd b ON b.site_id = a.site_id AND b.cat_id = a.cat_id
          AND b.date BETWEEN a.date - 6 AND a.date AND b.dw IS NOT NULL
         GROUP BY a.site_id, a.cat_id, a.date)
SELECT agg.site_id, agg.cat_id AS entity_id, agg.date, mean_weight_g, slope_g_day, deposit_per_visit_g,
       visits_per_day
FROM agg LEFT JOIN sl USING (site_id, cat_id, date)"""


def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visit_records")


def _roster(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "household_roster")


def report_input(spark: SparkSession, folder: str, window: ReportWindow = WINDOW) -> DataFrame:
    return vis.report_visits(_visits(spark, folder), window)


def daily_features(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-entity mean weight, mean deposit, visit count and mean duration."""
    return vis.daily_features(report_input(spark, folder))


def weight_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Recent weight mean, slope per daily row and change, per roster entity."""
    return vis.weight_trend(daily_features(spark, folder), _roster(spark, folder), RULES)


def zscore_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Visits far from their roster entity's own mean weight, deposit or duration."""
    return anomalies.zscore_anomalies(report_input(spark, folder), _roster(spark, folder))


def alert_weight_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Roster entities whose weight trend falls faster than the slope limit."""
    return alerts.alert_weight_slope(weight_trend(spark, folder), RULES)


def alert_weight_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Roster entities whose recent daily weights fell by more than the drop limit."""
    return alerts.alert_weight_drop(weight_trend(spark, folder), RULES)


def alert_deposit(spark: SparkSession, folder: str) -> DataFrame:
    """Roster entities whose last three deposits average too low or too high."""
    return alerts.alert_deposit(report_input(spark, folder), _roster(spark, folder), RULES)


def alert_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Roster entities with too many visits on the day before the report date."""
    return alerts.alert_frequency(report_input(spark, folder), _roster(spark, folder), WINDOW.yesterday, RULES)


def alert_long_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Roster entities whose latest visit lasted too long."""
    return alerts.alert_long_visit(report_input(spark, folder), _roster(spark, folder), RULES)


def health_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All rule alerts per site, with an all-clear or no-records row where none fires."""
    v, roster = report_input(spark, folder), _roster(spark, folder)
    return alerts.health_alerts(v, roster, alerts.rule_alerts(v, roster, WINDOW.yesterday, RULES))


def load_recent_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Stored visits of the last 30 days before the report date, with calendar columns."""
    return vis.load_recent_visits(_visits(spark, folder), WINDOW.as_of, 30)


def latest_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each entity's three most recent window visits."""
    return vis.latest_visits(report_input(spark, folder), 3)


def fleet_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, entities and devices seen per site and day over the whole store."""
    return vis.fleet_daily_activity(_visits(spark, folder))


def approx_weight_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile body weight per entity."""
    return vis.approx_weight_quantiles(_visits(spark, folder))


def visit_duration_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored visits whose duration disagrees with their device clock span."""
    return vis.visit_duration_check(_visits(spark, folder))


def unattributed_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Window visits that belong to no roster entity."""
    return vis.unattributed_visits(vis.window_rows(_visits(spark, folder), WINDOW), _roster(spark, folder))


def refine_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Each roster entity's reference weight updated from its attributed window visits."""
    return vis.refine_roster(vis.window_rows(_visits(spark, folder), WINDOW), _roster(spark, folder))


def identify_by_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Every window visit re-identified from its weight against the site roster bands."""
    return identity.identify_by_weight(vis.window_rows(_visits(spark, folder), WINDOW), _roster(spark, folder))


def identify_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Unattributed window visits identified by their 5 nearest attributed visits by weight."""
    return identity.identify_nearest(vis.window_rows(_visits(spark, folder), WINDOW), 5)


def roster_band_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of roster entities whose weight bands overlap, with the entity matching picks."""
    return identity.roster_band_overlaps(_roster(spark, folder))


def daily_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Site-by-date matrix of roster entities' daily visit counts."""
    return views.daily_pivot(report_input(spark, folder), _roster(spark, folder), WINDOW)


def visit_history_view(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's ten newest visits with minutes and anomaly status."""
    v, roster = report_input(spark, folder), _roster(spark, folder)
    flagged = anomalies.zscore_scores(v, roster).filter(f"max_z > {AnomalyRules().z_threshold}")
    return views.visit_history_view(v, flagged, 10)


def rolling_health(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-calendar-day health measures per roster entity and visit date."""
    return views.rolling_health(report_input(spark, folder), _roster(spark, folder), 7)


def alert_baseline_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Entities whose last three days of duration, frequency or weight left their own baseline."""
    return views.alert_baseline_shift(report_input(spark, folder), _roster(spark, folder), WINDOW)


def isolation_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Visits flagged per roster entity by an isolation forest (contamination 0.05, seed 42)."""
    return anomalies.isolation_anomalies(report_input(spark, folder), _roster(spark, folder))


def merge_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Z-score and forest anomaly rows, one per entity and timestamp, z-score first."""
    v, roster = report_input(spark, folder), _roster(spark, folder)
    return anomalies.merge_anomalies(anomalies.zscore_anomalies(v, roster), anomalies.isolation_anomalies(v, roster))


HEALTH_REPORT_SQL = f"""WITH {_V}, {_ROSTER}, {_DAILY}, {_TREND}, {_ZSCORE},
  ro AS (SELECT DISTINCT ON (site_id, entity_id) site_id, entity_id, name FROM household_roster),
  vc AS (SELECT site_id, cat_id, count(*) AS n FROM v GROUP BY site_id, cat_id),
  zc AS (SELECT site_id, cat_id, count(*) AS n FROM z WHERE max_z > 2.5 GROUP BY site_id, cat_id),
  dr AS (SELECT v.*, row_number() OVER (PARTITION BY site_id, cat_id
           ORDER BY timestamp DESC, exit_ms DESC NULLS LAST, excrement_g DESC NULLS LAST) AS rn
         FROM v JOIN r USING (site_id, cat_id)),
  dk AS (SELECT site_id, cat_id, avg(excrement_g) AS m FROM dr WHERE rn <= 3 GROUP BY site_id, cat_id
         HAVING count(*) = 3 AND avg(excrement_g) IS NOT NULL),
  lr AS (SELECT v.*, row_number() OVER (PARTITION BY site_id, cat_id
           ORDER BY timestamp DESC, exit_ms DESC NULLS LAST, duration_s DESC NULLS LAST) AS rn
         FROM v JOIN r USING (site_id, cat_id)),
  fq AS (SELECT site_id, cat_id, count(*) AS n FROM v JOIN r USING (site_id, cat_id)
         WHERE CAST(timestamp AS DATE) = DATE '2025-09-30' GROUP BY site_id, cat_id),
  fired AS (SELECT site_id, entity_id AS cat_id FROM t WHERE slope_g_day < -200.0 / 7
            UNION ALL SELECT site_id, entity_id FROM t WHERE total_change_g < -200
            UNION ALL SELECT site_id, cat_id FROM dk WHERE m < 5 OR m > 150
            UNION ALL SELECT site_id, cat_id FROM fq WHERE n > 6
            UNION ALL SELECT site_id, cat_id FROM lr WHERE rn = 1 AND duration_s > 600),
  al AS (SELECT site_id, cat_id, count(*) AS n FROM fired GROUP BY site_id, cat_id)
SELECT ro.site_id, ro.entity_id, ro.name, coalesce(vc.n, 0) AS visits, t.recent_avg_g, t.slope_g_day,
       t.total_change_g, coalesce(zc.n, 0) AS zscore_flags, coalesce(al.n, 0) AS alerts
FROM ro
LEFT JOIN vc ON vc.site_id = ro.site_id AND vc.cat_id = ro.entity_id
LEFT JOIN t ON t.site_id = ro.site_id AND t.entity_id = ro.entity_id
LEFT JOIN zc ON zc.site_id = ro.site_id AND zc.cat_id = ro.entity_id
LEFT JOIN al ON al.site_id = ro.site_id AND al.cat_id = ro.entity_id"""


def health_summary(v: DataFrame, roster: DataFrame, window: ReportWindow = WINDOW,
                   rules: AlertRules = RULES) -> dict[str, DataFrame]:
    """All report tables from one report input: daily, trends, anomalies, alerts and the summary."""
    daily = vis.daily_features(v)
    trend = vis.weight_trend(daily, roster, rules)
    z_rows = anomalies.zscore_anomalies(v, roster)
    merged = anomalies.merge_anomalies(z_rows, anomalies.isolation_anomalies(v, roster))
    alert_rows = alerts.health_alerts(v, roster, alerts.rule_alerts(v, roster, window.yesterday, rules))
    entities = vis.roster_entities(roster).select("site_id", "entity_id", "name")
    counts = v.groupBy("site_id", F.col("cat_id").alias("entity_id")).agg(F.count(F.lit(1)).alias("visits"))
    flags = z_rows.groupBy("site_id", F.col("cat_id").alias("entity_id")).agg(F.count(F.lit(1)).alias("zscore_flags"))
    fired = (alert_rows.filter(~F.col("rule").isin("all_clear", "no_records"))
             .groupBy("site_id", "entity_id").agg(F.count(F.lit(1)).alias("alerts")))
    summary = (entities.join(counts, ["site_id", "entity_id"], "left")
               .join(trend.select("site_id", "entity_id", "recent_avg_g", "slope_g_day", "total_change_g"),
                     ["site_id", "entity_id"], "left")
               .join(flags, ["site_id", "entity_id"], "left")
               .join(fired, ["site_id", "entity_id"], "left")
               .select("site_id", "entity_id", "name", F.coalesce("visits", F.lit(0)).alias("visits"),
                       "recent_avg_g", "slope_g_day", "total_change_g",
                       F.coalesce("zscore_flags", F.lit(0)).alias("zscore_flags"),
                       F.coalesce("alerts", F.lit(0)).alias("alerts")))
    return {"daily": daily, "trends": trend, "anomalies": merged, "alerts": alert_rows, "summary": summary}


def run_health_report(visits: DataFrame, roster: DataFrame, out: str, window: ReportWindow = WINDOW) -> dict[str, str]:
    """Write the report tables under ``out`` from one scan of the window.

    The window rows are written once as a table and read back, so every
    report table derives from that one scan and its lineage stays short.
    """
    spark = visits.sparkSession
    scan = os.path.join(out, "window")
    vis.report_visits(visits, window).write.mode("errorifexists").parquet(scan)
    tables = health_summary(spark.read.parquet(scan), roster, window)
    paths = {name: os.path.join(out, name) for name in tables}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(paths[name])
    return paths


def health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster entity: visits, weight trend, z-score flags and alert count of the window."""
    out = run_folder(spark, "health_report")
    paths = run_health_report(_visits(spark, folder), _roster(spark, folder), out)
    return spark.read.parquet(paths["summary"])


ALERT_BASELINE_SHIFT_SQL = f"""WITH {_V}, {_ROSTER},
  e AS (SELECT v.*, timestamp >= TIMESTAMP '2025-09-28 00:00:00' AS recent FROM v JOIN r USING (site_id, cat_id)),
  s AS (SELECT site_id, cat_id,
               avg(duration_s) FILTER (WHERE recent) AS r_dur, avg(duration_s) FILTER (WHERE NOT recent) AS b_dur,
               count(*) FILTER (WHERE recent) / 3.0 AS r_freq, count(*) FILTER (WHERE NOT recent) / 11.0 AS b_freq,
               avg(cat_weight_g) FILTER (WHERE recent) AS r_w, avg(cat_weight_g) FILTER (WHERE NOT recent) AS b_w,
               count(DISTINCT CASE WHEN NOT recent THEN CAST(timestamp AS DATE) END) AS b_days
        FROM e GROUP BY site_id, cat_id HAVING b_days >= 3),
  m AS (SELECT site_id, cat_id, 'duration' AS metric, r_dur AS recent, b_dur AS baseline,
               CASE WHEN b_dur <> 0 THEN r_dur / b_dur END AS shift, 1.5 AS threshold FROM s
        UNION ALL SELECT site_id, cat_id, 'frequency', r_freq, b_freq,
               CASE WHEN b_freq <> 0 THEN r_freq / b_freq END, 1.5 FROM s
        UNION ALL SELECT site_id, cat_id, 'weight_change', r_w, b_w, r_w - b_w, 150.0 FROM s)
SELECT site_id, cat_id AS entity_id, metric, CAST(recent AS DOUBLE) AS recent, CAST(baseline AS DOUBLE) AS baseline,
       CAST(shift AS DOUBLE) AS shift, CAST(threshold AS DOUBLE) AS threshold, 'warning' AS level
FROM m WHERE shift IS NOT NULL
  AND CASE WHEN metric = 'weight_change' THEN abs(shift) > threshold
           ELSE shift > threshold OR shift < 1.0 / threshold END"""


_ROSTER = "ro AS (SELECT DISTINCT ON (site_id, entity_id) * FROM household_roster)"
_WINDOW = """v AS (SELECT DISTINCT * FROM visit_records
      WHERE timestamp >= TIMESTAMP '2025-09-17' AND timestamp < TIMESTAMP '2025-10-01')"""

DAILY_WEIGHT_MATRIX_SQL = f"""WITH {_ROSTER}, {_WINDOW},
  d AS (SELECT unnest(generate_series(DATE '2025-09-17', DATE '2025-09-30', INTERVAL 1 DAY))::DATE AS date),
  m AS (SELECT site_id, cat_id, timestamp::DATE AS date, avg(cat_weight_g) FILTER (NOT isnan(cat_weight_g)) AS g
        FROM v GROUP BY ALL)
SELECT ro.site_id, d.date, map_from_entries(list((ro.entity_id, m.g) ORDER BY ro.entity_id)) AS weights
FROM ro CROSS JOIN d LEFT JOIN m ON m.site_id = ro.site_id AND m.cat_id = ro.entity_id AND m.date = d.date
GROUP BY ro.site_id, d.date"""

MISSED_VISITS_SQL = f"""WITH {_ROSTER}, {_WINDOW},
  y AS (SELECT * FROM v WHERE timestamp >= TIMESTAMP '2025-09-30'),
  h AS (SELECT device_id FROM weight_samples WHERE ts >= TIMESTAMP '2025-09-30' AND ts < TIMESTAMP '2025-10-01'
        UNION SELECT device_id FROM device_logs WHERE ts >= TIMESTAMP '2025-09-30' AND ts < TIMESTAMP '2025-10-01'
        UNION SELECT device_id FROM motion_polls WHERE ts >= TIMESTAMP '2025-09-30' AND ts < TIMESTAMP '2025-10-01')
SELECT site_id, entity_id, 'info' AS level, last_visit,
       coalesce(DATE '2025-09-30' - last_visit::DATE, 14) AS days_missed,
       (SELECT count(*) FROM y WHERE y.site_id = a.site_id AND (y.cat_id IS NULL OR y.cat_id NOT IN
          (SELECT entity_id FROM ro WHERE ro.site_id = a.site_id))) AS unattributed,
       (SELECT count(*) FROM device_registry r WHERE r.site_id = a.site_id) AS devices,
       (SELECT count(*) FROM device_registry r WHERE r.site_id = a.site_id AND r.device_id IN (SELECT * FROM h))
         AS devices_heard
FROM (SELECT ro.site_id, ro.entity_id, max(v.timestamp) AS last_visit FROM ro
      LEFT JOIN v ON v.site_id = ro.site_id AND v.cat_id = ro.entity_id GROUP BY ALL) a
WHERE last_visit IS NULL OR last_visit < TIMESTAMP '2025-09-30'"""

_FIRST_BAND = """(SELECT ro.entity_id FROM ro WHERE ro.site_id = v.site_id AND NOT isnan(v.cat_weight_g)
          AND {difference} <= coalesce(ro.tolerance_g, 300) ORDER BY ro.priority, ro.entity_id LIMIT 1)"""

IDENTITY_AGREEMENT_SQL = f"""WITH {_ROSTER}, {_WINDOW},
  w AS (SELECT site_id, cat_id AS camera_id,
               coalesce({_FIRST_BAND.format(difference="abs(v.cat_weight_g - ro.reference_g)")}, 0) AS weight_id
        FROM v WHERE method = 'CAM' AND cat_id IS NOT NULL)
SELECT site_id, camera_id, weight_id, count(*) AS visits,
       count(*) / sum(count(*)) OVER (PARTITION BY site_id, camera_id) AS share
FROM w GROUP BY site_id, camera_id, weight_id"""


def daily_weight_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Date-by-entity matrix of daily mean body weight per site over the report window."""
    return views.daily_weight_matrix(report_input(spark, folder), _roster(spark, folder), WINDOW)


def missed_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Roster entities that did not visit yesterday, with hints at silent devices and unidentified visits."""
    day = [F.lit(WINDOW.as_of - timedelta(days=n)).cast("timestamp") for n in (1, 0)]
    heard = [read_table(spark, folder, name).filter((F.col("ts") >= day[0]) & (F.col("ts") < day[1]))
             .select("device_id").distinct() for name in ("weight_samples", "device_logs", "motion_polls")]
    return views.missed_visits(vis.window_rows(_visits(spark, folder), WINDOW), _roster(spark, folder),
                               read_table(spark, folder, "device_registry"), functools.reduce(DataFrame.union, heard),
                               WINDOW)


def identity_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often weight matching names the entity that the camera named, per site."""
    return identity.identity_agreement(vis.window_rows(_visits(spark, folder), WINDOW), _roster(spark, folder))
