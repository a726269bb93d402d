"""Maintenance jobs of the stored visit table: compaction and wire export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwatch.config import ReportWindow
from boxwatch.operators.calibration import weight_corrections
from boxwatch.operators.identity import reidentify
from boxwatch.operators.visits import VISIT_COLUMNS, refine_roster, window_rows
from boxwatch.plans.calibration import CALIBRATION_FACTOR_SQL
from boxwatch.plans.reports import REFINE_ROSTER_SQL
from boxwatch.session import run_folder
from boxwatch.sources.sinks import read_snapshot, replace_partitions, write_snapshot
from boxwatch.sources.tables import read_table
from boxwatch.sources.wire import wire_lines

COMPACT_VISIT_STORE_SQL = "SELECT DISTINCT *, CAST(timestamp AS DATE) AS date FROM visit_records"

EXPORT_WIRE_LINES_SQL = r"""
WITH a AS (SELECT DISTINCT * FROM visit_records)
SELECT device_id, timestamp,
  'visit:' || regexp_replace(to_json({'cat': coalesce(cat_name, 'Unknown'), 'cat_id': coalesce(cat_id, 0),
                                      'method': coalesce(method, '')})::VARCHAR, '}$', '')
  || ',"conf":' || printf('%.2f', coalesce(confidence, 0))
  || ',"duration_s":' || printf('%.1f', coalesce(duration_s, 0))
  || ',"cat_weight_g":' || printf('%.1f', coalesce(cat_weight_g, 0))
  || ',"excrement_g":' || printf('%.1f', coalesce(excrement_g, 0))
  || ',"entry_ms":' || coalesce(entry_ms, 0) || ',"exit_ms":' || coalesce(exit_ms, 0) || '}' AS line
FROM a"""

REIDENTIFY_VISITS_SQL = f"""
WITH n AS ({REFINE_ROSTER_SQL}),
  ro AS (SELECT DISTINCT ON (site_id, entity_id) h.*, n.new_reference_g FROM household_roster h
         JOIN n USING (site_id, entity_id)),
  v AS (SELECT DISTINCT * FROM visit_records),
  m AS (SELECT v.*, CASE WHEN method = 'CAM' OR isnan(cat_weight_g) THEN NULL ELSE
          (SELECT {{'id': ro.entity_id, 'name': ro.name}} FROM ro WHERE ro.site_id = v.site_id
           AND round(abs(v.cat_weight_g - ro.new_reference_g), 3) <= coalesce(ro.tolerance_g, 300)
           ORDER BY ro.priority, ro.entity_id LIMIT 1) END AS hit, coalesce(method = 'CAM', false) AS cam FROM v)
SELECT timestamp, site_id, device_id, cat_id AS old_cat_id,
       CASE WHEN cam THEN cat_id ELSE coalesce(hit.id, 0) END AS cat_id,
       CASE WHEN cam THEN cat_name WHEN hit IS NULL THEN 'Unknown' ELSE hit.name END AS cat_name,
       CASE WHEN cam THEN method ELSE 'WEIGHT' END AS method,
       CASE WHEN cam THEN confidence WHEN hit IS NULL THEN 0 ELSE 0.85 END AS confidence,
       duration_s, cat_weight_g, excrement_g, entry_ms, exit_ms
FROM m"""


RESTATE_WEIGHTS_SQL = f"""
WITH f AS ({CALIBRATION_FACTOR_SQL}),
  m AS (SELECT f.*, (SELECT min(ts) FROM adc_counts a WHERE a.device_id = f.device_id AND a.seq = f.first_seq) AS ts
        FROM f),
  v AS (SELECT DISTINCT * FROM visit_records),
  c AS (SELECT v.*, (SELECT {{'factor': c.factor, 'reverse': c.reverse}} FROM load_calibrations c
                     WHERE c.device_id = v.device_id AND c.valid_from <= v.timestamp
                     ORDER BY c.valid_from DESC, c.factor DESC NULLS LAST, c.reverse DESC LIMIT 1) AS cal,
               (SELECT m.factor FROM m WHERE m.device_id = v.device_id AND m.ts <= v.timestamp
                ORDER BY m.ts DESC, m.first_seq DESC LIMIT 1) AS measured FROM v),
  q AS (SELECT *, CASE WHEN cal.factor IS NULL OR isnan(cal.factor) OR cal.factor = 0 THEN 696.0 ELSE cal.factor END
                  * CASE WHEN cal.reverse THEN -1 ELSE 1 END / nullif(measured, 0) AS ratio FROM c),
  k AS (SELECT *, CASE WHEN ratio > 0 AND isfinite(ratio) THEN ratio ELSE 1 END AS correction FROM q)
SELECT * EXCLUDE (cal, measured, ratio)
       REPLACE (cat_weight_g * correction AS cat_weight_g, excrement_g * correction AS excrement_g) FROM k"""


def compacted(visits: DataFrame) -> DataFrame:
    """Every distinct stored row once, with its UTC ``date``."""
    return visits.select(*VISIT_COLUMNS).distinct().withColumn("date", F.to_date("timestamp"))


def run_compaction(visits: DataFrame, target: str) -> DataFrame:
    """Rewrite the store at ``target`` as a new date-partitioned snapshot, swapped in atomically."""
    write_snapshot(compacted(visits), target, ["date"])
    return read_snapshot(visits.sparkSession, target)


def compact_visit_store(spark: SparkSession, folder: str) -> DataFrame:
    """The append-only visit store rewritten without repeated rows, partitioned by date."""
    target = run_folder(spark, "compact_visit_store")
    out = run_compaction(read_table(spark, folder, "visit_records"), target)
    return out.select(*VISIT_COLUMNS, "date")


def run_export(visits: DataFrame, out: str) -> DataFrame:
    """Write wire lines as text files, one folder with one file per device, and return the lines."""
    lines = wire_lines(visits.select(*VISIT_COLUMNS))
    lines.select("device_id", "line").repartition("device_id").write.mode("errorifexists").partitionBy("device_id").text(out)
    return lines


def export_wire_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stored visits exported back to the device wire format, one text line per visit."""
    out = os.path.join(run_folder(spark, "export_wire_lines"), "lines")
    run_export(read_table(spark, folder, "visit_records"), out)
    return wire_lines(read_table(spark, folder, "visit_records").select(*VISIT_COLUMNS))


def run_reidentification(spark: SparkSession, store: str, refined: DataFrame, roster: DataFrame) -> list:
    """Correct the identities in the store partitioned by ``date``; returns the dates that changed.

    Only those dates are written again, from a copy made beside the store, so
    a failed run can be repeated. A second run finds nothing to change.
    """
    identified = ["cat_id", "cat_name", "method", "confidence"]
    rows = spark.read.parquet(store)
    corrected = reidentify(rows.withColumn("_before", F.struct(*identified)), refined, roster)
    changed = ~F.struct(*identified).eqNullSafe(F.col("_before"))
    dates = [r.date for r in corrected.where(changed).select("date").distinct().collect()]
    if dates:
        staged = run_folder(spark, "reidentified")
        corrected.where(F.col("date").isin(dates)).select(rows.columns).write.parquet(staged)
        replace_partitions(spark.read.parquet(staged), store, ["date"])
    return sorted(dates)


def reidentify_visits(spark: SparkSession, folder: str) -> DataFrame:
    """The visit store with identities corrected after the roster's reference weights were refined."""
    visits, roster = read_table(spark, folder, "visit_records"), read_table(spark, folder, "household_roster")
    out = run_folder(spark, "reidentify_visits")
    refined, store = os.path.join(out, "roster"), os.path.join(out, "visits")
    refine_roster(window_rows(visits, ReportWindow()), roster).write.parquet(refined)
    replace_partitions(compacted(visits).withColumn("old_cat_id", F.col("cat_id")), store, ["date"])
    run_reidentification(spark, store, spark.read.parquet(refined), roster)
    columns = [c for c in VISIT_COLUMNS if c not in ("timestamp", "site_id", "device_id")]
    return spark.read.parquet(store).select("timestamp", "site_id", "device_id", "old_cat_id", *columns)


def run_restatement(spark: SparkSession, store: str, adc: DataFrame, calibrations: DataFrame) -> list:
    """Correct the weights in the store partitioned by ``date``; returns the dates that changed.

    Rows whose ``correction`` is null are still as measured. Only they are
    corrected, so a second run changes nothing, and only their dates are written
    again, from a copy made beside the store.
    """
    rows = spark.read.parquet(store)
    dates = [r.date for r in rows.where("correction IS NULL").select("date").distinct().collect()]
    if dates:
        rows, staged = rows.where(F.col("date").isin(dates)), run_folder(spark, "restated")
        corrected = weight_corrections(rows.where("correction IS NULL"), adc, calibrations)
        corrected.unionByName(rows.where("correction IS NOT NULL")).write.parquet(staged)
        replace_partitions(spark.read.parquet(staged), store, ["date"])
    return sorted(dates)


def restate_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The visit store with weights and deposits corrected for scales whose stored calibration factor was off."""
    store = os.path.join(run_folder(spark, "restate_weights"), "visits")
    visits = compacted(read_table(spark, folder, "visit_records"))
    replace_partitions(visits.withColumn("correction", F.lit(None).cast("double")), store, ["date"])
    run_restatement(spark, store, read_table(spark, folder, "adc_counts"), read_table(spark, folder, "load_calibrations"))
    return spark.read.parquet(store).select(*VISIT_COLUMNS, "correction")
