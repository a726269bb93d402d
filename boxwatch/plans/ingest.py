"""Jobs over the serial log table: tagging, readings, visit ingestion and error counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from boxwatch.session import run_folder
from boxwatch.sources import logs as L
from boxwatch.sources.archive import append_visit_csv, read_archive, read_visit_csv
from boxwatch.sources.sinks import append_table
from boxwatch.sources.tables import read_table

_DISTINCT_LINES = "d AS (SELECT DISTINCT ON (device_id, seq) device_id, seq, ts, line FROM device_logs)"
_STRIPPED = r"s AS (SELECT *, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS s FROM d)"
_KIND = """CASE WHEN starts_with(s, 'visit:') THEN 'visit' WHEN s = 'tare:ok' THEN 'tare'
            WHEN contains(s, 'val:') THEN 'reading' ELSE 'other' END"""

CLASSIFY_LOG_LINES_SQL = f"""WITH {_DISTINCT_LINES}, {_STRIPPED}
SELECT device_id, seq, {_KIND} AS kind FROM s"""

PARSE_READINGS_SQL = rf"""WITH {_DISTINCT_LINES},
  t AS (SELECT *, regexp_replace(regexp_extract(line, '(?s)^.*val:(.*)$', 1), '^\s+|\s+$', '', 'g') AS tail
        FROM d WHERE contains(line, 'val:')),
  n AS (SELECT *, CASE WHEN regexp_full_match(tail, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(tail AS DOUBLE) END AS value FROM t)
SELECT device_id, seq, ts, value FROM n WHERE value IS NOT NULL AND isfinite(value)"""


def _typed(key: str, types: str) -> str:
    return f"coalesce(json_type(j, '$.{key}') IN ({types}, 'NULL'), true)"


_INT, _NUM = "'BIGINT', 'UBIGINT'", "'BIGINT', 'UBIGINT', 'DOUBLE'"


def _value(key: str, sql_type: str, default: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{key}') IS NULL THEN CAST({default} AS {sql_type}) "
            f"ELSE CAST(json_extract(j, '$.{key}') AS {sql_type}) END")


INGEST_SERIAL_LOGS_SQL = f"""WITH {_DISTINCT_LINES}, {_STRIPPED},
  p AS (SELECT device_id, seq, ts, substr(s, 7) AS j FROM s WHERE starts_with(s, 'visit:')),
  ok AS (SELECT * FROM p WHERE json_valid(j) AND json_type(j) = 'OBJECT'
         AND {_typed('cat_id', _INT)} AND {_typed('entry_ms', _INT)} AND {_typed('exit_ms', _INT)}
         AND {_typed('conf', _NUM)} AND {_typed('duration_s', _NUM)} AND {_typed('cat_weight_g', _NUM)}
         AND {_typed('excrement_g', _NUM)}),
  reg AS (SELECT DISTINCT ON (device_id) device_id, site_id FROM device_registry),
  ro AS (SELECT DISTINCT ON (site_id, entity_id) site_id, entity_id, name FROM household_roster),
  v AS (SELECT ok.*, reg.site_id, {_value('cat_id', 'INTEGER', '0')} AS entity_id FROM ok
        LEFT JOIN reg USING (device_id))
SELECT v.device_id, v.seq, v.site_id, date_trunc('second', v.ts) AS ts, v.entity_id,
       CASE WHEN json_type(j, '$.cat') IS NOT NULL THEN json_extract_string(j, '$.cat')
            ELSE coalesce(ro.name, 'Unknown') END AS entity_name,
       CASE WHEN json_type(j, '$.method') IS NULL THEN '' ELSE json_extract_string(j, '$.method') END AS method,
       {_value('conf', 'DOUBLE', '0')} AS confidence, {_value('duration_s', 'DOUBLE', '0')} AS duration_s,
       {_value('cat_weight_g', 'DOUBLE', '0')} AS weight_g, {_value('excrement_g', 'DOUBLE', '0')} AS deposit_g,
       {_value('entry_ms', 'BIGINT', '0')} AS entry_ms, {_value('exit_ms', 'BIGINT', '0')} AS exit_ms
FROM v LEFT JOIN ro ON ro.site_id = v.site_id AND ro.entity_id = v.entity_id"""

def classify_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct serial line tagged visit, tare, reading or other."""
    return L.classify_log_lines(read_table(spark, folder, "device_logs"))


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric load readings of the serial lines, unparsable ones dropped."""
    return L.parse_readings(read_table(spark, folder, "device_logs"))


def log_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: line kinds, bad visit and reading lines, re-delivered rows."""
    return L.log_error_summary(read_table(spark, folder, "device_logs"))


def run_ingest(logs: DataFrame, registry: DataFrame, roster: DataFrame, out: str) -> dict[str, str]:
    """Ingest a log table into ``out``: visits appended, rejects quarantined, readings aside.

    Tagging runs once; the three outputs are written from that one pass.
    """
    tagged = L.tag_lines(logs).persist()
    try:
        parsed, rejects = L.split_visit_lines(tagged)
        visits = L.visit_rows(parsed, registry, roster)
        readings = (tagged.withColumn("value", L.reading_value(tagged["line"]))
                    .filter("value IS NOT NULL").select("device_id", "seq", "ts", "value"))
        paths = {name: os.path.join(out, name) for name in ("visits", "rejects", "readings")}
        append_table(visits.select(*L.VISIT_COLUMNS), paths["visits"])
        append_table(rejects, paths["rejects"])
        append_table(readings, paths["readings"])
    finally:
        tagged.unpersist()
    return paths


def ingest_serial_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Serial visit lines turned into stored visit rows with roster names (rejects kept aside)."""
    out = run_folder(spark, "ingest_serial_logs")
    paths = run_ingest(read_table(spark, folder, "device_logs"), read_table(spark, folder, "device_registry"),
                       read_table(spark, folder, "household_roster"), out)
    return spark.read.parquet(paths["visits"])


def import_archive(spark: SparkSession, archive: str, registry: DataFrame, roster: DataFrame, store: str,
                   rejects: str) -> DataFrame:
    """Add the visits of archived text logs to the CSV store and return the store as loaded.

    ``archive`` may name one file, a folder or a pattern. Visits that the store
    holds already are not added again, so an import can be repeated or done in
    parts. Visit lines that cannot be read are appended to ``rejects``.
    """
    tagged = L.tag_lines(read_archive(spark, archive))
    parsed, bad = L.split_visit_lines(tagged)
    stored = read_visit_csv(spark, store).select("device_id", "seq")
    append_visit_csv(L.visit_rows(parsed, registry, roster).join(stored, ["device_id", "seq"], "left_anti"), store)
    append_table(bad, rejects)
    return read_visit_csv(spark, store)


LOG_ERROR_SUMMARY_SQL = rf"""WITH c AS (SELECT device_id, seq, count(*) AS copies, any_value(line) AS line
            FROM device_logs GROUP BY device_id, seq),
  s AS (SELECT *, regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS s FROM c),
  k AS (SELECT *, {_KIND} AS kind, substr(s, 7) AS j,
               regexp_replace(regexp_extract(line, '(?s)^.*val:(.*)$', 1), '^\s+|\s+$', '', 'g') AS tail FROM s),
  f AS (SELECT *,
          CASE WHEN kind <> 'visit' THEN false WHEN NOT json_valid(j) THEN true
               ELSE NOT coalesce(json_type(j) = 'OBJECT'
                 AND {_typed('cat_id', _INT)} AND {_typed('entry_ms', _INT)} AND {_typed('exit_ms', _INT)}
                 AND {_typed('conf', _NUM)} AND {_typed('duration_s', _NUM)} AND {_typed('cat_weight_g', _NUM)}
                 AND {_typed('excrement_g', _NUM)}, false) END AS bad_visit,
          kind = 'reading' AND NOT coalesce(
            regexp_full_match(tail, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(tail AS DOUBLE)), false) AS bad_reading
        FROM k)
SELECT device_id, count(*) FILTER (WHERE kind = 'visit') AS visit_lines,
       count(*) FILTER (WHERE kind = 'tare') AS tare_lines, count(*) FILTER (WHERE kind = 'reading') AS reading_lines,
       count(*) FILTER (WHERE kind = 'other') AS other_lines, count(*) FILTER (WHERE bad_visit) AS bad_visits,
       count(*) FILTER (WHERE bad_reading) AS bad_readings, sum(copies) - count(*) AS repeated
FROM f GROUP BY device_id"""
