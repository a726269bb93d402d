"""Cases derived by hand on each side of every threshold of the firmware and the analyzer."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from boxwatch.config import ReportWindow
from boxwatch.operators import alerts, anomalies, motion, visits
from boxwatch.operators.calibration import calibrate_weights
from boxwatch.sources import logs

from .frames import at, roster, visit, visits as visit_frame

LOG_SCHEMA = "device_id long, ts timestamp, seq long, line string"
REGISTRY_SCHEMA = "device_id long, site_id long, installed_at timestamp, firmware string, nickname string"


def _logs(spark, lines):
    return spark.createDataFrame([(10, at(i), i, line) for i, line in enumerate(lines)], LOG_SCHEMA)


def _registry(spark):
    return spark.createDataFrame([(10, 1, at(-1e6), "1.0", None)], REGISTRY_SCHEMA)


def test_reading_lines(spark):
    lines = ["val:1234.5", "Load_cell output val: -3.20", "val:1 val:2", "val:abc", "val:nan", "val:inf",
             "val:", "val:1e3", "val:3771.4\r", "\tval:5.5", "VAL:7"]
    got = {r.seq: r.value for r in logs.parse_readings(_logs(spark, lines)).collect()}
    assert got == {0: 1234.5, 1: -3.2, 2: 2.0, 7: 1000.0, 8: 3771.4, 9: 5.5}


def test_line_kinds(spark):
    lines = ["visit:{}", "  tare:ok\r", "x val:1", "x visit:{}", "VISIT:{}", "\tvisit:[1]", "boot"]
    got = {r.seq: r.kind for r in logs.classify_log_lines(_logs(spark, lines)).collect()}
    assert got == {0: "visit", 1: "tare", 2: "reading", 3: "other", 4: "other", 5: "visit", 6: "other"}


def test_visit_lines_defaults_names_and_rejects(spark):
    # Made-up serial lines for the test, including broken JSON.
    lines = ['visit:{"cat_id":2}', 'visit:{"cat_id":9}', 'visit:{"cat_id":', 'visit:[1]', 'x visit:{}',
             'visit:{"cat":"Zoë","cat_id":1,"conf":0.7}', 'visit:{"cat_id":"2"}', 'visit:{"cat_id":1}x']
    rows, rejects = logs.ingest_visits(_logs(spark, lines), _registry(spark), roster(spark))
    got = {r.seq: r for r in rows.collect()}
    assert sorted(got) == [0, 1, 5]
    assert (got[0].entity_name, got[0].method, got[0].confidence, got[0].weight_g) == ("Tofu", "", 0.0, 0.0)
    assert got[1].entity_name == "Unknown"
    assert (got[5].entity_name, got[5].confidence) == ("Zoë", 0.7)
    assert sorted(r.seq for r in rejects.collect()) == [2, 3, 6, 7]


TRACE = [0.0] * 20 + [4300.0, 4300.0, 4350.0] + [4340.0] * 27 + [40.0] * 6


def test_level_cooldown(spark):
    schema = "device_id long, ts timestamp, seq long, level boolean, manual boolean"
    ms = [0, 3000, 5000, 5001, 9000, 10002]
    polls = spark.createDataFrame([(10, at(m / 1000), i, True, False) for i, m in enumerate(ms)], schema)
    got = [r.ts for r in motion.debounce_level(polls).orderBy("ts").collect()]
    assert got == [at(0), at(5.001), at(10.002)]


def test_calibration_fallback_factor(spark):
    adc = spark.createDataFrame([(10, at(0), 1, 0, 0.0), (10, at(1), 2, 69600, None)],
                                "device_id long, ts timestamp, seq long, counts long, known_mass_g double")
    cal = spark.createDataFrame([(10, at(-10), float("nan"), False)],
                                "device_id long, valid_from timestamp, factor double, reverse boolean")
    got = {r.seq: r.grams for r in calibrate_weights(adc, cal).collect()}
    assert got[2] == pytest.approx(100.0)


def _trend(spark, means):
    rows = [visit(datetime(2025, 9, 20 + i, 8), weight=m) for i, m in enumerate(means)]
    v = visit_frame(spark, rows)
    return visits.weight_trend(visits.daily_features(v), roster(spark)).filter("entity_id = 1").first()


def test_weight_trend_and_its_alerts(spark):
    t = _trend(spark, [4300 - 40 * i for i in range(7)])
    assert (t.recent_avg_g, t.slope_g_day, t.total_change_g) == pytest.approx((4180.0, -40.0, -240.0))
    trend = visits.weight_trend(visits.daily_features(visit_frame(spark, [
        visit(datetime(2025, 9, 20 + i, 8), weight=4300 - 40 * i) for i in range(7)])), roster(spark))
    assert alerts.alert_weight_slope(trend).count() == 1 and alerts.alert_weight_drop(trend).count() == 1
    short = _trend(spark, [4300, 4200])
    assert (short.recent_avg_g, short.slope_g_day, short.total_change_g) == (None, None, None)


@pytest.mark.parametrize("rows,flagged,z", [(7, 0, 2.449), (8, 1, 2.646)])
def test_zscore_needs_enough_rows(spark, rows, flagged, z):
    data = [visit(at(i * 60), duration=100.0) for i in range(rows - 1)] + [visit(at(10_000), duration=900.0)]
    scores = anomalies.zscore_scores(visit_frame(spark, data), roster(spark))
    assert scores.agg(F.max("max_z")).first()[0] == pytest.approx(z, abs=1e-3)
    assert anomalies.zscore_anomalies(visit_frame(spark, data), roster(spark)).count() == flagged


def test_forest_needs_twenty_rows(spark):
    data = [visit(at(i * 60), weight=4300.0 + i) for i in range(19)]
    assert anomalies.isolation_anomalies(visit_frame(spark, data), roster(spark)).count() == 0


@pytest.mark.parametrize("deposits,level", [([2, 3, 4], "low"), ([5, 5, 5], None), ([150, 150, 153], "high")])
def test_deposit_rule(spark, deposits, level):
    data = [visit(at(i * 60), deposit=float(d)) for i, d in enumerate([80.0] + deposits)]
    got = alerts.alert_deposit(visit_frame(spark, data), roster(spark)).collect()
    assert [r.level for r in got] == ([level] if level else [])


@pytest.mark.parametrize("count,fires", [(7, True), (6, False), (0, False)])
def test_frequency_rule(spark, count, fires):
    day = datetime(2025, 9, 30, 6)
    data = [visit(day + timedelta(minutes=10 * i)) for i in range(count)] + [visit(datetime(2025, 9, 29, 6))]
    got = alerts.alert_frequency(visit_frame(spark, data), roster(spark), date(2025, 9, 30)).count()
    assert got == (1 if fires else 0)


@pytest.mark.parametrize("duration,fires", [(600.0, False), (601.0, True)])
def test_long_visit_rule(spark, duration, fires):
    data = [visit(at(0), duration=900.0), visit(at(60), duration=duration)]
    assert alerts.alert_long_visit(visit_frame(spark, data), roster(spark)).count() == (1 if fires else 0)


def test_quiet_sites_get_one_info_row(spark):
    ro = roster(spark, [(1, 1, "Miso", 4300.0, None, 1), (2, 1, "Nori", 4000.0, 300.0, 1)])
    v = visit_frame(spark, [visit(datetime(2025, 9, 25, 8))])
    window = ReportWindow()
    out = alerts.health_alerts(v, ro, alerts.rule_alerts(v, ro, window.yesterday)).collect()
    assert sorted((r.site_id, r.rule, r.level) for r in out) == [(1, "all_clear", "info"), (2, "no_records", "info")]


def test_missing_day_fires_only_when_filled(spark):
    data = [visit(datetime(2025, 9, 29, 6))]
    v, ro = visit_frame(spark, data), roster(spark)
    assert alerts.alert_frequency(v, ro, date(2025, 9, 30)).count() == 0
    filled = alerts.alert_frequency(v, ro, date(2025, 9, 30), fill_missing_days=True).collect()
    assert sorted((r.entity_id, r.level, r.value) for r in filled) == [(1, "info", 0.0), (2, "info", 0.0)]


# Payloads made up for the test: wrong types, no number, or text after the object.
@pytest.mark.parametrize("payload, bad", [
    ('{"cat":"Mia","conf":0.5}', 0), ('{"cat":null}', 0), ('{}', 0),
    ('{"cat":5}', 1), ('{"method":7}', 1), ('{"cat":{"a":1}}', 1), ('{"conf":NaN}', 1), ('{"conf":"NaN"}', 1),
    ('{"conf":"Infinity"}', 1), ('{"cat_id":1}]', 1)])
def test_visit_payload_types(spark, payload, bad):
    lines = spark.createDataFrame([(1, at(0), 1, "visit:" + payload)], logs.LOG_SCHEMA)
    assert logs.log_error_summary(lines).first().bad_visits == bad
    assert logs.split_visit_lines(logs.tag_lines(lines))[1].count() == bad
