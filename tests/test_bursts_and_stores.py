"""Hand-worked cases: photo bursts, text archives, the CSV store, corrected identities, absences and scale drift."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from boxwatch.config import ReportWindow
from boxwatch.operators import calibration, motion, views
from boxwatch.operators.visits import window_rows
from boxwatch.plans import ingest, store
from boxwatch.plans.detection import run_detection
from boxwatch.sources import archive
from boxwatch.sources.sinks import read_snapshot

from .frames import at, roster, samples, visit, visits

WINDOW = ReportWindow()


def test_photo_bursts(spark):
    """Triggers at 0.9, 30.2 and 60.5 s; photos stamped in whole seconds."""
    triggers = spark.createDataFrame(
        [(1, 5, at(0.9), False, 1), (1, 9, at(30.2), False, 2), (1, 12, at(60.5), True, 3), (2, 1, at(0), False, 1)],
        "device_id long, seq long, ts timestamp, manual boolean, trigger_no long")
    shots = [0, 2, 3] + [30, 33] + [60, 61, 62, 64, 65] + [20, 21, 80]  # the last three are test shots
    files = [(1, f"/img_{i:05}.jpg", at(s), 9000) for i, s in enumerate(shots)]
    files += [files[0], (1, "/img_00090.jpg", at(1), 0), (1, "/thumb_00001.jpg", at(1), 99),
              (1, "/img_00091.jpg.tmp", at(1), 99), (3, "/img_00001.jpg", at(1), 99)]
    cards = spark.createDataFrame(files, "device_id long, path string, modified timestamp, length long")
    got = {(r.device_id, r.trigger_no): (r.photos_saved, r.missing, r.extra, r.photos_total)
           for r in motion.burst_summary(triggers, cards).collect()}
    assert got == {(1, 1): (3, 0, 0, 3), (1, 2): (2, 1, 0, 5), (1, 3): (5, 0, 2, 10), (2, 1): (0, 3, 0, 0)}
    owners = {r.path: r.trigger_no for r in motion.burst_photos(triggers, cards).collect()}
    assert owners["/img_00004.jpg"] == 2 and "/img_00010.jpg" not in owners


# Made-up texts that CSV files tend to change.
TEXTS = ["plain", " outer spaces ", 'a "quoted", word', "back\\slash\\", "two\nlines\r\n", "null", "NA", "%0A", "%250A",
         "猫", "#x", "'", '"', ",", "\t", "NaN", '""']


def test_csv_store_returns_texts_unchanged(spark, tmp_path):
    rows = [(i, 1, None, at(i), i, text, text, 0.1 + i, float("nan"), None, 1e-9, i, 2**40) for i, text in enumerate(TEXTS)]
    rows.append((99, 1, 4, at(0.25), None, "", None, None, 1.0, 1.0, 1.0, None, None))
    path = str(tmp_path / "store")
    assert archive.read_visit_csv(spark, path).count() == 0
    written = spark.createDataFrame(rows, archive.VISIT_CSV_SCHEMA)
    archive.append_visit_csv(written.where("device_id < 5"), path)
    archive.append_visit_csv(written.where("device_id >= 5"), path)
    got = {r.device_id: r for r in archive.read_visit_csv(spark, path).collect()}
    assert len(got) == len(rows)
    assert [(got[i].entity_name, got[i].method) for i in range(len(TEXTS))] == [(t, t) for t in TEXTS]
    assert (got[99].entity_name, got[99].ts, got[99].entry_ms) == (None, at(0.25), None)
    assert (got[3].confidence, got[3].deposit_g, got[3].exit_ms) == (3.1, 1e-9, 2**40) and got[3].duration_s != got[3].duration_s


def test_importing_an_archive_in_parts(spark, tmp_path):
    # Made-up serial lines for the test, one broken.
    lines = ['visit:{"cat_id":2}', "val:1\n2", 'visit:{"cat":"a\\tb","cat_id":1}\r', 'visit:{"cat_id":', "a\tb"]
    logs = spark.createDataFrame([(10, at(i), i, line) for i, line in enumerate(lines)],
                                 "device_id long, ts timestamp, seq long, line string")
    registry = spark.createDataFrame([(10, 1)], "device_id long, site_id long")
    for part, rule in (("one", "seq < 2"), ("two", "seq >= 2")):
        archive.write_archive(logs.where(rule), str(tmp_path / part))
    read = {r.seq: (r.ts, r.line) for r in archive.read_archive(spark, str(tmp_path / "*")).collect()}
    assert read == {i: (at(i), line.replace("\r", " ").replace("\n", " ")) for i, line in enumerate(lines)}

    def load(name, *parts):
        for part in parts:
            got = ingest.import_archive(spark, str(tmp_path / part), registry, roster(spark),
                                        str(tmp_path / name), str(tmp_path / name) + "-rejects")
        return sorted(map(tuple, got.collect()))

    whole = load("whole", "*")
    assert [row[:2] + row[4:6] for row in whole] == [(10, 0, 2, "Tofu"), (10, 2, 1, "a\tb")]
    assert load("parts", "one", "two", "one") == whole
    assert [r.seq for r in spark.read.parquet(str(tmp_path / "whole-rejects")).collect()] == [3]


def test_missed_visits(spark):
    day = WINDOW.as_of - timedelta(hours=12)
    seen = visits(spark, [visit(day, cat_id=1), visit(day - timedelta(days=3), cat_id=2), visit(day, cat_id=9),
                          visit(day - timedelta(days=1), cat_id=9), visit(day, cat_id=9, site=2)])
    animals = roster(spark, [(1, 1, "Miso", 4300.0, None, 1), (1, 2, "Tofu", 4700.0, None, 2), (3, 1, "Nori", 1.0, None, 1)])
    devices = spark.createDataFrame([(1, 10), (1, 11), (2, 12)], "site_id long, device_id long")
    heard = spark.createDataFrame([(10,), (10,), (12,)], "device_id long")
    got = {tuple(r) for r in views.missed_visits(window_rows(seen, WINDOW), animals, devices, heard, WINDOW).collect()}
    assert got == {(1, 2, "info", day - timedelta(days=3), 3, 1, 2, 1), (3, 1, "info", None, 14, 0, 0, 0)}


def test_calibration_drift(spark):
    """An empty phase at 1000 counts, then 100 g; the stored factor changes in between and the cell is reversed."""
    counts = [(1, at(i), i, 1000 if i < 5 else 1000 - 71_000, 0.0 if i < 5 else 100.0) for i in range(10)]
    adc = spark.createDataFrame(counts + counts[:3], "device_id long, ts timestamp, seq long, counts long, known_mass_g double")
    stored = spark.createDataFrame([(1, at(-9), 500.0, False), (1, at(5), 700.0, True), (1, at(6), 1.0, False)],
                                   "device_id long, valid_from timestamp, factor double, reverse boolean")
    got = [tuple(r) for r in calibration.calibration_drift(adc, stored).collect()]
    assert got == [(1, 5, 100.0, -710.0, -700.0, pytest.approx(1 / 70), pytest.approx(100 / 70))]
    assert calibration.calibration_drift(adc, stored.limit(0)).first().stored_factor == 696.0


def test_a_rerun_replaces_whole_days(spark, tmp_path):
    """A second run finds no visit on the first day any more; the visit of the other day stays."""
    def run(readings, day):
        feed = samples(spark, readings).withColumn("ts", F.col("ts") + F.make_dt_interval(F.lit(day)))
        return run_detection(feed, *empty, str(tmp_path / "store"))["visits"]

    empty = [spark.createDataFrame([], schema) for schema in (
        "device_id long, ts timestamp, seq long, kind string",
        "device_id long, ts timestamp, seq long, entity_id int, confidence double, sent_ms long",
        "device_id long, site_id long")] + [roster(spark)]
    # An infinite reading is an overload and must not become the visit's peak.
    trace = [0.0] * 20 + [4300.0, 4300.0, float("inf"), 4350.0] + [4340.0] * 27 + [40.0] * 6
    run(trace, 0)
    stored = run(trace, 1)
    assert sorted(r.date.day for r in read_snapshot(spark, stored).collect()) == [20, 21]
    assert read_snapshot(spark, stored).where("weight_g > 5000").count() == 0
    run([0.0] * 50, 0)
    assert [r.date.day for r in read_snapshot(spark, stored).collect()] == [21]
