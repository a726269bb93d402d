"""Hand-worked cases: photos sorted by animal, what the camera missed, copies in a folder tree, restated weights."""

import hashlib

import pytest
from pyspark.sql import functions as F

from boxwatch.operators import photos, sequence
from boxwatch.operators.calibration import weight_corrections
from boxwatch.plans import dataset, store
from boxwatch.sources.sinks import replace_partitions

from .frames import at, roster, visit, visits

EPISODES = ("device_id long, entry_ts timestamp, confirm_ts timestamp, exit_ts timestamp, before_g double, "
            "peak_g double, after_g double, outcome string")


def episodes(spark, rows):
    """Visits of device 1 given as (entry, confirmation, exit, weight)."""
    return spark.createDataFrame([(1, at(a), at(b), at(c), 0.0, w + 10.0, 10.0, kind) for a, b, c, w, kind in rows], EPISODES)


def test_values_as_of_an_instant(spark):
    rows = spark.createDataFrame([(1, at(s), s) for s in (0, 5, 10_000, 20_000)] + [(2, at(5), 5)],
                                 "device_id long, t timestamp, s long")
    history = spark.createDataFrame([(1, at(5), "a"), (1, at(10_001), "b")], "device_id long, ts timestamp, value string")
    before = {(r.device_id, r.s): r.found for r in sequence.as_of(rows, "t", history, "found").collect()}
    assert before == {(1, 0): None, (1, 5): "a", (1, 10_000): "a", (1, 20_000): "b", (2, 5): None}
    after = {(r.device_id, r.s): r.found for r in sequence.as_of(rows, "t", history, "found", reverse=True).collect()}
    assert after == {(1, 0): "a", (1, 5): "a", (1, 10_000): "b", (1, 20_000): None, (2, 5): None}


def test_card_photos_are_sorted_by_the_animal_on_the_scale(spark):
    found = episodes(spark, [(100.7, 103, 160, 4300.0, "visit"), (165, 168, 200, 4500.0, "visit"),
                             (300, 303, 330, 9000.0, "visit"), (400, 401, 402, 4300.0, "false_alarm")])
    seconds = [89, 90, 160, 161, 199, 201, 310, 401]
    cards = spark.createDataFrame([(1, f"/img_{s}.jpg", at(s), 9) for s in seconds] + [(1, "/img_90.jpg", at(90), 9),
                                  (1, "/IMG_1.jpg", at(110), 9), (2, "/img_1.jpg", at(110), 9)],
                                  "device_id long, path string, modified timestamp, length long")
    registry = spark.createDataFrame([(1, 1), (2, 1)], "device_id long, site_id long")
    got = {(r.device_id, r.path): (r.entry_ts, r.weight_g, r.entity_id, r.label)
           for r in photos.sort_card_photos(cards, found, registry, roster(spark)).collect()}
    first, both, none = (at(100.7), 4300.0, 1, "Miso"), (at(165), 4500.0, None, None), (None,) * 4
    assert got == {(1, "/img_89.jpg"): none, (1, "/img_90.jpg"): first, (1, "/img_160.jpg"): first,
                   (1, "/img_161.jpg"): both, (1, "/img_199.jpg"): both, (1, "/img_201.jpg"): none,
                   (1, "/img_310.jpg"): (at(300), 9000.0, None, None), (1, "/img_401.jpg"): none, (2, "/img_1.jpg"): none}


def test_why_the_camera_named_no_animal(spark):
    found = episodes(spark, [(100 * i, 100 * i + 3, 100 * i + 50, 4300.0, "visit") for i in range(1, 9)])
    sent = [(1, 102, 1, 0.9), (2, 202, 1, 0.3), (3, 302, 0, 0.9), (4, 404, 1, 0.9), (5, 550, 1, 0.9), (6, 651, 1, 0.9)]
    packets = spark.createDataFrame([(1, at(s), seq, e, c) for seq, s, e, c in sent + sent[:1]],
                                    "device_id long, ts timestamp, seq long, entity_id int, confidence double")
    polls = spark.createDataFrame([(1, at(s), i, level) for i, (s, level) in enumerate(
        [(603, True), (693, True), (793.5, True), (801, False), (401, True)])],
        "device_id long, ts timestamp, seq long, level boolean")
    got = {r.outcome: (r.visits, r.share) for r in photos.camera_misses(found, packets, polls).collect()}
    assert got == {"named": (1, 0.125), "unsure": (1, 0.125), "unknown": (1, 0.125), "late": (2, 0.25),
                   "no_packet": (2, 0.25), "no_motion": (1, 0.125)}


def test_copies_in_a_folder_tree(spark, tmp_path):
    files = {"dataset/a/img_1.jpg": b"one", "dataset/b/.hidden.PNG": b"one", "captures/_x/y/img 1%20.jpg": b"one",
             "dataset/a/img_2.jpg": b"two", "captures/c.jpg": b"six!", "captures/d.jpg": b"six!",
             "dataset/a/notes.txt": b"two", "dataset/a/e.jpg": b"", "dataset/b/e.jpg": b""}
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    got = {r.sha256: tuple(r)[1:] for r in dataset.duplicate_photos(spark, str(tmp_path)).collect()}
    assert got == {
        hashlib.sha256(b"one").hexdigest(): (3, 3, ["captures/_x/y/img 1%20.jpg", "dataset/a/img_1.jpg",
                                                    "dataset/b/.hidden.PNG"], ["a", "b"], True),
        hashlib.sha256(b"six!").hexdigest(): (4, 2, ["captures/c.jpg", "captures/d.jpg"], [], False)}
    (tmp_path / "empty").mkdir()
    assert dataset.duplicate_photos(spark, str(tmp_path / "empty")).count() == 0


def test_restated_weights(spark, tmp_path):
    """The scale measures 710 counts a gram from the fifth second on; 355 are stored."""
    counts = [(1, at(i), i, 1000 if i < 5 else 72_000, 0.0 if i < 5 else 100.0) for i in range(10)]
    adc = spark.createDataFrame(counts, "device_id long, ts timestamp, seq long, counts long, known_mass_g double")
    stored = spark.createDataFrame([(1, at(-9), 355.0, False), (1, at(100), 355.0, True)],
                                   "device_id long, valid_from timestamp, factor double, reverse boolean")
    rows = visits(spark, [visit(at(s), weight=4000, deposit=20, device=d) for s, d in
                          ((4, 1), (5, 1), (6, 2), (100, 1), (90_000, 1))])
    got = {(r.timestamp, r.device_id): (r.cat_weight_g, r.excrement_g, r.correction)
           for r in weight_corrections(rows, adc, stored).collect()}
    same, half = (4000.0, 20.0, 1.0), (2000.0, 10.0, 0.5)
    assert got == {(at(4), 1): same, (at(5), 1): half, (at(6), 2): same, (at(100), 1): same, (at(90_000), 1): same}
    path = str(tmp_path / "store")
    pending = store.compacted(rows).withColumn("correction", F.lit(None).cast("double"))
    replace_partitions(pending, path, ["date"])
    assert len(store.run_restatement(spark, path, adc, stored)) == 2
    assert store.run_restatement(spark, path, adc, stored) == []
    assert spark.read.parquet(path).agg(F.sum("cat_weight_g")).first()[0] == pytest.approx(18_000)
