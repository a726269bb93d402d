"""Visit detection jobs: episodes from samples, fused visits, and the stored visit table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwatch.operators import detection
from boxwatch.session import run_folder
from boxwatch.sources.sinks import has_snapshot, read_snapshot, write_snapshot
from boxwatch.sources.tables import read_table


def detect_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Visit episodes and false alarms of each device, from its samples and tares."""
    return detection.detect_episodes(read_table(spark, folder, "weight_samples"),
                                     read_table(spark, folder, "tare_events"))


def fuse_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Detected visits with their camera packet, measures, fused identity and name."""
    return detection.fuse_visits(detect_episodes(spark, folder), read_table(spark, folder, "cam_packets"),
                                 read_table(spark, folder, "device_registry"),
                                 read_table(spark, folder, "household_roster"))


def run_detection(samples: DataFrame, tares: DataFrame, packets: DataFrame, registry: DataFrame,
                  roster: DataFrame, out: str) -> dict[str, str]:
    """Detect, fuse and store visits under ``out``.

    Episodes are computed once and persisted. Each table is a new snapshot by
    entry date: days that have samples are replaced, also by nothing, and the
    visits of all other days stay. So a rerun of a day leaves no old visit.
    """
    spark = samples.sparkSession
    days = samples.select(F.to_date("ts").alias("date")).distinct()
    episodes = detection.detect_episodes(samples, tares).persist()
    try:
        visits = detection.fuse_visits(episodes, packets, registry, roster)
        paths = {"visits": os.path.join(out, "visits"), "false_alarms": os.path.join(out, "false_alarms")}
        alarms = episodes.filter(F.col("outcome") == "false_alarm")
        for name, rows in (("visits", visits), ("false_alarms", alarms)):
            rows = rows.withColumn("date", F.to_date("entry_ts"))
            if has_snapshot(spark, paths[name]):
                rows = rows.unionByName(read_snapshot(spark, paths[name]).join(days, "date", "left_anti"))
            write_snapshot(rows, paths[name], ["date"])
    finally:
        episodes.unpersist()
    return paths


def detect_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Stored visit rows detected from samples, tares and camera packets."""
    out = run_folder(spark, "detect_visits")
    paths = run_detection(*(read_table(spark, folder, t) for t in
                            ("weight_samples", "tare_events", "cam_packets", "device_registry", "household_roster")),
                          out)
    return read_snapshot(spark, paths["visits"]).select(*detection.VISIT_COLUMNS)
