"""Jobs over the camera nodes' classifier scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxwatch.operators import identity, photos
from boxwatch.plans.detection import detect_episodes
from boxwatch.session import run_folder
from boxwatch.sources.tables import read_table

TOP_CLASS_SQL = """
WITH f AS (SELECT DISTINCT ON (device_id, seq) * FROM frame_scores),
  e AS (SELECT device_id, seq, generate_subscripts(scores, 1) AS pos, unnest(scores) AS el FROM f),
  v AS (SELECT device_id, seq, el.label AS label, el.value AS value,
               row_number() OVER (PARTITION BY device_id, seq ORDER BY el.value DESC, pos) AS rk
        FROM e WHERE el.value IS NOT NULL),
  t AS (SELECT f.device_id, f.seq, f.ts, v.label AS top_label, v.value AS top_value
        FROM f LEFT JOIN v ON v.device_id = f.device_id AND v.seq = f.seq AND v.rk = 1),
  n AS (SELECT reg.device_id, r.name, min(r.entity_id) AS eid
        FROM (SELECT DISTINCT ON (site_id, entity_id) * FROM household_roster) r
        JOIN device_registry reg ON reg.site_id = r.site_id GROUP BY reg.device_id, r.name)
SELECT t.device_id, t.seq, t.ts, t.top_label, t.top_value, coalesce(n.eid, 0) AS entity_id,
       t.top_value >= 0.6 AS certain
FROM t LEFT JOIN n ON n.device_id = t.device_id AND n.name = t.top_label"""


def sort_card_photos(spark: SparkSession, folder: str) -> DataFrame:
    """The photos on the cameras' memory cards, labelled by the animal on the scale."""
    return photos.sort_card_photos(read_table(spark, folder, "card_photos"), detect_episodes(spark, folder),
                                   read_table(spark, folder, "device_registry"),
                                   read_table(spark, folder, "household_roster"))


def camera_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Why the camera did not name the animal, as counts and shares of each device's visits."""
    # The episodes are used twice; they are stored so that the detector runs once.
    path, found = run_folder(spark, "camera_misses"), detect_episodes(spark, folder)
    found.write.parquet(path)
    return photos.camera_misses(spark.read.schema(found.schema).parquet(path), read_table(spark, folder, "cam_packets"),
                                read_table(spark, folder, "motion_polls"))


def top_class(spark: SparkSession, folder: str) -> DataFrame:
    """Each frame's top classifier label mapped to a roster entity of its device's site."""
    return identity.top_class(read_table(spark, folder, "frame_scores"), read_table(spark, folder, "device_registry"),
                              read_table(spark, folder, "household_roster"))
