"""What the cameras contributed: photos sorted by the animal on the scale, and why a visit got no name from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxwatch.config import DetectorRules, MotionRules
from boxwatch.operators import sequence as S
from boxwatch.operators.detection import attach_packets
from boxwatch.operators.identity import roster_bands
from boxwatch.operators.motion import card_photos


def sort_card_photos(cards: DataFrame, episodes: DataFrame, registry: DataFrame, roster: DataFrame,
                     rules: DetectorRules = DetectorRules(), motion: MotionRules = MotionRules()) -> DataFrame:
    """Every photo on the memory cards with its visit and the one animal whose weight band fits, as a ``label``.

    A photo belongs to the earliest visit of its device that was not over and had
    begun, or began within the trigger's cooldown. File times are whole seconds.
    The camera's own verdicts are not used, so a classifier trained on the labels
    does not learn from itself. Photos without a visit stay, with nulls.
    """
    visits = (episodes.filter("outcome = 'visit'")
              .select("device_id", F.col("exit_ts").alias("ts"),
                      F.struct("entry_ts", (F.col("peak_g") - F.col("after_g")).alias("weight_g")).alias("value")))
    # Visits of a device follow each other, so the first to end at or after the photo is the earliest that can fit.
    found = S.as_of(card_photos(cards), "modified", visits, "_visit", reverse=True)
    lead = F.make_dt_interval(secs=F.lit(motion.edge_cooldown_s))
    begun = F.date_trunc("second", "_visit.entry_ts") - lead <= F.col("modified")
    sites = registry.select("device_id", "site_id").dropDuplicates(["device_id"])
    fits = F.filter(F.coalesce("bands", F.array()),
                    lambda b: F.round(F.abs(F.col("_visit.weight_g") - b["ref"]), 3) <= b["tol"])
    only = F.when(F.size("_fits") == 1, F.get("_fits", F.lit(0)))
    return (found.withColumn("_visit", F.when(begun, F.col("_visit")))
            .join(sites, "device_id", "left").join(roster_bands(roster, rules), "site_id", "left")
            .withColumn("_fits", fits)
            .select("device_id", "path", "modified", "_visit.entry_ts", "_visit.weight_g",
                    only["entity_id"].alias("entity_id"), only["name"].alias("label")))


def camera_misses(episodes: DataFrame, packets: DataFrame, polls: DataFrame,
                  rules: DetectorRules = DetectorRules()) -> DataFrame:
    """Per device, its visits by what the camera made of them: ``device_id, outcome, visits, share``.

    ``named``, ``unsure`` (too little confidence) and ``unknown`` visits used a
    camera packet. Of the others, ``late`` ones had a packet between confirmation
    and exit, ``no_packet`` ones had motion shortly before confirmation, and
    ``no_motion`` ones had neither.
    """
    visits = attach_packets(episodes.filter("outcome = 'visit'"), packets, rules)

    def latest(events):
        return events.select("device_id", "ts", F.col("ts").alias("value")).distinct()

    seen = S.as_of(visits, "exit_ts", latest(packets), "_packet_ts")
    seen = S.as_of(seen, "confirm_ts", latest(polls.filter("level")), "_motion_ts")
    used, entity = F.col("packet").isNotNull(), F.col("packet.entity_id")
    since = F.col("confirm_ts") - F.make_dt_interval(secs=F.lit(rules.packet_ttl_s))
    outcome = (F.when(used & (entity != 0) & (F.col("packet.confidence") >= rules.cam_min_conf), "named")
               .when(used & (entity != 0), "unsure").when(used, "unknown")
               .when(F.col("_packet_ts") > F.col("confirm_ts"), "late")
               .when(F.col("_motion_ts") > since, "no_packet").otherwise("no_motion"))
    counts = seen.groupBy("device_id", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("visits"))
    total = F.sum("visits").over(Window.partitionBy("device_id"))
    return counts.select("device_id", "outcome", "visits", (F.col("visits") / total).alias("share"))
