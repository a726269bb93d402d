"""Motion polls: rising edges, cooldown-debounced capture triggers and photo bursts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwatch.config import MotionRules
from boxwatch.functions.folds import Cooldown
from boxwatch.operators import sequence as S
from boxwatch.operators.ordered import fold

POLL_COLUMNS = ["device_id", "ts", "seq", "level", "manual"]


def distinct_polls(polls: DataFrame) -> DataFrame:
    return S.chunked(polls.select(*POLL_COLUMNS), distinct_on=["seq"])


def with_edges(polls: DataFrame) -> DataFrame:
    """Distinct polls with ``edge``: high now, and low (or nothing) on the previous poll."""
    rows = S.with_previous(distinct_polls(polls), ["level"])
    return rows.withColumn("edge", F.col("level") & (F.col("_prev").isNull() | ~F.col("_prev.level")))


def rising_edges(polls: DataFrame) -> DataFrame:
    """Low-to-high transitions of each device's motion level."""
    return with_edges(polls).filter("edge").select("device_id", "seq", "ts", "manual")


def _accept(candidates: DataFrame, cooldown_s: float, numbered: str) -> DataFrame:
    """Triggers accepted under a cooldown; manual ones always, restarting it.

    A candidate more than a cooldown after the previous candidate is
    accepted whatever came before, so runs split there and fold in parallel.
    """
    cool = int(cooldown_s * 1_000_000)
    prev = S.with_previous(candidates, ["ts"])
    gap = F.unix_micros("ts") - F.unix_micros(F.col("_prev.ts"))
    starts = F.when(F.col("_prev").isNull() | (gap > cool) | F.col("manual"), 1).otherwise(0)
    runs = (S.with_running(prev, {"_run": starts})
            .select("device_id", "_run", "seq", F.unix_micros("ts").alias("_t"), "manual", S.CHUNK))

    def on_row(machine, key, r):
        if machine.step(r["_t"], bool(r["manual"])):
            return {"device_id": r["device_id"], "seq": r["seq"], "_t": r["_t"], "manual": r["manual"],
                    S.CHUNK: r[S.CHUNK]}
        return None

    accepted = fold(runs, ["device_id", "_run"], ["_t", "seq"],
                    f"device_id long, seq long, _t long, manual boolean, {S.CHUNK} long",
                    lambda: Cooldown(cool), on_row)
    accepted = accepted.withColumn("ts", F.timestamp_micros("_t")).repartition("device_id", S.CHUNK)
    return (S.with_running(accepted, {numbered: F.lit(1)})
            .select("device_id", "seq", "ts", "manual", F.col(numbered).cast("long")))


def debounce_level(polls: DataFrame, rules: MotionRules = MotionRules()) -> DataFrame:
    """Level-triggered captures: a high poll at most once per cooldown, numbered per device."""
    high = distinct_polls(polls).filter(F.col("level") | F.col("manual"))
    return _accept(high, rules.level_cooldown_s, "n")


def capture_triggers(polls: DataFrame, rules: MotionRules = MotionRules()) -> DataFrame:
    """Edge-triggered captures with the edge cooldown; a button press is always a trigger."""
    candidates = with_edges(polls).filter(F.col("edge") | F.col("manual")).drop("_prev", "edge")
    return _accept(candidates, rules.edge_cooldown_s, "trigger_no")


def card_photos(cards: DataFrame) -> DataFrame:
    """Finished photos on the cameras' cards, one row per device and path: ``device_id, path, modified``.

    Thumbnails, unfinished writes, notes and empty files are no photos.
    """
    photo = F.regexp_extract("path", "[^/]*$", 0).rlike(r"^img_.*\.jpg$") & (F.col("length") > 0)
    return cards.filter(photo).groupBy("device_id", "path").agg(F.min("modified").alias("modified"))


def burst_photos(triggers: DataFrame, cards: DataFrame, rules: MotionRules = MotionRules()) -> DataFrame:
    """``device_id, trigger_no, path, modified`` of the photos that each trigger's burst saved.

    File times are whole seconds, cut off, so triggers are compared by their
    second. A burst goes on while photos follow its trigger or each other within
    ``burst_pause_s``, however many there are; photos after a longer pause
    without a new trigger are test shots and belong to no burst.
    """
    shots = card_photos(cards).select(
        "device_id", F.col("modified").alias("ts"), F.lit(1).alias("_kind"), "path",
        F.lit(None).cast("long").alias("trigger_no"))
    marks = triggers.select("device_id", F.date_trunc("second", "ts").alias("ts"), F.lit(0).alias("_kind"),
                            F.lit("").alias("path"), "trigger_no")
    order = ("ts", "_kind", "trigger_no", "path")
    merged = S.with_previous(S.chunked(shots.unionByName(marks)), ["ts"], order=order)
    pause = F.unix_seconds("ts") - F.unix_seconds("_prev.ts")
    # Every trigger and every pause starts a run; the run's first event tells whose it is.
    starts = (F.col("_kind") == 0) | F.col("_prev").isNull() | (pause > rules.burst_pause_s)
    owner = S.with_last_value(merged, F.when(starts, F.struct("trigger_no")), "_owner", order=order)
    return (owner.filter((F.col("_kind") == 1) & F.col("_owner.trigger_no").isNotNull())
            .select("device_id", F.col("_owner.trigger_no").alias("trigger_no"), "path", F.col("ts").alias("modified")))


def burst_summary(triggers: DataFrame, cards: DataFrame, rules: MotionRules = MotionRules()) -> DataFrame:
    """Photos each accepted trigger's burst saved, beside the ``burst_frames`` it takes, with running totals.

    ``missing`` and ``extra`` count the photos below and above that number.
    """
    saved = burst_photos(triggers, cards, rules).groupBy("device_id", "trigger_no").agg(
        F.count(F.lit(1)).alias("_shots"))
    frames = F.lit(rules.burst_frames)
    per = (triggers.join(saved, ["device_id", "trigger_no"], "left")
           .withColumn("photos_saved", F.coalesce(F.col("_shots"), F.lit(0)))
           .withColumn(S.CHUNK, S.chunk_of(F.col("ts"))).repartition("device_id", S.CHUNK))
    totals = S.with_running(per, {"photos_total": F.col("photos_saved")}, order=("ts", "seq"))
    return totals.select("device_id", "trigger_no", "seq", "ts", "manual", "photos_saved",
                         frames.alias("frames_per_burst"),
                         F.greatest(frames - F.col("photos_saved"), F.lit(0)).alias("missing"),
                         F.greatest(F.col("photos_saved") - frames, F.lit(0)).alias("extra"),
                         F.col("photos_total").cast("long"))
