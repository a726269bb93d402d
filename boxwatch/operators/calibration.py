"""Load-cell calibration: factors from known-mass sessions, and counts converted to grams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxwatch.config import CalibrationRules
from boxwatch.operators import sequence as S

ADC_COLUMNS = ["device_id", "ts", "seq", "counts", "known_mass_g"]


def _saturated(rules: CalibrationRules):
    return F.col("counts").isin(rules.saturated_high, rules.saturated_low)


def _phases(rows: DataFrame, in_phase, name: str) -> DataFrame:
    """Number maximal runs of consecutive rows in the same phase (``in_phase`` gives its value or null)."""
    marked = rows.withColumn("_phase_value", in_phase)
    prev = S.with_previous(marked, ["_phase_value"], out="_pp")
    start = F.col("_phase_value").isNotNull() & (
        F.col("_pp").isNull() | ~F.col("_pp._phase_value").eqNullSafe(F.col("_phase_value")))
    numbered = S.with_running(prev, {name: F.when(start, 1).otherwise(0)})
    return numbered.withColumn(name, F.when(F.col("_phase_value").isNotNull(), F.col(name))).drop("_pp")


def measured_factors(adc: DataFrame, rules: CalibrationRules = CalibrationRules()) -> DataFrame:
    """Counts per gram of every loaded phase against the latest empty phase before it, with its ``first_ts``.

    Phases are runs of one known mass; only the per-phase summary, one row
    per phase, is ordered per device to pair a loaded phase with its zero.
    """
    rows = (S.chunked(adc.select(*ADC_COLUMNS), distinct_on=["seq"]).filter(~_saturated(rules)))
    phased = _phases(rows, F.col("known_mass_g"), "_phase").filter(F.col("_phase").isNotNull())
    phases = (phased.groupBy("device_id", "_phase")
              .agg(F.first("known_mass_g").alias("known_mass_g"),
                   F.min_by("seq", F.struct("ts", "seq")).alias("first_seq"), F.min("ts").alias("first_ts"),
                   F.count(F.lit(1)).alias("samples"), F.avg("counts").alias("_mean")))
    earlier = Window.partitionBy("device_id").orderBy("_phase").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.last(F.when(F.col("known_mass_g") == 0, F.col("_mean")), ignorenulls=True).over(earlier)
    return (phases.withColumn("_zero", zero)
            .filter((F.col("known_mass_g") > 0) & F.col("_zero").isNotNull())
            .select("device_id", "first_seq", "first_ts", "known_mass_g", "samples",
                    ((F.col("_mean") - F.col("_zero")) / F.col("known_mass_g")).alias("factor")))


def calibration_factor(adc: DataFrame, rules: CalibrationRules = CalibrationRules()) -> DataFrame:
    """Calibration factor of every loaded phase, as :func:`measured_factors` finds them."""
    return measured_factors(adc, rules).drop("first_ts")


def calibration_history(calibrations: DataFrame) -> DataFrame:
    """``device_id, ts, _cal``: the factor stored from each instant on; of several at one instant the largest."""
    return (calibrations.groupBy("device_id", F.col("valid_from").alias("ts"))
            .agg(F.max(F.struct("factor", "reverse")).alias("_cal")))


def signed_factor(stored: Column, rules: CalibrationRules = CalibrationRules()) -> Column:
    """The usable factor of a stored calibration, negative for a reversed cell; the default where there is none."""
    factor = stored["factor"]
    usable = F.when(factor.isNull() | F.isnan(factor) | (factor == 0), F.lit(rules.default_factor)).otherwise(factor)
    return F.when(F.coalesce(stored["reverse"], F.lit(False)), -usable).otherwise(usable)


def with_stored_factor(rows: DataFrame, calibrations: DataFrame, ts: str,
                       rules: CalibrationRules = CalibrationRules()) -> DataFrame:
    """Adds ``stored_factor``, in force for the row's device at ``ts``.

    A row takes the last calibration before or at its own instant.
    """
    history = calibration_history(calibrations).withColumnRenamed("_cal", "value")
    return (S.as_of(rows, ts, history, "_in_force")
            .select(*rows.columns, signed_factor(F.col("_in_force"), rules).alias("stored_factor")))


def calibration_drift(adc: DataFrame, calibrations: DataFrame,
                      rules: CalibrationRules = CalibrationRules()) -> DataFrame:
    """How far each measured factor is from the stored one, and what that does to the reference mass's reading."""
    measured = measured_factors(adc, rules).withColumnRenamed("factor", "measured_factor")
    drift = F.col("measured_factor") / F.col("stored_factor") - 1
    return (with_stored_factor(measured, calibrations, "first_ts", rules)
            .select("device_id", "first_seq", "known_mass_g", "measured_factor", "stored_factor", drift.alias("drift"),
                    (F.col("known_mass_g") * drift).alias("error_g")))


def weight_corrections(visits: DataFrame, adc: DataFrame, calibrations: DataFrame,
                       rules: CalibrationRules = CalibrationRules()) -> DataFrame:
    """``visits`` with their weights corrected for scales whose stored factor was off, and the ``correction`` used.

    A weight was counts over the stored factor, so it is multiplied by that
    factor over the one last measured before the visit. Without a usable
    measurement the correction is 1.
    """
    measured = (measured_factors(adc, rules).groupBy("device_id", F.col("first_ts").alias("ts"))
                .agg(F.max_by("factor", "first_seq").alias("value")))
    rows = S.as_of(with_stored_factor(visits, calibrations, "timestamp", rules), "timestamp", measured, "_measured")
    ratio = F.try_divide("stored_factor", "_measured")
    usable = (ratio > 0) & (ratio < float("inf"))
    corrected = rows.withColumn("correction", F.when(usable, ratio).otherwise(F.lit(1.0)))
    return corrected.select(*[(F.col(c) * F.col("correction")).alias(c) if c in ("cat_weight_g", "excrement_g") else c
                              for c in visits.columns if c != "correction"], "correction")


def calibrate_weights(adc: DataFrame, calibrations: DataFrame,
                      rules: CalibrationRules = CalibrationRules()) -> DataFrame:
    """Counts to grams with the zero of the latest empty phase and the factor in force.

    The factor in force is an as-of lookup: calibration rows are merged into
    each device's sample order (before samples of the same instant) and the
    last one seen applies.  Several rows at one instant reduce to the
    largest factor first.
    """
    sat = _saturated(rules)
    rows = (adc.select(*ADC_COLUMNS).dropDuplicates(["device_id", "seq"])
            .withColumn("_kind", F.lit(1)).withColumn("_cal", F.lit(None).cast("struct<factor:double,reverse:boolean>")))
    cals = (calibrations.select("device_id", "valid_from", "factor", "reverse").distinct()
            .groupBy("device_id", "valid_from")
            .agg(F.max(F.struct("factor", "reverse")).alias("_cal"))
            .select("device_id", F.col("valid_from").alias("ts"), F.lit(None).cast("long").alias("seq"),
                    F.lit(None).cast("long").alias("counts"), F.lit(None).cast("double").alias("known_mass_g"),
                    F.lit(0).alias("_kind"), "_cal"))
    order = ("ts", "_kind", "seq")
    merged = S.chunked(rows.unionByName(cals))
    with_cal = S.with_last_value(merged, F.col("_cal"), "_in_force", order=order)
    samples = with_cal.filter(F.col("_kind") == 1)
    empty = F.when(F.col("known_mass_g") == 0, F.lit(0.0))
    phased = _phases(samples, empty, "_empty")
    means = (phased.filter(F.col("_empty").isNotNull())
             .groupBy("device_id", "_empty").agg(F.avg(F.when(~sat, F.col("counts"))).alias("_zero")))
    joined = phased.join(means, ["device_id", "_empty"], "left")
    zeroed = S.with_last_value(joined, F.when(F.col("_empty").isNotNull(), F.struct("_zero")), "_z", order=order)
    factor = F.col("_in_force.factor")
    bad = factor.isNull() | F.isnan(factor) | (factor == 0)
    f = F.when(bad, F.lit(rules.default_factor)).otherwise(factor)
    reverse = F.coalesce(F.col("_in_force.reverse"), F.lit(False))
    grams = F.try_divide(F.col("counts") - F.col("_z._zero"), f)
    return zeroed.select("device_id", "seq", "ts",
                         F.when(sat, F.lit(None)).otherwise(F.when(reverse, -grams).otherwise(grams))
                         .cast("double").alias("grams"))
