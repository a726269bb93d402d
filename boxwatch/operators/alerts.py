"""Rule-based health alerts per roster entity, and the per-site report of them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxwatch.config import AlertRules
from boxwatch.operators.visits import ENTITY, daily_features, of_roster, roster_keys, weight_trend

ALERT_COLUMNS = ["site_id", "entity_id", "level", "value", "threshold"]


def _alert(df: DataFrame, level, value, threshold) -> DataFrame:
    return df.select("site_id", F.col("cat_id").alias("entity_id"),
                     (level if not isinstance(level, str) else F.lit(level)).alias("level"),
                     value.cast("double").alias("value"),
                     (threshold if not isinstance(threshold, (int, float)) else F.lit(float(threshold)))
                     .cast("double").alias("threshold"))


def alert_weight_slope(trend: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """The weight trend falls faster than ``drop_g`` per ``trend_rows`` daily rows."""
    hit = trend.filter(F.col("slope_g_day") < rules.slope_g_per_row)
    return _alert(hit.withColumnRenamed("entity_id", "cat_id"), "warning",
                  F.col("slope_g_day"), rules.slope_g_per_row)


def alert_weight_drop(trend: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """Last minus first of the recent daily weights is below ``drop_g``."""
    hit = trend.filter(F.col("total_change_g") < rules.drop_g)
    return _alert(hit.withColumnRenamed("entity_id", "cat_id"), "warning",
                  F.col("total_change_g"), rules.drop_g)


def alert_deposit(v: DataFrame, roster: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """Mean deposit of the last ``deposit_visits`` visits is too low or too high.

    ``row_number() <= n`` over a descending window becomes a group limit that
    Spark also applies before the shuffle, so only n rows per entity move.
    """
    from pyspark.sql import Window

    newest = Window.partitionBy(*ENTITY).orderBy(
        F.desc("timestamp"), F.desc_nulls_last("exit_ms"), F.desc_nulls_last("excrement_g"))
    n = rules.deposit_visits
    last = (of_roster(v, roster).withColumn("_rn", F.row_number().over(newest))
            .filter(F.col("_rn") <= n)
            .groupBy(*ENTITY)
            .agg(F.count(F.lit(1)).alias("_k"), F.avg("excrement_g").alias("_mean"))
            .filter((F.col("_k") == n) & F.col("_mean").isNotNull()))
    low, high = F.col("_mean") < rules.deposit_low_g, F.col("_mean") > rules.deposit_high_g
    hit = last.filter(low | high)
    return _alert(hit, F.when(low, "low").otherwise("high"), F.col("_mean"),
                  F.when(low, rules.deposit_low_g).otherwise(rules.deposit_high_g))


def alert_frequency(v: DataFrame, roster: DataFrame, yesterday: date | Column,
                    rules: AlertRules = AlertRules(), fill_missing_days: bool = False) -> DataFrame:
    """Visits of the day before ``as_of`` above ``daily_visits_high``.

    A day without visits has no count, so the low rule never fires unless
    ``fill_missing_days`` gives roster entities a zero count.
    """
    counts = (v.filter(F.to_date("timestamp") == F.lit(yesterday))
              .groupBy(*ENTITY).agg(F.count(F.lit(1)).alias("_c")))
    if fill_missing_days:
        counts = (roster_keys(roster).join(counts, ENTITY, "left")
                  .withColumn("_c", F.coalesce(F.col("_c"), F.lit(0))))
    else:
        counts = counts.join(roster_keys(roster), ENTITY, "left_semi")
    high = F.col("_c") > rules.daily_visits_high
    low = F.col("_c") < rules.daily_visits_low
    hit = counts.filter(high | (low if fill_missing_days else F.lit(False)))
    return _alert(hit, F.when(high, "high").otherwise("info"), F.col("_c"),
                  F.when(high, float(rules.daily_visits_high)).otherwise(float(rules.daily_visits_low)))


def alert_long_visit(v: DataFrame, roster: DataFrame, rules: AlertRules = AlertRules()) -> DataFrame:
    """The most recent visit lasted over ``long_visit_s``.

    ``max_by`` on a struct ordering is a plain aggregate, so it combines
    map-side; no entity's rows are gathered in one place.
    """
    order = F.struct("timestamp", "exit_ms", "duration_s")
    latest = (of_roster(v, roster).groupBy(*ENTITY)
              .agg(F.max_by("duration_s", order).alias("_d")))
    hit = latest.filter(F.col("_d") > rules.long_visit_s)
    return _alert(hit, "warning", F.col("_d"), rules.long_visit_s)


def _message(rule: str, name: F.Column) -> F.Column:
    value = F.col("value")
    fmt = {
        "weight_slope": F.format_string("Weight of %s is trending down by %.1f g per day", name, value),
        "weight_drop": F.format_string("Weight of %s changed by %.1f g over the recent daily rows", name, value),
        "deposit": F.format_string("Mean deposit of %s over its last visits is %.1f g (%s)", name, value,
                                   F.col("level")),
        "frequency": F.format_string("%s visited %.0f times yesterday", name, value),
        "long_visit": F.format_string("Latest visit of %s lasted %.0f s", name, value),
    }
    return fmt[rule]


def health_alerts(v: DataFrame, roster: DataFrame, rule_rows: dict[str, DataFrame]) -> DataFrame:
    """All rule alerts with a message, plus one info row for each quiet site.

    A roster site without alerts gets ``no_records`` when it has no window
    visits and ``all_clear`` otherwise.
    """
    names = roster.dropDuplicates(["site_id", "entity_id"]).select("site_id", "entity_id", "name")
    parts = []
    for rule, rows in rule_rows.items():
        named = rows.join(names, ["site_id", "entity_id"], "left")
        who = F.coalesce(F.col("name"), F.format_string("entity %d", F.col("entity_id")))
        parts.append(named.select("site_id", "entity_id", F.lit(rule).alias("rule"), "level", "value",
                                  "threshold", _message(rule, who).alias("msg")))
    fired = parts[0]
    for p in parts[1:]:
        fired = fired.unionByName(p)
    sites = roster.select("site_id").distinct()
    quiet = sites.join(fired.select("site_id"), "site_id", "left_anti")
    active = v.select("site_id").distinct().withColumn("_has", F.lit(True))
    info = (quiet.join(active, "site_id", "left")
            .select("site_id", F.lit(None).cast("int").alias("entity_id"),
                    F.when(F.col("_has"), "all_clear").otherwise("no_records").alias("rule"),
                    F.lit("info").alias("level"), F.lit(None).cast("double").alias("value"),
                    F.lit(None).cast("double").alias("threshold"),
                    F.when(F.col("_has"), F.lit("No health alerts for this household"))
                    .otherwise(F.lit("No visit records in the reporting window")).alias("msg")))
    return fired.unionByName(info)


def rule_alerts(v: DataFrame, roster: DataFrame, yesterday: date | Column,
                rules: AlertRules = AlertRules()) -> dict[str, DataFrame]:
    """The five rule outputs of one report input, keyed by rule name."""
    trend = weight_trend(daily_features(v), roster, rules)
    return {
        "weight_slope": alert_weight_slope(trend, rules),
        "weight_drop": alert_weight_drop(trend, rules),
        "deposit": alert_deposit(v, roster, rules),
        "frequency": alert_frequency(v, roster, yesterday, rules),
        "long_visit": alert_long_visit(v, roster, rules),
    }
