"""Per-entity anomaly detectors over the report window: z-scores and an isolation forest."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxwatch.config import AnomalyRules
from boxwatch.functions import isoforest
from boxwatch.operators.visits import ENTITY, of_roster
from boxwatch.session import python_partitions, ship_package

FEATURES = ["cat_weight_g", "excrement_g", "duration_s"]


def zscore_scores(v: DataFrame, roster: DataFrame, rules: AnomalyRules = AnomalyRules()) -> DataFrame:
    """Window rows of eligible roster entities with ``max_z``, the largest |z| of the features.

    An entity is eligible with at least ``z_min_rows`` rows (counted before
    rows with a missing feature are dropped).  Means and population standard
    deviations come from one grouped aggregate, which combines map-side, and
    are joined back; a constant feature gives z = 0.
    """
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    rows = of_roster(v, roster).withColumn("_complete", complete)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in FEATURES:
        kept = F.when(F.col("_complete"), F.col(c))
        aggs += [F.avg(kept).alias(f"_mean_{c}"), F.stddev_pop(kept).alias(f"_std_{c}")]
    stats = rows.groupBy(*ENTITY).agg(*aggs).filter(F.col("_n") >= rules.z_min_rows)
    scored = rows.filter("_complete").join(stats, ENTITY, "inner")
    zs = []
    for c in FEATURES:
        std = F.col(f"_std_{c}")
        zs.append(F.abs(F.when(std == 0, F.lit(0.0))
                        .otherwise(F.try_divide(F.col(c) - F.col(f"_mean_{c}"), std))))
    return scored.withColumn("max_z", F.greatest(*zs)).drop(
        "_complete", "_n", *[f"_{k}_{c}" for c in FEATURES for k in ("mean", "std")])


def zscore_anomalies(v: DataFrame, roster: DataFrame, rules: AnomalyRules = AnomalyRules()) -> DataFrame:
    """Window rows with ``max_z`` above the threshold, with their stored values."""
    return (zscore_scores(v, roster, rules)
            .filter(F.col("max_z") > rules.z_threshold)
            .select("timestamp", "site_id", "device_id", "cat_id", *FEATURES, "max_z"))


FOREST_FEATURES = [*FEATURES, "hour_of_day"]
_TREE_SCHEMA = ("site_id long, cat_id int, tree int, sample_size int, feature array<int>, "
                "threshold array<double>, left array<int>, right array<int>, size array<int>")
# Without nulls the optimiser adds no null filters, which would keep the uses of the scores from sharing one run.
_SCORE_SCHEMA = "_rid long NOT NULL, site_id long NOT NULL, cat_id int NOT NULL, score double NOT NULL"


def _grow_tree(rules: AnomalyRules, pdf: pd.DataFrame, tree: int, x: np.ndarray, table: list | None = None) -> dict:
    seed = isoforest.tree_seed(rules.forest_seed, int(pdf["site_id"].iloc[0]), int(pdf["cat_id"].iloc[0]), tree)
    return isoforest.grow_tree(x, np.random.default_rng(seed), isoforest.max_depth(len(x)), table)


def _grow(rules: AnomalyRules):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        x, tree = pdf[FOREST_FEATURES].to_numpy(dtype=float), np.concatenate(pdf["trees"].to_list())
        row = np.repeat(np.arange(len(pdf)), pdf["trees"].map(len))[np.argsort(tree, kind="stable")]
        trees, first = np.unique(np.sort(tree), return_index=True)
        return pd.DataFrame([{"site_id": pdf["site_id"].iloc[0], "cat_id": pdf["cat_id"].iloc[0], "tree": tree,
                              "sample_size": len(rows), **_grow_tree(rules, pdf, tree, x[rows])}
                             for tree, rows in zip(trees.tolist(), np.split(row, first[1:]))])
    return grow


def _scored(rows: pd.DataFrame, forest: list[dict], sample_size: int) -> pd.DataFrame:
    x = rows[FOREST_FEATURES].to_numpy(dtype=float)
    return rows[["_rid", "site_id", "cat_id"]].assign(score=isoforest.anomaly_scores(x, forest, sample_size))


def _grow_and_score(rules: AnomalyRules):
    def score(rows: pd.DataFrame) -> pd.DataFrame:
        x = rows[FOREST_FEATURES].to_numpy(dtype=float)
        table = isoforest.split_table(x)
        return _scored(rows, [_grow_tree(rules, rows, t, x, table) for t in range(rules.forest_trees)], len(rows))
    return score


def _score(rows: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
    if rows.empty:
        return rows.assign(score=[])[["_rid", "site_id", "cat_id", "score"]]
    return _scored(rows, trees.to_dict("records"), int(trees["sample_size"].max()))


def forest_rows(v: DataFrame, roster: DataFrame, rules: AnomalyRules = AnomalyRules()) -> DataFrame:
    """Complete rows of eligible roster entities, with a row id ``_rid`` and the entity's row count ``_n``.

    Eligible entities have at least ``forest_min_rows`` rows once rows with
    a missing feature are dropped.
    """
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    rows = (of_roster(v, roster).filter(complete)
            .withColumn("hour_of_day", F.hour("timestamp").cast("double"))
            .withColumn("_rid", F.xxhash64(*v.columns)))
    sizes = (rows.groupBy(*ENTITY).agg(F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") >= rules.forest_min_rows))
    return rows.join(sizes, ENTITY)


def _sampled_scores(rows: DataFrame, rules: AnomalyRules, bucket_rows: int) -> DataFrame:
    """Scores of entities with more rows than a tree samples.

    Training never gathers an entity: each tree samples about ``forest_sample``
    of its rows by a seeded hash, so one task grows an entity's forest from about
    ``trees * forest_sample`` rows, however many visits it has.  Scoring
    cogroups bounded buckets of an entity's rows with that entity's forest.
    """
    parts = python_partitions(rows.sparkSession)
    # Tree t takes a row when a hash of (seed, t, row) falls under psi / n.
    keep, scale = F.lit(float(rules.forest_sample)) / F.col("_n"), 1 << 30
    members = (rows.withColumn("trees", F.filter(
                   F.sequence(F.lit(0), F.lit(rules.forest_trees - 1)),
                   lambda t: F.pmod(F.xxhash64(F.lit(rules.forest_seed), t, F.col("_rid")), F.lit(scale))
                   < keep * scale))
               .filter(F.size("trees") > 0)
               .select(*ENTITY, "trees", *FOREST_FEATURES)
               .repartition(parts, *ENTITY))
    # One call grows all trees of an entity from its bounded sample, in which a row comes once with its trees.
    trees = members.groupBy(*ENTITY).applyInPandas(_grow(rules), _TREE_SCHEMA)
    buckets = F.ceil(F.col("_n") / bucket_rows)
    tree_copies = (trees.join(rows.select(*ENTITY, buckets.alias("_b")).distinct(), ENTITY)
                   .withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.col("_b") - 1))).drop("_b"))
    return (rows.select("_rid", *ENTITY, F.pmod("_rid", buckets).alias("_bucket"), *FOREST_FEATURES)
            .repartition(parts, *ENTITY, "_bucket").groupBy(*ENTITY, "_bucket")
            .cogroup(tree_copies.repartition(parts, *ENTITY, "_bucket").groupBy(*ENTITY, "_bucket"))
            .applyInPandas(_score, _SCORE_SCHEMA))


def forest_scores(rows: DataFrame, rules: AnomalyRules = AnomalyRules(), bucket_rows: int = 20_000) -> DataFrame:
    """``_rid, site_id, cat_id, score``: the isolation-forest anomaly score of each of the :func:`forest_rows`.

    All trees of a small entity learn from all its rows, so it is scored where its
    forest grows, and no tree leaves the task.  Trees are seeded per entity and
    tree, so results are reproducible; they follow the published algorithm, not
    any one library's random stream.
    """
    ship_package(rows.sparkSession)
    parts, small = python_partitions(rows.sparkSession), F.col("_n") <= rules.forest_sample
    whole = (rows.filter(small).select("_rid", *ENTITY, *FOREST_FEATURES).repartition(parts, *ENTITY)
             .groupBy(*ENTITY).applyInPandas(_grow_and_score(rules), _SCORE_SCHEMA))
    # Dealt out once more, so that several uses of the scores share one run of the forests.
    return whole.unionByName(_sampled_scores(rows.filter(~small), rules, bucket_rows)).repartition(parts, "_rid", *ENTITY)


def isolation_anomalies(v: DataFrame, roster: DataFrame, rules: AnomalyRules = AnomalyRules()) -> DataFrame:
    """Rows whose forest score is above their entity's ``1 - contamination`` score quantile."""
    rows = forest_rows(v, roster, rules)
    scores = forest_scores(rows, rules)
    cut = (scores.groupBy(*ENTITY)
           .agg(F.percentile_approx("score", 1.0 - rules.forest_contamination, 10000).alias("_cut")))
    flagged = scores.join(cut, ENTITY).filter(F.col("score") > F.col("_cut"))
    return (rows.join(flagged, ["_rid", *ENTITY])
            .select("timestamp", "site_id", "device_id", "cat_id", *FEATURES, "hour_of_day", "score"))


def merge_anomalies(z_rows: DataFrame, forest_rows: DataFrame) -> DataFrame:
    """Both detectors' rows, one per entity and timestamp; the z-score row wins.

    Keyed on the entity as well as the time, so two entities flagged in the
    same second both stay.
    """
    z = z_rows.select("timestamp", "site_id", "device_id", "cat_id", *FEATURES,
                      F.lit("zscore").alias("detector"), F.col("max_z").alias("score"), F.lit(0).alias("_p"))
    f = forest_rows.select("timestamp", "site_id", "device_id", "cat_id", *FEATURES,
                           F.lit("isolation_forest").alias("detector"), "score", F.lit(1).alias("_p"))
    first = Window.partitionBy(*ENTITY, "timestamp").orderBy("_p", F.desc("score"), "device_id")
    return (z.unionByName(f).withColumn("_rn", F.row_number().over(first))
            .filter(F.col("_rn") == 1).drop("_rn", "_p"))
