"""Work on large tables is dealt to more tasks, files and list operations stay few, results stay the same."""

import glob
import re

import numpy as np
import pytest

from boxwatch import session
from boxwatch.config import AnomalyRules
from boxwatch.functions import isoforest
from boxwatch.operators import anomalies
from boxwatch.plans import reports
from boxwatch.plans.store import run_export
from tests.frames import at, roster, visit, visits
from tests.test_plans import plan_of


def test_a_task_sorts_a_quarter_million_rows_at_most(spark):
    assert session.partitions_for(spark.range(3_000_000)) == 12


def test_export_writes_one_file_per_device(spark, tmp_path):
    rows = visits(spark, [visit(at(i), device=i % 3) for i in range(60)]).repartition(5)
    assert run_export(rows, str(tmp_path / "lines")).count() == 60
    assert len(glob.glob(f"{tmp_path}/lines/device_id=*/part-*")) == 3


def test_path_lengths_of_a_whole_forest():
    x = np.random.default_rng(5).normal(size=(90, 3)).round(1)
    trees = [isoforest.grow_tree(x, np.random.default_rng(t), 7) for t in range(6)]

    def walk(row, tree):
        node, depth = 0, 0
        while tree["feature"][node] >= 0:
            below = row[tree["feature"][node]] < tree["threshold"][node]
            node, depth = tree["left" if below else "right"][node], depth + 1
        return depth + isoforest.average_path([tree["size"][node]])[0]

    assert isoforest.path_lengths(x, trees) == pytest.approx(np.array([[walk(r, t) for r in x] for t in trees]))


def test_a_forest_gets_each_visit_once(spark, sf0001):
    assert "explode(filter(" not in plan_of(reports.isolation_anomalies(spark, sf0001))


def test_forests_run_once_for_the_scores_and_their_cut(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows shared parts before it runs
    try:
        plan = plan_of(reports.isolation_anomalies(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"^\(\d+\) FlatMapCoGroupsInPandas", plan, re.M)) == 1


def test_a_small_entity_is_scored_where_its_forest_grows(spark, sf0001):
    plan = plan_of(reports.isolation_anomalies(spark, sf0001))
    grown = re.findall(r"^\(\d+\) FlatMapGroupsInPandas\n.*\n(Arguments: .*)", plan, re.M)
    assert any(re.search(r"\[_rid#\w+, site_id#\w+, cat_id#\w+, score#\w+\]$", found) for found in grown)


def test_a_small_and_a_sampled_entity_score_all_their_rows(spark):
    data = [visit(at(i * 60), cat_id=cat, weight=4300.0 + i % 7, duration=100.0 + i) for cat, n in ((1, 24), (2, 70)) for i in range(n)]
    data += [visit(at(9000), cat_id=cat, weight=9000.0, deposit=500.0, duration=900.0) for cat in (1, 2)]
    rules = AnomalyRules(forest_sample=32, forest_trees=60)
    rows = anomalies.forest_rows(visits(spark, data), roster(spark), rules)
    scores = rows.join(anomalies.forest_scores(rows, rules, bucket_rows=30), ["_rid", "site_id", "cat_id"]).toPandas()
    assert scores.groupby("cat_id").size().to_dict() == {1: 25, 2: 71}
    assert scores.loc[scores.groupby("cat_id")["score"].idxmax(), "cat_weight_g"].tolist() == [9000.0, 9000.0]


def test_trees_that_share_a_table_split_rows_at_their_thresholds():
    x = np.random.default_rng(7).normal(size=(60, 3)).round(1)
    x[4, 1], x[5, 2] = np.nan, np.inf
    table = isoforest.split_table(x)
    for seed in range(20):
        tree = isoforest.grow_tree(x, np.random.default_rng(seed), 6, table)
        assert tree == isoforest.grow_tree(x, np.random.default_rng(seed), 6)
        reached = {0: x}
        for node, feature in enumerate(tree["feature"]):
            rows = reached[node]
            assert len(rows) == tree["size"][node]
            if feature >= 0:
                below = rows[:, feature] < tree["threshold"][node]
                reached[tree["left"][node]], reached[tree["right"][node]] = rows[below], rows[~below]
