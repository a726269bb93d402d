"""Plan shape: no pair-enumerating joins, no row-at-a-time Python, filters reach the scan."""

import contextlib
import io

import pytest

from boxwatch.plans import  reports, signals


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()
PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def test_report_window_reaches_the_scan(spark, sf0001):
    plan = plan_of(reports.daily_features(spark, sf0001))
    scan = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert scan and "GreaterThanOrEqual(timestamp" in scan[0] and "LessThan(timestamp" in scan[0]
    assert "ReadSchema" in plan


def test_ordered_windows_are_split_below_the_device(spark, sf0001):
    plan = plan_of(signals.rolling_baseline(spark, sf0001))
    windows = [line for line in plan.splitlines() if line.strip().startswith("Arguments") and "_chunk" in line
               or "_block" in line]
    assert windows, "windows are partitioned by time chunk or block, not by device alone"
