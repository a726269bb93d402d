"""Small hand-built tables for the threshold cases."""

from datetime import datetime, timedelta

T0 = datetime(2025, 9, 20, 12, 0, 0)

VISIT_SCHEMA = ("timestamp timestamp, site_id long, device_id long, cat_id int, cat_name string, method string, "
                "confidence double, duration_s double, cat_weight_g double, excrement_g double, entry_ms long, "
                "exit_ms long")
ROSTER_SCHEMA = "site_id long, entity_id int, name string, reference_g double, tolerance_g double, priority int"
SAMPLE_SCHEMA = "device_id long, ts timestamp, seq long, uptime_ms long, grams double"


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def roster(spark, rows=None):
    rows = rows or [(1, 1, "Miso", 4300.0, 300.0, 1), (1, 2, "Tofu", 4700.0, 300.0, 2)]
    return spark.createDataFrame(rows, ROSTER_SCHEMA)


def visit(ts, cat_id=1, weight=4300.0, deposit=20.0, duration=120.0, site=1, device=10, exit_ms=None,
          name="Miso"):
    return (ts, site, device, cat_id, name, "WEIGHT", 0.85, float(duration), float(weight), float(deposit), 0,
            exit_ms or 1000)


def visits(spark, rows):
    return spark.createDataFrame(rows, VISIT_SCHEMA)


def samples(spark, readings, device=10, step_s=1.0):
    rows = [(device, at(i * step_s), i + 1, i * int(step_s * 1000), None if g is None else float(g))
            for i, g in enumerate(readings)]
    return spark.createDataFrame(rows, SAMPLE_SCHEMA)
