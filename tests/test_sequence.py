"""The chunked ordered primitives against plain per-device computations, with tiny chunks and blocks."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxwatch.operators import sequence as S


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    data = []
    for device in (1, 2, 3):
        n = 40 if device < 3 else 3
        ts = np.sort(rng.integers(0, 200, size=n))  # repeated instants, gaps of any size
        for seq, t in enumerate(ts):
            value = None if rng.random() < 0.2 else float(rng.integers(0, 100))
            data.append((device, datetime(2025, 9, 1) + timedelta(seconds=int(t)), seq, value))
    return spark.createDataFrame(data, "device_id long, ts timestamp, seq long, v double")


@pytest.mark.parametrize("chunk_s", [1, 7, 3600])
def test_previous_running_last_and_rolling(spark, rows, chunk_s):
    df = S.chunked(rows, chunk_s=chunk_s)
    out = S.with_previous(df, ["seq"])
    out = S.with_running(out, {"cnt": F.lit(1), "sv": F.coalesce(F.col("v"), F.lit(0.0))},
                         maxes={"mx": F.col("v")}, exclusive_maxes=True)
    out = S.with_last_value(out, F.col("v"), "last_v")
    out = S.with_last_value(out, F.col("v"), "next_v", reverse=True)
    out = S.rolling_rows(out.withColumn("_idx", F.col("cnt") - 1), 4, {"r4": F.sum(F.coalesce("v", F.lit(0.0)))},
                         block_rows=5)
    got = {(r.device_id, r.seq): r for r in out.collect()}
    pdf = rows.toPandas().sort_values(["device_id", "ts", "seq"])
    for device, part in pdf.groupby("device_id"):
        seqs, vals = part["seq"].tolist(), part["v"].tolist()
        for i, seq in enumerate(seqs):
            r = got[(device, seq)]
            prior = [x for x in vals[:i] if x == x and x is not None]
            later = [x for x in vals[i:] if x == x and x is not None]
            upto = [x for x in vals[:i + 1] if x == x and x is not None]
            assert (r._prev.seq if r._prev else None) == (seqs[i - 1] if i else None)
            assert r.cnt == i + 1
            assert r.sv == pytest.approx(sum(upto))
            assert r.mx == (max(prior) if prior else None)
            assert r.last_v == (upto[-1] if upto else None)
            assert r.next_v == (later[0] if later else None)
            window = [x if x == x and x is not None else 0.0 for x in vals[max(0, i - 3):i + 1]]
            assert r.r4 == pytest.approx(sum(window))
