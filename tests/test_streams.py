"""Streams equal their batch jobs whatever the micro-batch cuts, and survive a restart."""

import os
import tempfile
from datetime import date, datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F
from boxwatch.operators import  visits
from boxwatch.streaming import daily


def _cut(spark, df, folder, parts, order):
    """Write ``df`` as ``parts`` files in a folder, one per slice of ``order``, oldest slice first."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _dirs():
    base = tempfile.mkdtemp(prefix="stream-test-")
    return base, os.path.join(base, "src"), os.path.join(base, "out")


def _late(spark, df, folder):
    """Files in shuffled order, with some rows sent twice and most of one device's rows in the last file."""
    one = df.agg(F.min("device_id")).first()[0]
    held = (F.col("device_id") == one) & (F.col("seq") % 5 > 0)
    rest = df.where(~held)
    _cut(spark, rest.unionByName(rest.where("seq % 7 = 0")), folder, 2, F.xxhash64("seq", F.rand(3)))
    last = os.path.join(os.path.dirname(folder), "held-" + os.path.basename(folder))
    df.where(held).coalesce(1).write.parquet(last)
    return last


def _deliver(last, folder):
    for name in os.listdir(last):
        if name.endswith(".parquet"):
            os.link(os.path.join(last, name), os.path.join(folder, name))


def test_reports_due():
    day = [date(2025, 9, 1) + timedelta(days=i) for i in range(40)]
    assert daily.due_reports((None, None), (day[0], day[2]), [day[0], day[2]]) == day[:2]
    # A gap without visits is reported too, and the newest day stays open.
    assert daily.due_reports((day[0], day[2]), (day[0], day[30]), [day[30]]) == day[2:30]
    # A late visit renews the 14 reports that cover it.
    assert daily.due_reports((day[0], day[30]), (day[0], day[30]), [day[5]]) == day[5:19]
