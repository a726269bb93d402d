"""Spark session defaults and the shared work folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution with
# skew-join splitting and runtime (size-checked) broadcast conversion.
# Partition coalescing stays off: it merges the small shuffles in front of
# the Python stages (folds, forests, image decoding) into one partition and
# runs them serially; size spark.sql.shuffle.partitions to the cluster.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "boxwatch", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh private folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="boxwatch-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the work root."""
    return os.path.join(work_root(spark), job, uuid.uuid4().hex)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Operators that run Python code on executors call this; it zips the
    installed package on the driver and registers it with ``addPyFile``,
    as ``--py-files`` would.
    """
    import shutil

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="boxwatch-py-")
    archive = shutil.make_archive(os.path.join(staging, "boxwatch"), "zip", os.path.dirname(package),
                                  os.path.basename(package))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


# Rows of the device feeds that one task sorts; all sorts of a task together take about 400 MB.
TASK_ROWS = 250_000


def partitions_for(rows: DataFrame) -> int:
    """Partition count for sorting ``rows``: the session's, or more where tasks would exceed ``TASK_ROWS`` rows.

    This counts ``rows``, so it should be a table or little more.
    """
    return max(python_partitions(rows.sparkSession), -(-rows.count() // TASK_ROWS))


def python_partitions(spark: SparkSession) -> int:
    """Partition count for stages that run Python per group or per row.

    The session's shuffle partition count is used as given: adaptive
    execution would otherwise merge small shuffles into one or two
    partitions and run the Python work serially.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
