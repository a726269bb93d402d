"""Writing tables: appends, per-day replacement and atomically swapped snapshots."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CURRENT = "CURRENT"


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows in the DataFrame's column order."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df`` (a rerun of a day replaces that day)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def write_snapshot(df: DataFrame, target: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of ``target`` and make it current in one rename.

    The data goes to ``target/snapshots/<id>``; then a pointer file with the
    snapshot's name and columns is written beside it and renamed over ``target/CURRENT``.
    Readers of :func:`read_snapshot` see the old or the new snapshot, never a
    partial one, and a rerun simply publishes an equal snapshot.
    """
    spark = df.sparkSession
    snap = uuid.uuid4().hex
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{target}/snapshots/{snap}")
    fs, _, jvm = _hadoop_fs(spark, target)
    staged = jvm.org.apache.hadoop.fs.Path(f"{target}/_{CURRENT}.{snap}")
    out = fs.create(staged, False)
    out.write(bytearray(f"{snap}\n{df.schema.json()}\n".encode()))
    out.close()
    current = jvm.org.apache.hadoop.fs.Path(f"{target}/{CURRENT}")
    # rename with OVERWRITE replaces the pointer atomically where the store supports it
    rename = jvm.org.apache.hadoop.fs.FileContext.getFileContext(spark.sparkContext._jsc.hadoopConfiguration())
    opts = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    arr = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    arr[0] = opts
    rename.rename(fs.makeQualified(staged), fs.makeQualified(current), arr)
    return snap


def has_snapshot(spark: SparkSession, target: str) -> bool:
    fs, path, _ = _hadoop_fs(spark, f"{target}/{CURRENT}")
    return fs.exists(path)


def read_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The current snapshot of a table written by :func:`write_snapshot`; one without rows keeps its columns."""
    fs, pointer, jvm = _hadoop_fs(spark, f"{target}/{CURRENT}")
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(pointer), "UTF-8"))
    snap, schema = reader.readLine(), reader.readLine()
    reader.close()
    return spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(f"{target}/snapshots/{snap}")
