"""Continuous ingestion of visit lines from the serial log stream into the visit table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwatch.functions.text import strip_ws
from boxwatch.session import run_folder
from boxwatch.sources import logs as L
from boxwatch.sources.tables import read_table
from boxwatch.streaming.common import checkpoint, run_until_done, table_glob, table_stream


def visit_lines(log_stream: DataFrame) -> DataFrame:
    """Visit lines of a log stream, each ``(device_id, seq)`` once.

    Only visit lines are de-duplicated, so the streaming state holds one key
    per visit line, not per log line.
    """
    s = strip_ws(F.col("line"))
    return (log_stream.select("device_id", "ts", "seq", "line")
            .withColumn("s", s).withColumn("kind", L.line_kind(F.col("s")))
            .filter(F.col("kind") == "visit")
            .dropDuplicates(["device_id", "seq"]))


def start_visit_ingest(log_stream: DataFrame, registry: DataFrame, roster: DataFrame, visits_path: str,
                       rejects_path: str, checkpoint_path: str, run=run_until_done):
    """Parse visit lines into the visits file sink and rejected lines into the quarantine sink.

    Each micro-batch writes both outputs under a folder named by its batch
    id, replacing it if the batch is replayed after a failure, so a restart
    from the checkpoint neither loses nor repeats rows.
    """
    lines = visit_lines(log_stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            parsed, rejects = L.split_visit_lines(batch)
            visits = L.visit_rows(parsed, registry, roster).select(*L.VISIT_COLUMNS)
            visits.write.mode("overwrite").parquet(os.path.join(visits_path, f"batch={batch_id}"))
            rejects.write.mode("overwrite").parquet(os.path.join(rejects_path, f"batch={batch_id}"))
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    return run(writer)


def stream_visit_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Visit rows ingested continuously from the serial log stream (run here until the input is used up)."""
    out = run_folder(spark, "stream_visit_ingest")
    visits, rejects = os.path.join(out, "visits"), os.path.join(out, "rejects")
    start_visit_ingest(table_stream(spark, table_glob(folder, "device_logs")),
                       read_table(spark, folder, "device_registry"), read_table(spark, folder, "household_roster"),
                       visits, rejects, checkpoint(out, "ingest"))
    return spark.read.parquet(visits).select(*L.VISIT_COLUMNS)
