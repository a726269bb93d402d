"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxwatch.session import run_folder
from boxwatch.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, which cuts its lineage."""
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(texts: list, limit: int = 1_000_000):
    """Consecutive slices of about ``limit`` characters; a longer text is a slice of its own."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, texts[start:]
