"""Reading the fleet's Parquet tables.

Every table is read with ``spark.read.parquet`` so filters and projections
reach the scan.  Timestamps stored without a zone are UTC wall-clock values;
they are cast to ``TIMESTAMP`` so streaming watermarks and date functions
work on them (the session zone is UTC, see :mod:`boxwatch.session`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = (
    "weight_samples", "device_logs", "visit_records", "cam_packets", "motion_polls",
    "tare_events", "load_calibrations", "adc_counts", "device_registry",
    "household_roster", "frame_scores", "photo_files", "card_photos",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def with_utc_timestamps(df: DataFrame) -> DataFrame:
    """Cast zone-less timestamp columns to session-zone (UTC) timestamps."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.col(field.name).cast(T.TimestampType()).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` as a DataFrame with UTC timestamps."""
    return with_utc_timestamps(spark.read.parquet(table_path(folder, name)))

