"""Serial logs kept as text files, and the visit store kept as CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxwatch.sources.logs import LOG_SCHEMA, VISIT_COLUMNS

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

VISIT_CSV_SCHEMA = T.StructType([
    T.StructField(name, {"ts": T.TimestampType(), "entity_id": T.IntegerType()}.get(
        name, T.StringType() if name in ("entity_name", "method") else
        T.DoubleType() if name in ("confidence", "duration_s", "weight_g", "deposit_g") else T.LongType()))
    for name in VISIT_COLUMNS])
_TEXTS = [f.name for f in VISIT_CSV_SCHEMA if f.dataType == T.StringType()]
# Every text is quoted, quotes inside are doubled, and only line breaks are written as codes, so a row is a line.
_CSV = {"header": "true", "quoteAll": "true", "escape": '"', "timestampFormat": TIME_FORMAT,
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_CODES = [("%", "%25"), ("\n", "%0A"), ("\r", "%0D"), ("\0", "%00")]


def write_archive(logs: DataFrame, path: str) -> None:
    """Append log rows to a text archive, one tab-separated line each: device, time, number, line.

    Line breaks inside a line become spaces.
    """
    line = F.translate("line", "\r\n", "  ")
    logs.select(F.concat_ws("\t", "device_id", F.date_format("ts", TIME_FORMAT), "seq", line)).write.mode("append").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Log rows of text files that :func:`write_archive` wrote."""
    part = F.split("value", "\t", 4)
    return spark.read.text(path).select(
        part[0].cast("long").alias("device_id"), F.to_timestamp(part[1], TIME_FORMAT).alias("ts"),
        part[2].cast("long").alias("seq"), part[3].alias("line")).to(LOG_SCHEMA)


def _encoded(text: Column) -> Column:
    for plain, code in _CODES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def _decoded(text: Column) -> Column:
    for plain, code in reversed(_CODES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def append_visit_csv(visits: DataFrame, path: str) -> None:
    """Append visits to the CSV store in its fixed column order, each file under a header."""
    rows = visits.select(*[_encoded(F.col(c)).alias(c) if c in _TEXTS else F.col(c) for c in VISIT_COLUMNS])
    rows.write.mode("append").options(**_CSV).csv(path)


def read_visit_csv(spark: SparkSession, path: str) -> DataFrame:
    """The visits of a CSV store, none if it does not exist yet. Text is as it was written; empty text is null."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], VISIT_CSV_SCHEMA)
    rows = spark.read.schema(VISIT_CSV_SCHEMA).options(**_CSV).csv(path)
    return rows.select(*[F.nullif(_decoded(F.col(c)), F.lit("")).alias(c) if c in _TEXTS else F.col(c)
                         for c in VISIT_COLUMNS])
