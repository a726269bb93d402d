"""Serial log lines: tagging, readings, visit records and their rejects.

A device writes ``val:<grams>`` readings, ``visit:{json}`` records,
``tare:ok`` and free-form debug lines.  Lines are tagged after stripping
white space at both ends; the tests are case-sensitive.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxwatch.functions.text import finite_decimal, strip_ws

LOG_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()), T.StructField("line", T.StringType()),
])

# Wire names and types of a visit record, and the value a missing key takes.
VISIT_FIELDS = [
    ("cat", T.StringType(), None),
    ("cat_id", T.IntegerType(), 0),
    ("method", T.StringType(), ""),
    ("conf", T.DoubleType(), 0.0),
    ("duration_s", T.DoubleType(), 0.0),
    ("cat_weight_g", T.DoubleType(), 0.0),
    ("excrement_g", T.DoubleType(), 0.0),
    ("entry_ms", T.LongType(), 0),
    ("exit_ms", T.LongType(), 0),
]
_CORRUPT = "_corrupt"
_PAYLOAD_SCHEMA = T.StructType([T.StructField(n, t) for n, t, _ in VISIT_FIELDS]
                               + [T.StructField(_CORRUPT, T.StringType())])
# Strict JSON, as a standard parser reads it: no single quotes, no comments, no NaN or Infinity.
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false",
                 "allowNonNumericNumbers": "false"}

VISIT_COLUMNS = ["device_id", "seq", "site_id", "ts", "entity_id", "entity_name", "method", "confidence",
                 "duration_s", "weight_g", "deposit_g", "entry_ms", "exit_ms"]


def line_kind(stripped: Column) -> Column:
    """``visit``, ``tare``, ``reading`` or ``other`` for a stripped line."""
    return (F.when(stripped.startswith("visit:"), "visit")
            .when(stripped == "tare:ok", "tare")
            .when(stripped.contains("val:"), "reading")
            .otherwise("other"))


def distinct_lines(logs: DataFrame) -> DataFrame:
    """One row per ``(device_id, seq)``: a re-delivered line counts once."""
    return logs.select("device_id", "ts", "seq", "line").dropDuplicates(["device_id", "seq"])


def tag_lines(logs: DataFrame) -> DataFrame:
    """Distinct lines with the stripped text ``s`` and their ``kind``."""
    s = strip_ws(F.col("line"))
    return distinct_lines(logs).withColumn("s", s).withColumn("kind", line_kind(F.col("s")))


def classify_log_lines(logs: DataFrame) -> DataFrame:
    return tag_lines(logs).select("device_id", "seq", "kind")


def reading_value(line: Column) -> Column:
    """The number after the last ``val:`` of a line, or null when it is not a finite decimal."""
    return F.when(line.contains("val:"), finite_decimal(F.substring_index(line, "val:", -1)))


def parse_readings(logs: DataFrame) -> DataFrame:
    """Readings of every distinct line that holds ``val:`` and a parsable number after it."""
    return (distinct_lines(logs)
            .withColumn("value", reading_value(F.col("line")))
            .filter(F.col("value").isNotNull())
            .select("device_id", "seq", "ts", "value"))


def _payload_ok(payload: Column) -> Column:
    """True when ``payload`` is one complete JSON object whose values have the wire types."""
    parsed = F.from_json(payload, _PAYLOAD_SCHEMA, _JSON_OPTIONS)
    # As the first of two array elements, text after the object changes the count or is a syntax error.
    whole = F.from_json(F.concat(F.lit("["), payload, F.lit(",0]")), T.ArrayType(T.StringType()),
                        {"allowSingleQuotes": "false"})
    # A string field would take any value as text, so its own type is looked up.
    value = F.try_parse_json(payload)
    texts = [F.coalesce(F.schema_of_variant(F.try_variant_get(value, f"$.{name}", "variant")), F.lit("VOID"))
             .isin("STRING", "VOID") for name, kind, _ in VISIT_FIELDS if kind == T.StringType()]
    ok = (strip_ws(payload).startswith("{") & parsed.isNotNull() & parsed[_CORRUPT].isNull()
          & (F.size(whole) == 2))
    return F.coalesce(functools.reduce(Column.__and__, texts, ok), F.lit(False))


def split_visit_lines(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Visit lines parsed into payload structs, and the rejected ones.

    Returns ``(parsed, rejects)``; ``parsed`` has ``device_id, seq, ts, j, keys``.
    """
    visits = (tagged.filter(F.col("kind") == "visit")
              .withColumn("payload", F.expr("substring(s, 7)"))
              .withColumn("_ok", _payload_ok(F.col("payload"))))
    parsed = (visits.filter("_ok")
              .select("device_id", "seq", "ts",
                      F.from_json("payload", _PAYLOAD_SCHEMA, _JSON_OPTIONS).alias("j"),
                      F.json_object_keys("payload").alias("keys")))
    rejects = visits.filter(~F.col("_ok")).select("device_id", "seq", "ts", F.col("line").alias("text"))
    return parsed, rejects


def _field(name: str, default) -> Column:
    """A payload value; a key that is absent takes its default, a JSON null stays null."""
    present = F.array_contains(F.col("keys"), name)
    return F.when(present, F.col("j")[name]).otherwise(F.lit(default))


def visit_rows(parsed: DataFrame, registry: DataFrame, roster: DataFrame) -> DataFrame:
    """Stored visit rows: wire names renamed, defaults applied, site and roster name attached."""
    sites = registry.select("device_id", "site_id").dropDuplicates(["device_id"])
    names = (roster.dropDuplicates(["site_id", "entity_id"])
             .select("site_id", F.col("entity_id").alias("entity_id"), F.col("name").alias("_roster_name")))
    rows = parsed.select(
        "device_id", "seq", F.date_trunc("second", "ts").alias("ts"),
        _field("cat_id", 0).cast("int").alias("entity_id"),
        F.array_contains(F.col("keys"), "cat").alias("_has_cat"), F.col("j")["cat"].alias("_cat"),
        _field("method", "").alias("method"), _field("conf", 0.0).cast("double").alias("confidence"),
        _field("duration_s", 0.0).cast("double").alias("duration_s"),
        _field("cat_weight_g", 0.0).cast("double").alias("weight_g"),
        _field("excrement_g", 0.0).cast("double").alias("deposit_g"),
        _field("entry_ms", 0).cast("long").alias("entry_ms"), _field("exit_ms", 0).cast("long").alias("exit_ms"))
    return (rows.join(sites, "device_id", "left")
            .join(names, ["site_id", "entity_id"], "left")
            .withColumn("entity_name", F.when(F.col("_has_cat"), F.col("_cat"))
                        .otherwise(F.coalesce(F.col("_roster_name"), F.lit("Unknown"))))
            .select(*VISIT_COLUMNS))


def ingest_visits(logs: DataFrame, registry: DataFrame, roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Visit rows and rejected visit lines of a log table."""
    parsed, rejects = split_visit_lines(tag_lines(logs))
    return visit_rows(parsed, registry, roster), rejects


def log_error_summary(logs: DataFrame) -> DataFrame:
    """Per device: line kinds, unparsable visit and reading lines, and re-delivered rows.

    Copies are counted while de-duplicating, so the log is read once.
    """
    lines = (logs.groupBy("device_id", "seq")
             .agg(F.any_value("line").alias("line"), F.count(F.lit(1)).alias("_copies"))
             .withColumn("s", strip_ws(F.col("line"))))
    kind = line_kind(F.col("s"))
    bad_visit = (kind == "visit") & ~_payload_ok(F.expr("substring(s, 7)"))
    bad_reading = (kind == "reading") & reading_value(F.col("line")).isNull()
    return lines.groupBy("device_id").agg(
        F.count_if(kind == "visit").alias("visit_lines"), F.count_if(kind == "tare").alias("tare_lines"),
        F.count_if(kind == "reading").alias("reading_lines"), F.count_if(kind == "other").alias("other_lines"),
        F.count_if(bad_visit).alias("bad_visits"), F.count_if(bad_reading).alias("bad_readings"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated"))
