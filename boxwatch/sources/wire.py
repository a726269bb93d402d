"""The weight node's wire format for visit records: ``visit:{json}`` text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _number(col: str, decimals: int) -> Column:
    """A measure with fixed decimals; null and NaN are written as 0."""
    value = F.coalesce(F.nanvl(F.col(col), F.lit(0.0)), F.lit(0.0))
    return F.format_string(f"%.{decimals}f", value)


def visit_line(df: DataFrame) -> Column:
    """``visit:`` and the record as JSON, keys in wire order, no spaces.

    The string fields go through ``to_json`` so they are escaped as JSON;
    the measures are formatted to the wire's fixed decimals.
    """
    head = F.to_json(F.struct(
        F.coalesce(F.col("cat_name"), F.lit("Unknown")).alias("cat"),
        F.coalesce(F.col("cat_id"), F.lit(0)).alias("cat_id"),
        F.coalesce(F.col("method"), F.lit("")).alias("method")))
    tail = F.concat(
        F.lit(',"conf":'), _number("confidence", 2),
        F.lit(',"duration_s":'), _number("duration_s", 1),
        F.lit(',"cat_weight_g":'), _number("cat_weight_g", 1),
        F.lit(',"excrement_g":'), _number("excrement_g", 1),
        F.lit(',"entry_ms":'), F.coalesce(F.col("entry_ms"), F.lit(0)).cast("string"),
        F.lit(',"exit_ms":'), F.coalesce(F.col("exit_ms"), F.lit(0)).cast("string"), F.lit("}"))
    return F.concat(F.lit("visit:"), F.regexp_replace(head, "}$", ""), tail)


def wire_lines(visits: DataFrame) -> DataFrame:
    """One wire line per distinct stored visit row."""
    rows = visits.distinct()
    return rows.select("device_id", "timestamp", visit_line(rows).alias("line"))
