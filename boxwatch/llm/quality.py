"""Quality filter by importance resampling: target text against raw text."""

from __future__ import annotations

import re
import zlib
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxwatch.llm.common import written
from boxwatch.session import ship_package

TOKENS = re.compile(r"\w+|[^\w\s]+")
BUCKET_BITS = 18
PRIOR = 3.0
TEMPERATURE = 0.01
CACHED_WORDS = 500_000
LABELLED_ROWS = 30_000


class Features:
    """Hashed words, punctuation runs and pairs of them; a token repeated at once is one pair of its own."""

    def __init__(self):
        self._known: dict[str, int] = {}

    def __call__(self, text: str) -> np.ndarray:
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        tokens, known = TOKENS.findall(text.lower()), self._known
        for token in {w for w in tokens if w not in known}:
            known[token] = zlib.crc32(token.encode("utf-8"))
        ids = np.array([known[t] for t in tokens], np.uint64)
        left, right = ids[:-1], ids[1:]
        pairs = (left * np.uint64(0x9E3779B97F4A7C15) ^ right) * np.uint64(0xD6E8FEB86659FD93)
        pairs[left == right] = np.uint64(1 << 63)
        return (np.r_[ids * np.uint64(0x9E3779B97F4A7C15), pairs] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def fit(labelled: DataFrame, text: str = "text", good: str = "good") -> np.ndarray:
    """Log importance of each n-gram bucket: its rate in good texts over its rate in all labelled texts.

    A text counts once per bucket. Both rates are drawn together by ``PRIOR``
    texts. What reaches the driver is one row per bucket. The first row of the result is for new texts. The second and third
    are for labelled texts, other and good ones, and leave out the text's own
    count, so that it scores as a new text would.
    """
    ship_package(labelled.sparkSession)

    def count(batches):
        features = Features()
        totals = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for value, target in zip(batch.column(0), batch.column(1).to_pylist()):
                found = np.unique(features(value.as_py() or ""))
                totals[0, found] += 1
                if target:
                    totals[1, found] += 1
        at = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[0, at]), pa.array(totals[1, at])],
                                         ["bucket", "raw", "target"])

    rows = (labelled.select(text, good).mapInArrow(count, "bucket bigint, raw bigint, target bigint")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    raw[rows["bucket"]], target[rows["bucket"]] = rows["raw"], rows["target"]
    share = target.sum() / max(1, raw.sum())
    return np.stack([np.log((np.maximum(target - own_good, 0) + PRIOR) / (np.maximum(raw - own, 0) * share + PRIOR))
                     for own, own_good in ((0, 0), (1, 0), (1, 1))])


def with_importance(df: DataFrame, weights: np.ndarray, text: str = "text", name: str = "importance",
                    good: str | None = None) -> DataFrame:
    """Adds the log importance of the whole text; 0 for a null or empty text.

    It is the sum over the text's n-grams by the square root of their number. Chance
    alone spreads the sum that far, so texts of all lengths compare. ``good`` names
    the label column if ``df`` holds the texts that ``weights`` were fitted on.
    """
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(weights)
    source = df.drop(name)
    schema = T.StructType([*source.schema.fields, T.StructField(name, T.DoubleType())])

    def run(batches):
        features = Features()
        for batch in batches:
            scores = []
            for value, label in zip(batch.column(text), batch.column(good).to_pylist() if good else repeat(None)):
                found = features(value.as_py() or "")
                total = shared.value[0 if label is None else 1 + label][found].sum()
                scores.append(float(total / max(1, len(found)) ** 0.5))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], schema.names)

    return source.mapInArrow(run, schema)


def cut_score(scored: DataFrame, good: str = "good") -> float:
    """The importance that parts good from other labelled texts with the fewest errors.

    Scores are counted in hundredths between -50 and 10, so a bounded table reaches the driver.
    """
    step = F.floor(F.greatest(F.lit(-50.0), F.least(F.lit(10.0), "importance")) * 100).alias("step")
    rows = (scored.groupBy(step).agg(F.sum(F.when(F.col(good), 1).otherwise(-1)).alias("gain"))
            .orderBy("step").toPandas())
    if rows.empty:
        return float("-inf")
    above = rows["gain"][::-1].cumsum()[::-1]
    lowest = above.idxmax()
    if lowest == 0:
        return float("-inf")
    # Halfway to the next score below, so noise does not decide clear cases.
    return float(rows["step"][lowest] + rows["step"][lowest - 1] + 1) / 200


def drawn_labels(labels: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` of the labelled keys, by a hash, or all of fewer: ``_key, good``. Keys labelled both ways are not good."""
    marks = (labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
             .agg(F.min(F.coalesce("good", F.lit(False))).alias("good")))
    share = min(1.0, limit / max(1, marks.count()))
    return marks.where(F.pmod(F.xxhash64("_key", F.lit("draw")), F.lit(1 << 32)) < share * (1 << 32))


def kth_highest(rows: DataFrame, k: int, score: str = "noisy", tie: str = "tie") -> tuple[float, int]:
    """Score and tie breaker of the row that ranks ``k``, which must exist.

    Rows are counted per score range, then again in finer ranges of the one that
    holds the row. Only rows of the last range, which share six decimals, are ranked.
    """
    for parts in (100, 1_000_000):
        step = F.floor(F.col(score) * parts)
        counts = rows.groupBy(step.alias("step")).count().orderBy(F.desc("step")).toPandas()
        at = int((counts["count"].cumsum() >= k).to_numpy().argmax())
        k -= int(counts["count"][:at].sum())
        rows = rows.where(step == int(counts["step"][at]))
    last = rows.orderBy(F.desc(score), F.desc(tie)).select(score, tie).limit(k).collect()[-1]
    return last[0], last[1]


def resample(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
             columns: list[str] | None = None, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """``columns`` of ``df`` (default: all) with ``importance`` and ``kept``: a sample by Gumbel top-k.

    ``labels`` holds ``key`` and ``good``; about ``labelled_rows`` of them are
    used. The sample has as many rows as reach the labels' cut. They are drawn
    without replacement with odds of ``exp(importance / TEMPERATURE)``: each row
    gets Gumbel noise from a hash of its key, so that reruns agree, and the
    highest sums stay. Copies that share key and text stay or go together.
    Without labels every row stays.
    """
    columns = columns or df.columns
    # The drawn labels are few by design, so they go to the texts, not the texts to them.
    drawn = F.broadcast(drawn_labels(labels, key, labelled_rows))
    labelled = df.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(drawn, "_key")
    weights = fit(labelled)
    cut = cut_score(with_importance(labelled, weights, good="good"))
    scored = written(with_importance(df, weights, text).select(*columns, "importance", F.xxhash64(key).alias("_tie")),
                     "importance")
    uniform = (F.pmod("_tie", F.lit(1 << 40)) + 0.5) / float(1 << 40)
    noisy = F.col("importance") - TEMPERATURE * F.log(-F.log(uniform))
    size = scored.where(F.col("importance") >= cut).count()
    if size:
        lowest, tie = kth_highest(scored.select(noisy.alias("noisy"), F.col("_tie").alias("tie")), size)
        kept = (noisy > lowest) | ((noisy == lowest) & (F.col("_tie") >= tie))
    else:
        kept = F.lit(False)
    return scored.withColumn("kept", kept).drop("_tie")
