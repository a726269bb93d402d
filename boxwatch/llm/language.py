"""Language identification: string kernels on landmark texts with ridge regression."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxwatch.session import ship_package

LETTERS = re.compile(r"[^\W\d_]+")
SPECTRUM = 3
BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
PASSAGE = 2000
BATCH = 64
SAMPLE_TEXTS = 2000
LANDMARKS = 200
DRAW_PARTS = 64
RIDGE = 1e-4
UNDETERMINED = "und"


class Model(NamedTuple):
    """Per language, a weight for each n-gram bucket of each length, and the score of a text without n-grams."""

    languages: list[str]
    weights: np.ndarray  # n-gram length, bucket, language
    bias: np.ndarray


def passages(text: str | None) -> list[str]:
    """The whole text in lower case, words of letters only, cut every ``PASSAGE`` characters.

    Presence says little once a text is long enough to hold most n-grams of
    any language, so texts compare passage by passage.
    """
    words = " ".join(LETTERS.findall((text or "").lower()))
    return [words[start:start + PASSAGE] for start in range(0, len(words), PASSAGE)]


def presence(texts: list[str]) -> np.ndarray:
    """1 where a text holds an n-gram of the bucket: one row per text, one table per length up to ``SPECTRUM``."""
    found = np.zeros((SPECTRUM, len(texts), BUCKETS), np.float32)
    for row, text in enumerate(texts):
        codes = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
        grams = codes
        for length in range(SPECTRUM):
            found[length, row, (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)] = 1
            grams = (grams[:-1] << np.uint64(21)) | codes[length + 1:]
    return found


def normed(texts: list[str]) -> np.ndarray:
    """:func:`presence` with rows of length 1, so that their products are the kernel's parts."""
    found = presence(texts)
    return found / np.sqrt(found.sum(axis=2, keepdims=True))


def fit(texts: list[str], languages: list[str], landmarks: int = LANDMARKS) -> Model:
    """Kernel ridge regression of each language against the rest.

    The kernel of two texts is the mean, over n-gram lengths, of the share of
    n-grams that both hold. The first ``landmarks`` texts span the solution
    (Nyström), so its size does not follow the number of texts. Their n-gram
    tables are then summed into one weight per n-gram.
    """
    names = sorted(set(languages))
    if not names:
        return Model([], np.zeros((SPECTRUM, BUCKETS, 0), np.float32), np.zeros(0))
    marks = normed(texts[:landmarks])
    kernel = np.concatenate([(normed(texts[i:i + BATCH]) @ marks.transpose(0, 2, 1)).mean(axis=0)
                             for i in range(0, len(texts), BATCH)]).astype(float)
    target = (np.array(languages)[:, None] == np.array(names)).astype(float)
    bias = target.mean(axis=0)
    own = kernel[:landmarks] + 1e-6 * np.eye(len(marks[0]))
    share = np.linalg.solve(kernel.T @ kernel + RIDGE * len(texts) * own, kernel.T @ (target - bias))
    weights = marks.transpose(0, 2, 1) @ (share / SPECTRUM).astype(np.float32)
    return Model(names, weights, bias)


def train(df: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          sample: int = SAMPLE_TEXTS) -> Model:
    """Learns the languages of ``df`` from at most ``sample`` of its rows, rare languages first served.

    Rows are drawn by a hash of their key, in turn for each language, and one
    passage of each, from anywhere in the text, is used. Rows without a key,
    a language or a letter teach nothing.
    """
    rows = df.select(F.col(key).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    draw = F.xxhash64("id", F.lit("sample"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(draw, "id"))
    # Each language is first thinned in parts, so that no task ranks all rows of a common one.
    part = F.row_number().over(Window.partitionBy("lang", "part").orderBy(draw, "id"))
    chosen = (rows.where("id is not null and lang is not null and text is not null")
              .select("id", "lang", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(DRAW_PARTS)).alias("part"))
              .withColumn("turn", part).where(F.col("turn") <= 2 * sample // DRAW_PARTS + 1)
              .withColumn("turn", turn).where(F.col("turn") <= sample)
              .orderBy("turn", "lang").limit(sample).select("id", "turn"))
    start = F.pmod(F.xxhash64("id", F.lit("start")), F.greatest(F.lit(1), F.char_length("text") - 2 * PASSAGE + 1)) + 1
    # ``chosen`` has at most ``sample`` rows, so the texts stay where they are.
    drawn = (rows.join(F.broadcast(chosen), "id")
             .select("id", "turn", "lang", F.substr("text", start.cast("int"), F.lit(2 * PASSAGE)).alias("text"))
             .toPandas().sort_values(["turn", "lang", "id"]).drop_duplicates(["id"]))
    learned = [(found[0], name) for found, name in zip(map(passages, drawn["text"]), drawn["lang"]) if found]
    return fit([t for t, _ in learned], [name for _, name in learned])


def scores(texts: list[str], model: Model) -> np.ndarray:
    """One score per text and language: near 1 for the language of the text, near 0 for others."""
    counted = np.concatenate([model.weights, np.ones((SPECTRUM, BUCKETS, 1), np.float32)], axis=2)
    out = []
    for i in range(0, len(texts), BATCH):
        product = presence(texts[i:i + BATCH]) @ counted
        out.append((product[..., :-1] / np.sqrt(product[..., -1:])).sum(axis=0) + model.bias)
    return np.concatenate(out)


def identify(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replaces ``text`` by ``lang_pred`` and ``score`` (0 to 1), predicted from the whole text.

    A text's score is the mean of its passages' by length; ties go to the first
    language by name. A null text, one without a letter, or a model that learned
    nothing gives ``und`` with score 0. Columns of these names are replaced.
    """
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tuple(model))
    source = df.drop("lang_pred", "score")
    schema = T.StructType([*source.drop(text).schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def run(batches):
        known = Model(*shared.value)
        for batch in batches:
            sums = np.zeros((batch.num_rows, len(known.languages)))
            sizes = np.zeros(batch.num_rows)
            waiting: list[str] = []
            owners: list[int] = []

            def flush():
                if waiting and known.languages:
                    lengths = np.array([len(t) for t in waiting], float)
                    np.add.at(sums, owners, scores(waiting, known) * lengths[:, None])
                    np.add.at(sizes, owners, lengths)
                waiting.clear()
                owners.clear()

            for row, value in enumerate(batch.column(text)):
                for passage in passages(value.as_py()):
                    waiting.append(passage)
                    owners.append(row)
                    if len(waiting) == BATCH:
                        flush()
            flush()
            names, best = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            for row in np.flatnonzero(sizes):
                top = int(sums[row].argmax())
                names[row], best[row] = known.languages[top], min(1.0, max(0.0, sums[row, top] / sizes[row]))
            kept = batch.drop_columns([text])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(names, pa.string()), pa.array(best)],
                                             schema.names)

    return source.mapInArrow(run, schema)
