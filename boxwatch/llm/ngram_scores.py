"""Stupid-backoff language-model scores from the corpus's own n-gram counts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwatch.llm.common import slices, written
from boxwatch.session import ship_package

BACKOFF = 0.4
START = 0
CACHED_WORDS = 100_000
SLICE = 4_000_000
# Words per group of the count table, which bounds its memory, and per task.
BUCKET_WORDS, TASK_WORDS = 1_000_000, 64_000_000
HELD_TEXTS = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
GRAMS = "bucket int, grams binary, totals binary, sizes binary, owners binary, times binary, texts array<bigint>"


def _planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on, compressed, behind their size."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _values(packed: bytes | memoryview, dtype) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd")
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).reshape(-1)


def _zigzag(values: np.ndarray) -> np.ndarray:
    """0, -1, 1, -2, ... as 0, 1, 2, 3, ..., so that small numbers of either sign have one byte that matters."""
    return values << 1 ^ values >> 31


def exploded_grams(df: DataFrame, buckets: int) -> DataFrame:
    """Words and word pairs of ``df (row, text)`` in packed lists, one per slice of texts and range of hashes.

    A list holds each n-gram once, with its ``totals`` in the slice and, for each
    text that has it, how often its log count enters the text's score. A pair adds
    its own log total and takes off that of its first word, so words mostly have
    negative ``times``. The first word's own log total is added. ``START`` stands
    once in each text that has words.
    """
    ship_package(df.sparkSession)
    width = -(-2**64 // buckets)

    def run(batches):
        known: dict[bytes, int] = {}
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for start, part in slices(batch.column("text").to_pylist(), SLICE):
                if len(known) > CACHED_WORDS:
                    known.clear()
                grams, owners, signs = [], [], []
                for i, text in enumerate(part, start):
                    words = text.lower().split()
                    for word in {w for w in words if w not in known}:
                        known[word] = xxhash.xxh32_intdigest(word) or 1
                    if not words:
                        continue
                    ids = np.array([known[w] for w in words], np.uint64)
                    sign = np.ones(2 * len(ids), np.int32)
                    sign[1:len(ids) + 1] = -1
                    sign[1] += 1
                    sign[len(ids)] += 1
                    grams.append(np.r_[np.uint64(START), ids, ids[:-1] << np.uint64(32) | ids[1:]] * MIX)
                    owners.append(np.full(len(sign), i, np.int32))
                    signs.append(sign)
                if grams:
                    whole = [np.concatenate(column) for column in (grams, owners, signs)]
                    del grams, owners, signs
                    yield _packed(*whole, rows, width)

    return df.select("row", F.col("text").cast("binary").alias("text")).mapInArrow(run, GRAMS)


def _packed(gram: np.ndarray, owner: np.ndarray, sign: np.ndarray, rows: np.ndarray, width: int) -> pa.RecordBatch:
    order = np.argsort(gram, kind="stable")  # owners ascend already
    gram, owner, sign = gram[order], owner[order], sign[order]
    new = np.r_[True, gram[1:] != gram[:-1]]
    lists = np.flatnonzero(new)
    first = np.flatnonzero(new | np.r_[True, owner[1:] != owner[:-1]])
    times = np.add.reduceat(sign, first)
    first, times = first[times != 0], times[times != 0]
    ends = np.searchsorted(first, np.r_[lists, len(gram)])
    totals, gram, owner = np.diff(np.r_[lists, len(gram)]).astype(np.int32), gram[lists], owner[first]
    bucket = gram // np.uint64(width) if width < 2**64 else np.zeros(len(gram), np.uint64)
    cuts = np.r_[np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]), len(gram)]
    out = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        present, place = np.unique(owner[ends[a]:ends[b]], return_inverse=True)
        out.append((int(bucket[a]), _planes(np.diff(gram[a:b], prepend=np.uint64(0))), _planes(totals[a:b]),
                    _planes(np.diff(ends[a:b + 1]).astype(np.int32)), _planes(place.astype(np.int32)),
                    _planes(_zigzag(times[ends[a]:ends[b]].astype(np.int32))), rows[present]))
    names = [c.split()[0] for c in GRAMS.split(", ")]
    types = [pa.int32(), *[pa.binary()] * 5, pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def _weighed(lists: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts in the lists of one range of n-grams, each one's sum of log totals and how often ``START`` stands in it."""
    def unpacked(name, dtype):
        return (_values(memoryview(packed.as_buffer()), dtype) for packed in lists.column(name))

    grams = [np.cumsum(values, dtype=np.uint64) for values in unpacked("grams", np.uint64)]
    ends, starting = np.cumsum([0, *map(len, grams)]), [values[0] == START for values in grams]
    gram = np.concatenate(grams)
    del grams
    order = np.argsort(gram, kind="stable")
    gram = gram[order]
    first = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
    lengths, start = np.diff(np.r_[first, len(gram)]), gram[0] == START
    del gram
    logs = np.log(np.add.reduceat(np.concatenate([*unpacked("totals", np.int32)])[order], first, dtype=np.int64))
    if start:
        logs[0] = 0
    weight = np.empty(len(order))
    weight[order] = np.repeat(logs, lengths)
    del order, first, lengths, logs
    scores, copies = [], []
    for n, a, b, starts, sizes, place, times in zip(
            pc.list_value_length(lists.column("texts")).to_pylist(), ends[:-1], ends[1:], starting,
            *(unpacked(name, np.int32) for name in ("sizes", "owners", "times"))):
        times = times >> 1 ^ -(times & 1)
        scores.append(np.bincount(place, np.repeat(weight[a:b], sizes) * times, n))
        copies.append(np.bincount(place[:sizes[0] if starts else 0], minlength=n))
    return pc.list_flatten(lists.column("texts")).to_numpy(), np.concatenate(scores), np.concatenate(copies)


def _ranges(batches):
    """The lists of each range of n-grams, one range at a time; ``batches`` are sorted by range."""
    lists, last = [], None
    for batch in batches:
        bucket = batch.column("bucket").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if lists and bucket[a] != last:
                yield pa.Table.from_batches(lists)
                lists = []
            lists.append(batch.slice(a, b - a))
            last = bucket[a]
    if lists:
        yield pa.Table.from_batches(lists)


def _summed(batches):
    """The sums of each text over all ranges of a task; a task holds those of about ``HELD_TEXTS`` texts at once."""
    held = [np.empty(0, np.int64), np.empty(0), np.empty(0)]
    for lists in _ranges(batch for batch in batches if batch.num_rows):
        found = _weighed(lists)
        row, place = np.unique(np.r_[held[0], found[0]], return_inverse=True)
        held = [row, *(np.bincount(place, np.r_[h, p], len(row)) for h, p in zip(held[1:], found[1:]))]
        if len(row) > HELD_TEXTS:
            yield _sums(held)
            held = [h[:0] for h in held]
    yield _sums(held)


def _sums(held: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[1]), pa.array(held[2].astype(np.int64))],
                                      ["row", "score", "copies"])


def score(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: its key, ``n_words`` and ``log_score``, the mean log score of a word.

    Words are split at white space with A-Z lower-cased. The counts cover all of
    ``df``, so every pair of a text has been seen and only its first word, which
    follows none, backs off. A null or empty text has 0 words and a null score.
    """
    rows = df.select(F.col(key).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn(
        "row", F.xxhash64("_id", "text"))
    count = F.size(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")).cast("bigint")
    counted = written(rows.select("_id", "row", count.alias("n_words")), "word-counts")
    total = counted.agg(F.sum("n_words")).first()[0] or 1
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_WORDS))
    buckets = max(tasks, -(-total // BUCKET_WORDS))
    # A task takes its ranges one after another, so it sorts one at a time and never spills the whole table to disk.
    # One Python worker a task both weighs the ranges and adds them up.
    sums = (exploded_grams(rows, buckets).repartition(buckets, "bucket").sortWithinPartitions("bucket")
            .coalesce(tasks).mapInArrow(_summed, "row bigint, score double, copies bigint")
            .groupBy("row").agg(F.sum("score").alias("score"), F.sum("copies").alias("copies")))
    mean = (F.col("score") / F.col("copies") + math.log(BACKOFF / total)) / F.col("n_words")
    return counted.join(sums, "row", "left").select(F.col("_id").alias(key), "n_words", mean.alias("log_score"))
