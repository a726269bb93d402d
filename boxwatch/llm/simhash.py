"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwatch.llm.common import written
from boxwatch.llm.graph import components
from boxwatch.session import ship_package

HASH = functools.partial(xxhash.xxh64_intdigest, seed=42)
SHINGLES_AT_ONCE = 100_000
BUCKET_ROWS = 20_000
FRONTIER = 2_000_000


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, A-Z lower-cased; 0 for a text without words.

    A bit is set when more than half of the shingle hashes have it. Repeated
    shingles count each time. Fewer words than ``shingle`` form one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        part = words[start:min(start + SHINGLES_AT_ONCE, count) + shingle - 1]
        grams = zip(*(part[k:] for k in range(shingle))) if len(part) >= shingle else [part]
        hashes = np.fromiter(map(HASH, map(b" ".join, grams)), np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def with_fingerprints(df: DataFrame, shingle: int = 3, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Replaces ``text`` by its fingerprint as a signed long. A null text counts as empty."""
    ship_package(df.sparkSession)
    source = df.drop(name).withColumn(text, F.coalesce(F.col(text), F.lit("")).cast("binary"))
    schema = source.drop(text).schema.add(name, "long")

    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(text)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns([text]).columns, pa.array(prints.view(np.int64))], schema.names)

    return source.mapInArrow(run, schema)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    codes = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        codes ^= codes >> np.uint64(shift)
    return codes


class GrayIndex:
    """Hierarchy over codes sorted by Gray rank.

    Codes that share their leading bits are neighbours in Gray order and form a
    node. A node holds the bits all its codes share and its parent does not. A
    search adds up differences on the way down and drops a whole node once they
    exceed the limit. The roots share ``root_bits``, in which matches must agree.
    """

    def __init__(self, codes: np.ndarray, root_bits: int):
        self.codes = codes[np.argsort(gray_rank(codes))]
        self.levels = []
        covered = np.zeros(len(codes), np.uint64)
        for bits in [*range(root_bits, 64, 6), 64]:
            prefix = self.codes >> np.uint64(64 - bits)
            starts = np.flatnonzero(np.r_[True, prefix[1:] != prefix[:-1]])
            ends = np.r_[starts[1:], len(codes)]
            shared = ~(np.bitwise_or.reduceat(self.codes, starts) ^ np.bitwise_and.reduceat(self.codes, starts))
            self.levels.append((starts, ends, shared & ~covered[starts]))
            covered = np.repeat(shared, ends - starts)

    def groups(self, distance: int) -> np.ndarray:
        """For each code, the first code it reaches over links of at most ``distance`` bits."""
        label = np.arange(len(self.codes))
        starts, ends, _ = self.levels[0]
        query = np.arange(len(self.codes))
        root = np.repeat(np.arange(len(starts)), ends - starts)
        shared_root = (ends - starts)[root] > 1
        pending = [(0, query[shared_root], root[shared_root], np.zeros(shared_root.sum(), np.int64))]
        while pending:
            level, query, node, differences = pending.pop()
            if level == len(self.levels) - 1:
                label = _union(label, query, self.levels[level][0][node])
                continue
            starts, ends, _ = self.levels[level]
            below, below_ends, below_mask = self.levels[level + 1]
            first = np.searchsorted(below, starts[node])
            width = np.searchsorted(below, ends[node]) - first
            if width.sum() > FRONTIER and len(node) > 1:
                half = len(node) // 2
                pending += [(level, query[s], node[s], differences[s]) for s in (slice(half), slice(half, None))]
                continue
            offset = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
            child, query = np.repeat(first, width) + offset, np.repeat(query, width)
            differences = np.repeat(differences, width) + np.bitwise_count(
                (self.codes[query] ^ self.codes[below[child]]) & below_mask[child])
            # Links are symmetric: only codes after the query are of interest.
            keep = (differences <= distance) & (below_ends[child] > query + 1)
            if keep.any():
                pending.append((level + 1, query[keep], child[keep], differences[keep]))
        return label


def _union(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return label
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``distance`` bits of each other.

    Of ``distance + 1`` equal blocks of bits, two such fingerprints agree in one.
    Each fingerprint goes to one bucket per block, rotated so that the block
    leads, and a Gray-order index searches each bucket. The number of buckets
    follows the number of fingerprints.
    """
    ship_package(prints.sparkSession)
    blocks = distance + 1
    width = 64 // blocks
    bucket_bits = min(width, max(0, math.ceil(math.log2(max(1, prints.count()) / BUCKET_ROWS))))
    code = F.col("fingerprint")
    turned = F.explode(F.array(*[
        F.struct(F.lit(k * width).alias("turn"),
                 (F.shiftleft(code, k * width).bitwiseOR(F.shiftrightunsigned(code, 64 - k * width))
                  if k else code).alias("code")) for k in range(blocks)]))
    routed = prints.select(turned.alias("t")).select("t.*").withColumn(
        "bucket", F.shiftrightunsigned("code", 64 - bucket_bits) if bucket_bits else F.lit(0).cast("bigint"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        turn = np.uint64(rows["turn"].iloc[0])
        index = GrayIndex(rows["code"].to_numpy(np.int64).view(np.uint64), width)
        label = index.groups(distance)
        moved = np.flatnonzero(label != np.arange(len(label)))
        back = [(c >> turn) | (c << (np.uint64(64) - turn)) if turn else c
                for c in (index.codes[moved], index.codes[label[moved]])]
        return pd.DataFrame({"a": back[0].view(np.int64), "b": back[1].view(np.int64)})

    return routed.groupBy("turn", "bucket").applyInPandas(search, "a bigint, b bigint")


def near_duplicates(df: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per row of ``df``: its key, ``fingerprint`` (signed long) and ``component_id``.

    Rows link when their fingerprints differ in at most ``distance`` bits; the
    component is named by the smallest key that can be reached. Texts without
    words have fingerprint 0 and link like any other. Null keys name nothing.
    """
    rows = written(with_fingerprints(df.select(F.col(key).alias("_id"), F.col(text).alias("text")), shingle),
                   "fingerprints")
    prints = written(rows.groupBy("fingerprint").agg(F.min("_id").alias("low")), "fingerprints")
    member = components(links(prints, distance))
    named = (prints.join(member, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "low", F.coalesce("component", "fingerprint").alias("component")))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    classes = named.join(lowest, "component").select("fingerprint", "component_id")
    return rows.join(classes, "fingerprint").select(F.col("_id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(df: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """The rows of ``df`` whose key names their component: one document of each group.

    Keys should be unique; rows without a key stay.
    """
    classes = near_duplicates(df, shingle, distance, key, text)
    dropped = classes.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return df.join(dropped, key, "left_anti").select(df.columns)
