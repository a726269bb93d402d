"""Exact duplicates of texts, found through cuckoo-filter indexes of their digests."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxwatch.session import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SLOTS = 4
MAX_MOVES = 200
SPREAD = 64


class CuckooIndex:
    """Live digests behind a cuckoo filter.

    The filter holds a 16-bit tag per digest in one of two buckets of four
    slots. A tag that is found is verified against the stored digests; a tag
    that is missing proves a digest new. A filter that overflows is rebuilt at
    twice the size from the stored digests.
    """

    def __init__(self, buckets: int = 1024):
        self.stored: dict[bytes, list] = {}
        self._reset(buckets)

    def _reset(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.buckets: list[list[int]] = [[] for _ in range(buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        tag = int.from_bytes(digest[:2], "little")
        first = int.from_bytes(digest[8:16], "little") & self.mask
        return tag, first, self._other(first, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ ((tag + 1) * 0x5BD1E995 & self.mask)

    def find(self, digest: bytes) -> list | None:
        tag, first, second = self._places(digest)
        if tag in self.buckets[first] or tag in self.buckets[second]:
            return self.stored.get(digest)
        return None

    def insert(self, digest: bytes, value: list) -> None:
        """Stores a digest that ``find`` has not found."""
        self.stored[digest] = value
        if not self._place(digest):
            size = len(self.buckets)
            while True:
                size *= 2
                self._reset(size)
                if all(self._place(d) for d in self.stored):
                    break

    def delete(self, digest: bytes) -> bool:
        if self.find(digest) is None:
            return False
        tag, first, second = self._places(digest)
        self.buckets[first if tag in self.buckets[first] else second].remove(tag)
        del self.stored[digest]
        return True

    def _place(self, digest: bytes) -> bool:
        tag, first, second = self._places(digest)
        bucket = first if len(self.buckets[first]) < SLOTS else second
        for move in range(MAX_MOVES):
            slots = self.buckets[bucket]
            if len(slots) < SLOTS:
                slots.append(tag)
                return True
            slots[move % SLOTS], tag = tag, slots[move % SLOTS]
            bucket = self._other(bucket, tag)
        return False


def text_digest(text: str = "text"):
    """SHA-256 of the text with A-Z lower-cased; a null text counts as empty."""
    return F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER).cast("binary"), 256)


def duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: its key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they match after lower-casing A-Z. The row with the
    largest key stays; of rows that repeat that key and text, exactly one. Null
    keys come after all others. Copies are counted in ``SPREAD`` parts before
    they meet in the index, so a text that fills the table stays many small rows.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = (df.select(F.col(key).alias("_id"), text_digest(text).alias("digest"))
            .withColumn("part", F.pmod(F.xxhash64("_id"), F.lit(SPREAD)).cast("int"))
            .groupBy("digest", "part", "_id").agg(F.count(F.lit(1)).alias("repeats")))
    parts = rows.groupBy("digest", "part").agg(F.max("_id").alias("keep_id"), F.sum("repeats").alias("group_size"))

    def run(batches):
        index, seen = CuckooIndex(), []
        for batch in batches:
            seen.append(batch)
            for digest, keep, size in zip(*(batch.column(c).to_pylist() for c in ("digest", "keep_id", "group_size"))):
                digest = bytes.fromhex(digest)
                found = index.find(digest)
                if found is None:
                    index.insert(digest, [keep, size])
                else:
                    found[0] = keep if found[0] is None else found[0] if keep is None else max(keep, found[0])
                    found[1] += size
        for batch in seen:
            found = [index.stored[bytes.fromhex(d)] for d in batch.column("digest").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), batch.column("part"),
                 pa.array([f[0] for f in found], batch.schema.field("keep_id").type),
                 pa.array([f[1] for f in found], pa.int64())], batch.schema.names)

    groups = parts.repartition("digest").mapInArrow(run, parts.schema)
    return (rows.join(groups, ["digest", "part"])
            .withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))))
            .select(F.col("_id").alias(key), "keep_id", "group_size",
                    (F.col("_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` that :func:`duplicate_groups` keeps, with all their columns."""
    name = F.concat_ws(":", text_digest(text), F.col(key).cast("string"))
    kept = duplicate_groups(df, key, text).where("kept").select(
        F.concat_ws(":", "text_sha256", F.col(key).cast("string")).alias("_row"))
    first = Window.partitionBy("_row").orderBy("_row")
    return (df.withColumn("_row", name).join(kept, "_row", "left_semi")
            .withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_row", "_n"))
