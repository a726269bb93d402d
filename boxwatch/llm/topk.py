"""Exact top-k search by inner product."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxwatch.session import ship_package

SHARD_ROWS = 20_000
QUERY_ROWS = 2_000
LEAF_ROWS = 256


class BallTree:
    """Vectors in nested balls; a ball bounds the inner product of any query with its vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.nodes: list[tuple] = []
        self._build(np.arange(len(vectors)))
        self.centres = np.array([n[0] for n in self.nodes])
        self.radii = np.array([n[1] for n in self.nodes])

    def _build(self, rows: np.ndarray) -> int:
        points = self.vectors[rows]
        centre = points.mean(axis=0)
        distance = np.linalg.norm(points - centre, axis=1)
        at = len(self.nodes)
        self.nodes.append((centre, distance.max(), rows, None))
        if len(rows) > LEAF_ROWS and distance.max() > 0:
            far = points[distance.argmax()]
            side = points @ (far - points[np.linalg.norm(points - far, axis=1).argmax()])
            order = np.argsort(side, kind="stable")
            half = len(rows) // 2
            children = self._build(rows[order[:half]]), self._build(rows[order[half:]])
            self.nodes[at] = (centre, distance.max(), None, children)
        return at

    def search(self, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int):
        """Per query the ids and scores of its ``k`` best vectors, ties to the smaller id.

        Each query visits balls by falling bound. Its kth score so far is shared by
        all balls; those whose bound lies below it are dropped with all they hold.
        """
        # The slack covers rounding in the bound, so a tie is never dropped.
        norms = np.linalg.norm(queries, axis=1)
        bounds = queries @ self.centres.T + norms[:, None] * self.radii
        bounds += 1e-9 * (1 + norms[:, None] * (np.linalg.norm(self.centres, axis=1) + self.radii))
        for q, bound in enumerate(bounds):
            best_ids, best = np.empty(0, np.int64), np.empty(0)
            waiting = [0]
            while waiting:
                node = max(waiting, key=bound.__getitem__)
                if len(best) == k and bound[node] < best[-1]:
                    break
                waiting.remove(node)
                _, _, rows, children = self.nodes[node]
                if children:
                    waiting += children
                    continue
                rows = rows[ids[rows] != query_ids[q]]
                found = np.r_[best, self.vectors[rows] @ queries[q]]
                found_ids = np.r_[best_ids, ids[rows]]
                if len(found) > k:
                    top = found >= np.partition(found, len(found) - k)[len(found) - k]
                    found, found_ids = found[top], found_ids[top]
                order = np.lexsort((found_ids, -found))[:k]
                best, best_ids = found[order], found_ids[order]
            yield best_ids, best


def integer_vectors(df: DataFrame, key: str, vector: str, scale: int = 256) -> DataFrame:
    """``id, v``: components as ``floor(scale * x)``. Vectors that are null, empty or not finite are left out."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (df.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & (F.size("v") > 0)).where(finite)
            .withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double"))))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's best ``k`` vectors but itself, ties to the smaller id.

    ``vectors`` and ``queries`` hold ``id, v`` with whole-numbered components.
    Vectors are dealt over shards and queries over blocks; every pair of shard and
    block is one bounded task, and the shards' winners are ranked again. Vectors
    are compared with queries of their own length.
    """
    ship_package(vectors.sparkSession)
    shards = math.ceil(max(1, vectors.count()) / SHARD_ROWS)
    blocks = math.ceil(max(1, queries.count()) / QUERY_ROWS)

    def dealt(df, own, count, other, other_count):
        return (df.withColumn("length", F.size("v")).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(asked):
            tree = BallTree(np.stack(rows["v"].to_numpy()))
            query_ids = asked["id"].to_numpy()
            answers = tree.search(rows["id"].to_numpy(), np.stack(asked["v"].to_numpy()), query_ids, k)
            for query_id, (ids, scores) in zip(query_ids, answers):
                out += zip([query_id] * len(ids), ids, scores.astype(np.int64))
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ["length", "shard", "block"]
    found = (dealt(vectors, "shard", shards, "block", blocks).groupBy(*keys)
             .cogroup(dealt(queries, "block", blocks, "shard", shards).groupBy(*keys))
             .applyInPandas(search, "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
