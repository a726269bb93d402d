"""Isolation trees in NumPy (Liu, Ting and Zhou, 2008), grown and applied inside Spark tasks.

A tree is stored as flat node arrays: ``feature`` (-1 for a leaf),
``threshold``, ``left``, ``right`` and ``size`` (rows that reached a leaf).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from itertools import accumulate
from operator import and_, or_, xor

import numpy as np

EULER = 0.5772156649015329


def average_path(n) -> np.ndarray:
    """Expected path length of an unsuccessful search in a binary tree of ``n`` points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    nb = n[big]
    out[big] = 2.0 * (np.log(nb - 1.0) + EULER) - 2.0 * (nb - 1.0) / nb
    return out


def tree_seed(seed: int, *parts: int) -> int:
    """A stable 63-bit seed from the forest seed and integer parts (entity, tree)."""
    h = np.uint64(1469598103934665603)
    for p in (seed, *parts):
        h = np.uint64((int(h) ^ (int(p) & 0xFFFFFFFFFFFFFFFF)) * 1099511628211 & 0xFFFFFFFFFFFFFFFF)
    return int(h) & 0x7FFFFFFFFFFFFFFF


def split_table(x: np.ndarray) -> list[tuple[list, list]]:
    """What each cut of each feature separates: its values in order, and the rows before each place in that order.

    Rows are bits, one number per feature; a row's bit is its place in that feature's order.
    """
    order = np.argsort(x, axis=0, kind="stable")
    place = np.argsort(order, axis=0)
    table = []
    for f in range(x.shape[1]):
        bits = ([1 << p for p in places] for places in place[order[:, f]].T.tolist())
        table.append((x[order[:, f], f].tolist(), list(zip(*(accumulate(b, or_, initial=0) for b in bits)))))
    return table


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int, table: list | None = None) -> dict:
    """Grow one isolation tree on the rows of ``x`` (already subsampled).

    Trees of the same rows can share their ``table``, see :func:`split_table`.
    """
    table = table or split_table(x)
    feature, threshold, left, right, size = [-1], [0.0], [-1], [-1], [len(x)]
    stack = [(0, [(1 << len(x)) - 1] * len(table), 0)]
    while stack:
        node, part, depth = stack.pop()
        if depth >= max_depth or size[node] <= 1:
            continue
        usable = []
        for f, rows in enumerate(part):
            values = table[f][0]
            lo, hi = values[(rows & -rows).bit_length() - 1], values[rows.bit_length() - 1]
            if hi > lo:  # never with NaN, which comes last
                usable.append((f, lo, hi))
        if not usable:
            continue
        f, lo, hi = usable[rng.integers(0, len(usable))]
        t = lo + (hi - lo) * rng.random()
        values, before = table[f]
        below = list(map(and_, part, before[bisect_left(values, t)]))
        above = list(map(xor, part, below))
        a = len(feature)
        feature[node], threshold[node], left[node], right[node] = f, t, a, a + 1
        feature += (-1, -1)
        threshold += (0.0, 0.0)
        left += (-1, -1)
        right += (-1, -1)
        size += (below[0].bit_count(), above[0].bit_count())
        stack += ((a, below, depth + 1), (a + 1, above, depth + 1))
    return {"feature": feature, "threshold": threshold, "left": left, "right": right, "size": size}


def path_lengths(x: np.ndarray, trees: list[dict]) -> np.ndarray:
    """Path length of every row of ``x`` in every tree, leaf-size corrected: one line per tree."""
    first = np.cumsum([0, *(len(t["feature"]) for t in trees)])
    feature, threshold, left, right, size = (np.concatenate([t[c] for t in trees])
                                             for c in ("feature", "threshold", "left", "right", "size"))
    shift = np.repeat(first[:-1], np.diff(first))
    left, right = left + shift, right + shift
    node = np.repeat(first[:-1], len(x))
    row = np.tile(np.arange(len(x)), len(trees))
    depth = np.zeros(len(node))
    inner = np.flatnonzero(feature[node] >= 0)
    while len(inner):
        at = node[inner]
        at = np.where(x[row[inner], feature[at]] < threshold[at], left[at], right[at])
        node[inner] = at
        depth[inner] += 1.0
        inner = inner[feature[at] >= 0]
    return (depth + average_path(size)[node]).reshape(len(trees), len(x))


def anomaly_scores(x: np.ndarray, trees: list[dict], sample_size: int, block: int = 2_000) -> np.ndarray:
    """``2 ** (-mean path / c(sample_size))``: near 1 for isolated rows, under 0.5 for ordinary ones."""
    mean = np.concatenate([path_lengths(x[i:i + block], trees).mean(axis=0) for i in range(0, len(x), block)])
    return np.power(2.0, -mean / float(average_path([sample_size])[0] or 1.0))


def max_depth(sample_size: int) -> int:
    return int(math.ceil(math.log2(max(sample_size, 2))))
