"""Token counts of whole texts, without building the token lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwatch.llm import vocabulary
from boxwatch.llm.common import slices
from boxwatch.session import ship_package

CACHED_PIECES = 500_000


class MergeTable:
    """Merge ranks as sorted arrays, looked up for many pairs at once."""

    def __init__(self, vocab: vocabulary.Vocabulary):
        pairs = np.array([(a << 32) | b for a, b in vocab.merges], np.int64)
        values = np.array(list(vocab.merges.values()), np.int64).reshape(-1, 2)
        order = np.argsort(pairs)
        self.pairs, self.ranks, self.merged = pairs[order], values[order, 0], values[order, 1]
        self.byte_ids = np.array(vocab.byte_ids, np.int64)
        self.none = len(pairs)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair; the rank is ``none`` where no merge exists."""
        if not self.none:
            return np.zeros(len(left), np.int64), left
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), self.none - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], self.none), self.merged[at]


def count_pieces(table: MergeTable, pieces: list[str]) -> np.ndarray:
    """Tokens in each pre-token.

    All pre-tokens lie in one ragged array. Each step finds every sequence's
    lowest-ranked pair and merges all its occurrences, in all sequences at once.
    Sequences with no pair left drop out.
    """
    encoded = [p.encode("utf-8") for p in pieces]
    lengths = np.array([len(e) for e in encoded], np.int64)
    counts = lengths.copy()
    symbols = table.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
    owner = np.repeat(np.arange(len(pieces)), lengths)
    while len(symbols) > 1:
        rank, merged = table.find(symbols[:-1], symbols[1:])
        rank = np.where(owner[:-1] == owner[1:], rank, table.none)
        rank, merged = np.append(rank, table.none), np.append(merged, 0)
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        sizes = np.diff(np.r_[starts, len(owner)])
        lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
        live = lowest < table.none
        hit = live & (rank == lowest)
        # In a run such as "aaa" pairs overlap: from the left, every second one merges.
        positions = np.arange(len(hit))
        run_start = np.maximum.accumulate(np.where(hit & ~np.r_[False, hit[:-1]], positions, 0))
        hit &= (positions - run_start) % 2 == 0
        symbols = np.where(hit, merged, symbols)
        gone = np.r_[False, hit[:-1]]
        counts -= np.bincount(owner[gone], minlength=len(pieces))
        keep = live & ~gone
        symbols, owner = symbols[keep], owner[keep]
    return counts


def count_tokens(df: DataFrame, vocabulary_file: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Replaces ``text`` by ``n_bytes`` (UTF-8) and ``count``, its number of tokens.

    A null text counts as empty and has 0 of both. Existing columns of these names are replaced.
    """
    spark = df.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(vocabulary.read_file(vocabulary_file))
    rest = [c for c in df.columns if c not in (text, "n_bytes", count)]
    source = df.select(*rest, F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"),
                       F.coalesce(F.col(text), F.lit("")).alias(text))
    schema = source.drop(text).schema.add(count, "long")

    def run(batches):
        vocab = vocabulary.parse(content.value)
        table = MergeTable(vocab)
        special = dict.fromkeys(vocab.special, 1)
        known = dict(special)
        for batch in batches:
            totals = []
            for _, part in slices(batch.column(text).to_pylist()):
                if len(known) > CACHED_PIECES:
                    known = dict(special)
                split = [vocab.pieces(t) for t in part]
                new = [w for w in set().union(*split) if w not in known]
                if new:
                    known.update(zip(new, count_pieces(table, new).tolist()))
                totals += [sum(map(known.__getitem__, pieces)) for pieces in split]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(totals, pa.int64())], schema.names)

    return source.mapInArrow(run, schema)
