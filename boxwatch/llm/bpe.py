"""Byte-level BPE: encoding texts to token ids and decoding them again."""

from __future__ import annotations

import hashlib
import heapq
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxwatch.llm import vocabulary
from boxwatch.session import ship_package

CACHED_PIECES = 300_000


def merge_piece(vocab: vocabulary.Vocabulary, piece: str) -> list[int]:
    """Token ids of one pre-token.

    Symbols form a doubly linked list. A heap holds the mergeable neighbours by
    rank, leftmost first. An entry whose symbols have changed since is skipped.
    """
    symbols = [vocab.byte_ids[b] for b in piece.encode("utf-8")]
    n = len(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < n:
            pair = symbols[i], symbols[after[i]]
            if pair in vocab.merges:
                heapq.heappush(heap, (vocab.merges[pair][0], i, pair))

    for i in range(n - 1):
        offer(i)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= n or (symbols[i], symbols[j]) != pair:
            continue
        symbols[i], symbols[j] = vocab.merges[pair][1], -1
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        after[j] = n
        offer(before[i])
        offer(i)
    return [s for s in symbols if s >= 0]


class Encoder:
    """Encodes texts to little-endian 32-bit ids; ids of recent pre-tokens are remembered."""

    def __init__(self, vocab: vocabulary.Vocabulary):
        self.vocab = vocab
        self._special = {s: np.array([i], "<u4").tobytes() for s, i in vocab.special.items()}
        self._known = dict(self._special)

    def encode(self, text: str) -> bytes:
        if len(self._known) > CACHED_PIECES:
            self._known = dict(self._special)
        known, out = self._known, []
        for piece in self.vocab.pieces(text):
            ids = known.get(piece)
            if ids is None:
                ids = known[piece] = np.array(merge_piece(self.vocab, piece), "<u4").tobytes()
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        token = self.vocab.token_bytes
        return b"".join([token[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


def encode(df: DataFrame, vocabulary_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Adds ``ids``, the token ids of the whole text as an array of integers.

    A null or empty text has no ids. An existing column of that name is replaced.
    """
    return _per_text(df, vocabulary_file, text, [(ids, T.ArrayType(T.IntegerType()), pa.list_(pa.int32()))],
                     lambda encoder, value: (array("i", encoder.encode(value)),))


def encode_digests(df: DataFrame, vocabulary_file: str, text: str = "text") -> DataFrame:
    """Replaces ``text`` by ``n_tokens`` and the SHA-256 of its ids and of the text decoded from them.

    Ids are hashed as little-endian unsigned 32-bit integers. A null text counts as empty.
    """
    def digests(encoder, value):
        ids = encoder.encode(value)
        return (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(encoder.decode(ids).encode("utf-8")).hexdigest())

    columns = [("n_tokens", "long", pa.int64()), ("ids_sha256", "string", pa.string()),
               ("decoded_sha256", "string", pa.string())]
    return _per_text(df, vocabulary_file, text, columns, digests).drop(text)


def _per_text(df, vocabulary_file, text, columns, function) -> DataFrame:
    spark = df.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(vocabulary.read_file(vocabulary_file))
    names = [name for name, _, _ in columns]
    kept = df.drop(*names)
    schema = kept.schema
    for name, kind, _ in columns:
        schema = schema.add(name, kind)

    def run(batches):
        encoder = Encoder(vocabulary.parse(content.value))
        for batch in batches:
            rows = [function(encoder, value.as_py() or "") for value in batch.column(text)]
            arrays = [pa.array([row[k] for row in rows], kind) for k, (_, _, kind) in enumerate(columns)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], [*batch.schema.names, *names])

    return kept.withColumn(text, F.col(text).cast("string")).mapInArrow(run, schema)
