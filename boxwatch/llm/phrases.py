"""Phrases whose words occur together far more often than apart, from exact counts of all word sequences."""

from __future__ import annotations

import collections
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxwatch.llm.common import slices, written
from boxwatch.session import ship_package

BREAK = b"\xff"  # no UTF-8 text holds this byte
PIECE_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)
LONGEST = 5
MIN_COUNT = 100
SLICE_CHARS = 8_000_000
CACHED_WORDS = 1_000_000
FILTER_BITS = 27
NO_LANGUAGE = "und"


def words(text: bytes) -> list[bytes]:
    """Words of the text with A-Z lower-cased; ``BREAK`` stands between pieces."""
    return text.lower().translate(PIECE_ENDS).replace(BREAK, b" \xff ").split()


class SeenFilter(NamedTuple):
    """Bits set for the hashes of kept sequences; its size is fixed, and more sequences only let more others pass."""

    bits: np.ndarray

    def __contains__(self, one: int) -> bool:
        return bool(int(self.bits[(one >> 6) & (len(self.bits) - 1)]) >> (one & 63) & 1)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        slot = (hashes >> np.uint64(6)) & np.uint64(len(self.bits) - 1)
        return (self.bits[slot] >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)


class WordIds(dict):
    """Ids of one language's words, Spark's ``xxhash64`` of language and word; 0 for words left out and breaks."""

    def __init__(self, lang: str, kept: SeenFilter):
        super().__init__({BREAK: 0})
        self.prefix, self.kept = lang.encode() + b"\0", kept

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh64_intdigest(self.prefix + word, seed=42)
        self[word] = found if found in self.kept else 0
        return self[word]


class CountAutomaton:
    """Weighted acyclic automaton over word sequences.

    A state stands for the words that lead to it and weighs as much as there are
    sequences that pass through it, which is how often its words occur. States
    are added level by level: sorting the sequences by state and next word puts
    those that share the next state side by side.
    """

    def __init__(self, sequences: np.ndarray):
        """``sequences`` has one row per sequence: word ids, then 0s from where it ends."""
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # parent state, word, weight
        state = np.zeros(len(sequences), np.int64)
        for column in range(sequences.shape[1]):
            going = sequences[:, column] != 0
            sequences, state = sequences[going], state[going]
            label, next_word = np.unique(sequences[:, column], return_inverse=True)
            arcs, state, weight = np.unique(state * (len(label) + 1) + next_word, return_inverse=True,
                                            return_counts=True)
            parent, at = np.divmod(arcs, len(label) + 1)
            self.levels.append((parent, label[at], weight))

    def paths(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """All sequences of ``length`` words, one row each, and their weights."""
        state = np.arange(len(self.levels[length - 1][0]))
        columns = []
        for parent, label, _ in reversed(self.levels[:length]):
            columns.append(label[state])
            state = parent[state]
        return np.stack(columns[::-1], axis=1), self.levels[length - 1][2]


def seen_filter(hashes: DataFrame) -> SeenFilter:
    """The filter of the bigint column ``hash``. At most 2^21 rows of 64 bits reach the driver."""
    slot = F.shiftrightunsigned("hash", 6).bitwiseAND(F.lit((1 << FILTER_BITS - 6) - 1))
    bit = F.expr("shiftleft(1L, cast(hash & 63 as int))")
    rows = hashes.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    bits[rows["slot"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return SeenFilter(bits)


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, word, total`` of ``texts (lang, text)``; an empty word has the language's number of words."""
    def run(batches):
        counts: dict[str, collections.Counter] = collections.defaultdict(collections.Counter)

        def rows():
            found = [(lang, word.decode(), n) for lang, each in counts.items() for word, n in each.items()]
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(column) for column in zip(*found)], ["lang", "word", "total"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                each = counts[lang]
                found = words(text.as_py())
                each.update(found)
                each[b""] += len(found) - each.pop(BREAK, 0)
                if sum(map(len, counts.values())) > CACHED_WORDS:
                    yield rows()
        if counts:
            yield rows()

    return (texts.mapInArrow(run, "lang string, word string, total bigint")
            .groupBy("lang", "word").agg(F.sum("total").alias("total")))


def id_rows(batches, kept: SeenFilter):
    """The texts of each slice in one row of word ids, with 0s for words left out and at the end of pieces and texts."""
    known: dict[str, WordIds] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for start, part in slices(batch.column("text").to_pylist(), SLICE_CHARS):
            if sum(map(len, known.values())) > CACHED_WORDS:
                known.clear()
            ids = []
            for lang, text in zip(langs[start:], part):
                if lang not in known:
                    known[lang] = WordIds(lang, kept)
                found = words(text)
                ids += [np.fromiter(map(known[lang].__getitem__, found), np.uint64, len(found)), np.zeros(1, np.uint64)]
            yield np.concatenate(ids)


def sequence_counts(texts: DataFrame, lengths: range, words_kept: SeenFilter,
                    pairs_kept: SeenFilter | None = None) -> DataFrame:
    """``path, total`` for the word sequences of these lengths, as arrays of word ids.

    Only sequences of kept words, and of kept pairs if given, are counted. Each
    slice of texts builds one automaton, and the weights of equal paths add up.
    """
    shared = texts.sparkSession.sparkContext.broadcast((words_kept.bits, None if pairs_kept is None else pairs_kept.bits))
    longest = lengths.stop - 1

    def run(batches):
        words_kept, pairs_kept = (None if bits is None else SeenFilter(bits) for bits in shared.value)
        for row in id_rows(batches, words_kept):
            row = np.r_[row, np.zeros(longest, np.uint64)]
            linked = (row[:-1] != 0) & (row[1:] != 0)
            if pairs_kept is not None:
                linked[linked] = pairs_kept.passes(row[:-1][linked] >> np.uint64(17) ^ row[1:][linked])
            # A sequence starts where enough links follow each other, and ends at the first gap.
            starts = np.flatnonzero(np.lib.stride_tricks.sliding_window_view(linked, lengths.start - 1).all(axis=1))
            if not len(starts):
                continue
            found = row[starts[:, None] + np.arange(longest)]
            for column in range(lengths.start, longest):
                found[:, column] *= (found[:, column - 1] != 0) & linked[starts + column - 1]
            automaton = CountAutomaton(found)
            for length in lengths:
                path, total = automaton.paths(length)
                if len(path):
                    offsets = pa.array(np.arange(0, path.size + 1, length), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [pa.ListArray.from_arrays(offsets, pa.array(path.ravel().view(np.int64))),
                         pa.array(total.astype(np.int64))], ["path", "total"])

    return (texts.mapInArrow(run, "path array<bigint>, total bigint")
            .groupBy("path").agg(F.sum("total").alias("total")))


def frequent_sequences(texts: DataFrame, longest: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """``lang, word, id, total`` of the words and ``path, total`` of the sequences that occur ``min_count`` times.

    A sequence is at most as frequent as its parts. So words are counted first,
    then pairs of frequent words, then longer runs of frequent pairs. The first
    table also has each language's number of words, under an empty word.
    """
    one = written(word_counts(texts).where((F.col("word") == "") | (F.col("total") >= min_count))
                  .select("lang", "word", F.xxhash64(F.concat("lang", F.lit("\0"), "word")).alias("id"), "total"),
                  "word-counts")
    words_kept = seen_filter(one.where("word <> ''").select(F.col("id").alias("hash")))
    enough = F.col("total") >= min_count
    pairs = written(sequence_counts(texts, range(2, 3), words_kept).where(enough), "pair-counts")
    paths = one.where("word <> ''").select(F.array("id").alias("path"), "total").union(pairs)
    if longest > 2:
        pairs_kept = seen_filter(pairs.select(
            F.shiftrightunsigned(F.col("path")[0], 17).bitwiseXOR(F.col("path")[1]).alias("hash")))
        paths = paths.union(written(
            sequence_counts(texts, range(3, longest + 1), words_kept, pairs_kept).where(enough), "run-counts"))
    return one, paths


def collocations(df: DataFrame, top: int = 2000, min_count: int = MIN_COUNT, longest: int = LONGEST,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``longest`` words of one piece of text, pieces ending at
    ``.,;:!?`` and line breaks, and occurs ``a >= min_count`` times. Cut in two,
    its parts occur ``l`` and ``r`` times; of all cuts the one with the lowest
    ``score = floor(1000 * a * n / (l * r))`` counts, ``n`` being the language's
    number of words. A phrase inside a longer one that is as frequent is left
    out. A null text is empty and a null language is ``und``.
    """
    ship_package(df.sparkSession)
    texts = df.select(F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"),
                      F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    known, paths = frequent_sequences(texts, longest, min_count)
    spelled = known.where("word <> ''").select("id", "lang", "word")
    sizes = known.where("word = ''").select("lang", F.col("total").alias("n"))

    phrases = paths.where(F.size("path") > 1)
    # A phrase as frequent as a longer one is as frequent as one with a word less than that, so one more word decides.
    inside = (phrases.where(F.size("path") > 2)
              .select(F.explode(F.array(F.expr("slice(path, 1, size(path) - 1)"), F.expr("slice(path, 2, size(path) - 1)")))
                      .alias("path"), "total").distinct())
    whole = phrases.join(inside, ["path", "total"], "left_anti")
    cuts = (whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("path") - 1)))
            .withColumn("left", F.expr("slice(path, 1, k)"))
            .withColumn("right", F.expr("slice(path, k + 1, size(path) - k)")))
    language = spelled.select(F.col("id").alias("first"), "lang").join(F.broadcast(sizes), "lang")
    wide = "decimal(19,0)"
    scored = (cuts.join(paths.select(F.col("path").alias("left"), F.col("total").alias("l")), "left")
              .join(paths.select(F.col("path").alias("right"), F.col("total").alias("r")), "right")
              .withColumn("first", F.col("path")[0]).join(language, "first")
              .withColumn("score", F.expr(f"(cast(1000 * total as {wide}) * cast(n as {wide}))"
                                          f" div (cast(l as {wide}) * cast(r as {wide}))"))
              .groupBy("lang", "n", "path", F.col("total").alias("a"))
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "n", "path", "a", "cut.*"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    reached = written(scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= top), "phrases")
    text_of = (reached.select("path", F.posexplode("path").alias("at", "id")).join(spelled.select("id", "word"), "id")
               .groupBy("path").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
               .select("path", F.array_join("words.word", " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (reached.join(text_of, "path").withColumn("rank", F.row_number().over(order).cast("bigint"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
