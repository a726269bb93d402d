"""Spelling variants: words one letter apart, found with bitsets per position and letter."""

from __future__ import annotations

import collections
import re
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxwatch.llm.common import written
from boxwatch.session import ship_package

RUN = re.compile("[a-zÀ-ÿ]+")  # in texts with A-Z lower-cased
DAMAGED = 199
MIN_LETTERS = 6
MIN_COUNT = 5
RATIO = 5
CACHED_WORDS = 1_000_000
SLICE_WORDS = 20_000


class PositionIndex:
    """For each position and letter, the set of words that have it there, as the bits of one integer.

    One operation on such integers treats all words at once. A search reads the
    query letter by letter and keeps the words without an error so far, those
    with one other letter, and those with one letter more, which are compared
    one position further on.
    """

    def __init__(self, words: list[str]):
        self.words = words
        self.at: dict[tuple[int, str], int] = collections.defaultdict(int)
        self.length: dict[int, int] = collections.defaultdict(int)
        for i, word in enumerate(words):
            bit = 1 << i
            self.length[len(word)] |= bit
            for place in enumerate(word):
                self.at[place] |= bit

    def one_apart(self, query: str) -> Iterator[int]:
        """Indexes of the words that are ``query`` with one letter replaced or inserted."""
        same, replaced = self.length.get(len(query), 0), 0
        start = inserted = self.length.get(len(query) + 1, 0)
        for i, letter in enumerate(query):
            here = self.at.get((i, letter), 0)
            replaced = replaced & here | same & ~here
            same &= here
            start &= here
            inserted = inserted & self.at.get((i + 1, letter), 0) | start
        found = replaced | inserted
        while found:
            low = found & -found
            yield low.bit_length() - 1
            found ^= low


def word_counts(df: DataFrame, key: str = "doc_id", text: str = "text", damaged: int = DAMAGED,
                min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of the runs of Latin letters in the texts, A-Z lower-cased.

    A run whose checksum with its document's key is a multiple of ``damaged``
    loses one letter, which plants known misspellings; 0 plants none.
    """
    ship_package(df.sparkSession)
    rows = df.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"),
                     F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))

    def run(batches):
        counts: collections.Counter = collections.Counter()

        def flush():
            kept = {w: n for w, n in counts.items() if len(w) >= min_letters}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for name, value in zip(batch.column("key").to_pylist(), batch.column("text")):
                found = collections.Counter(RUN.findall(value.as_py().lower().decode()))
                if damaged:
                    seed = zlib.crc32(f"{name}:".encode())
                    for word in [w for w in found if zlib.crc32(w.encode(), seed) % damaged == 0]:
                        at = zlib.crc32(word.encode(), seed) % len(word)
                        counts[word[:at] + word[at + 1:]] += found.pop(word)
                counts.update(found)
                if len(counts) > CACHED_WORDS:
                    yield flush()
        yield flush()

    return (rows.mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def near_words(words: DataFrame, slice_words: int = SLICE_WORDS) -> DataFrame:
    """``word, n_near, best`` for the words of ``words (word, n)`` that have near ones.

    Near words differ by one letter inserted, deleted or replaced; ``best`` is
    the struct ``(minus_n, word)`` of the most frequent, ties to the smallest.
    Of two near words with at least m letters each, the first or the last half
    of m - 1 letters agrees. So words meet by length and half. A group above
    ``slice_words`` is cut into slices, and each slice is searched for all of
    the group's words.
    """
    ship_package(words.sparkSession)

    def half(side, letters):
        """The first or last half of a word that has ``letters`` letters or one more."""
        size = F.ceil((letters - 1) / 2).cast("int")
        part = F.substr("word", F.lit(1), size) if side == 0 else F.substr("word", -size, size)
        return F.struct(letters.alias("letters"), F.lit(side).alias("side"), part.alias("half"))

    length = F.char_length("word")
    placed = words.select("word", "n", F.explode(F.array(
        *[half(side, letters) for side in (0, 1) for letters in (length, length - 1)])).alias("place"))
    sizes = placed.groupBy("place").agg(F.ceil(F.count(F.lit(1)) / slice_words).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("word"), F.col("slices")).cast("int")
    dealt = (placed.join(sizes.where("slices > 1"), "place", "left").fillna(1, "slices")
             .withColumn("own", own)
             .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
             .where((F.col("slice") == F.col("own")) | (F.col("place.letters") == length))
             .select("place.*", "slice", "word", "n", (F.col("slice") == F.col("own")).alias("indexed")))

    def search(batches):
        near: dict[str, list] = {}

        def add(word, other, n):
            entry = near.setdefault(word, [0, (0, "")])
            entry[0] += 1
            entry[1] = min(entry[1], (-n, other))

        def flush():
            found = [{"word": word, "n_near": count, "minus_n": best[0], "other": best[1]}
                     for word, (count, best) in near.items()]
            near.clear()
            return pa.RecordBatch.from_pylist(found, schema=schema)

        names = ("letters", "side", "half", "slice", "indexed", "word", "n")
        rows = chain.from_iterable(zip(*(batch.column(c).to_pylist() for c in names)) for batch in batches)
        for (letters, side, *_), group in groupby(rows, itemgetter(0, 1, 2, 3)):
            index, front = None, letters // 2
            for indexed, queries in groupby(group, itemgetter(4)):
                if indexed:
                    queries = list(queries)
                    index = PositionIndex([row[5] for row in queries])
                    totals = [row[6] for row in queries]
                for *_, query, n in queries if index else ():
                    for i in index.one_apart(query) if len(query) == letters else ():
                        other = index.words[i]
                        if side and query[:front] == other[:front]:
                            continue  # found by the first half
                        add(query, other, totals[i])
                        if len(other) > letters:
                            add(other, query, n)
                    if len(near) > CACHED_WORDS:
                        yield flush()
        yield flush()

    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("minus_n", pa.int64()), ("other", pa.string())])
    found = (dealt.repartition("letters", "side", "half", "slice")
             .sortWithinPartitions("letters", "side", "half", "slice", F.desc("indexed"))
             .mapInArrow(search, "word string, n_near bigint, minus_n bigint, other string"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct("minus_n", F.col("other").alias("word"))).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` of ``forms (word, form)``: the last word that following the forms leads to.

    Every round doubles how far each word has come. Forms must not form a ring.
    """
    reached = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = written(reached.join(further, "root", "left")
                          .select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(df: DataFrame, key: str = "doc_id", text: str = "text", damaged: int = DAMAGED,
                      min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """One row per word of ``min_letters`` letters that occurs ``min_count`` times: its likely right spelling.

    ``form`` is the most frequent word one letter apart, if it occurs ``ratio``
    times as often, and ``form_n`` its count; ``root`` is where following the
    forms ends, the word itself if it has none. ``n`` and ``n_near`` count the
    word and the words near it. Null texts have no words. See :func:`word_counts`
    for ``damaged``.
    """
    words = written(word_counts(df, key, text, damaged, min_letters, min_count), "vocabulary")
    is_form = -F.col("best.minus_n") >= ratio * F.col("n")
    matched = written(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, -F.col("best.minus_n")).alias("form_n")), "near-words")
    ends = roots(matched.where("form is not null").select("word", "form"))
    return (matched.join(ends, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
