"""Languages, phrases and spelling variants against plain computations over rows made up for the test."""

import collections
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxwatch.llm import language, phrases, spelling

SCHEMA = "doc_id bigint, text string, lang string, word string, n bigint"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def invented(rng, syllables, size):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(size))


def test_languages_of_held_out_texts(spark, empty):
    rng = random.Random(4)
    tongues = {"aa": ["ba", "lo", "mi", "tek"], "bb": ["schu", "ber", "ng", "ä"], "cc": ["ção", "que", "lo", "ê"]}
    data = [(i, invented(rng, tongues[name], rng.choice([8, 40, 3000])), name, "w", 1)
            for i, name in enumerate(rng.choices(list(tongues), [6, 2, 1], k=400))]
    odd = [(900, None, "aa", "w", 1), (901, "", None, "w", 1), (902, "12 !? 3", "bb", "w", 1), data[300], data[300],
           (None, data[301][1], data[301][2], "w", 1)]
    docs = spark.createDataFrame(data + odd, SCHEMA).repartition(3)
    model = language.train(docs.where("doc_id < 300"))
    got = language.identify(docs.withColumn("score", F.lit("replaced")), model).collect()
    assert len(got) == len(data + odd) and model.languages == ["aa", "bb", "cc"]
    assert all(0 <= r.score <= 1 and r.word == "w" for r in got)
    fresh = [r for r in got if r.doc_id is None or 300 <= r.doc_id < 900]
    assert sum(r.lang_pred == r.lang for r in fresh) >= 0.98 * len(fresh)
    assert {(r.doc_id, r.lang_pred, r.score) for r in got if (r.doc_id or 0) >= 900} == {
        (i, "und", 0.0) for i in (900, 901, 902)}
    assert {r.lang_pred for r in language.identify(docs, language.train(empty)).collect()} == {"und"}
    assert language.identify(empty, model).count() == 0


def test_kernel_weights_give_the_kernel_regression():
    """The summed n-gram weights score like kernels with every landmark."""
    rng = random.Random(5)
    texts = [invented(rng, ["ka", "to"] if i % 2 else ["mu", "ri", "to"], 30) for i in range(40)]
    model = language.fit(texts, ["x" if i % 2 else "y" for i in range(40)], landmarks=10)

    def kernel(a, b):
        shares = []
        for length in (1, 2, 3):
            left, right = ({f" {t} "[i:i + length] for i in range(len(t) + 3 - length)} for t in (a, b))
            shares.append(len(left & right) / (len(left) * len(right)) ** 0.5)
        return sum(shares) / 3

    rows = np.array([[kernel(a, b) for b in texts[:10]] for a in texts])
    target = np.array([[i % 2, 1 - i % 2] for i in range(40)]) - 0.5
    share = np.linalg.solve(rows.T @ rows + language.RIDGE * 40 * (rows[:10] + 1e-6 * np.eye(10)), rows.T @ target)
    assert np.allclose(language.scores(texts, model), rows @ share + 0.5, atol=0.02)


def phrase_rows(data, min_count, top):
    """The definition, phrase by phrase."""
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, *_ in data:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inner = {p[i:i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if a >= found[p[i:i + k]]}
        rows = []
        for p, a in found.items():
            if p not in inner:
                score, k = min((1000 * a * sizes[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, sizes[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("min_count", "top"), [(3, 2000), (5, 7)])
def test_phrases(spark, empty, monkeypatch, min_count, top):
    monkeypatch.setattr(phrases, "SLICE_CHARS", 500)
    monkeypatch.setattr(phrases, "CACHED_WORDS", 40)
    rng = random.Random(6)
    words = ["New", "york", "a", "the", "é", "日本", "of", "a,", "b.", "x\ty", "\x00", "end\n", "u v", "!"]
    data = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["aa", "bb", None]), "w", 1)
            for i in range(150)]
    data += [(200, None, "aa", "w", 1), (201, "", None, "w", 1), (202, "one copied line of text here " * 400, "aa", "w", 1),
             *[data[3]] * 6]
    docs = spark.createDataFrame(data, SCHEMA).repartition(3)
    got = sorted(map(tuple, phrases.collocations(docs, top=top, min_count=min_count).collect()))
    assert got == phrase_rows(data, min_count, top)
    assert phrases.collocations(empty).count() == 0


def test_word_ids_match_the_tables(spark):
    row = spark.sql("select xxhash64(concat('de', '\\0', 'été')) as id").first()
    every = phrases.SeenFilter(np.array([2**64 - 1], np.uint64))
    assert row.id % 2**64 == phrases.WordIds("de", every)["été".encode()]


def distance_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("slice_words", [20_000, 4])
def test_spelling_variants(spark, empty, monkeypatch, slice_words):
    monkeypatch.setattr(spelling, "CACHED_WORDS", 50)
    monkeypatch.setattr(spelling.near_words, "__defaults__", (slice_words,))
    rng = random.Random(8)
    base = ["letters", "Élément", "abcabcab", "aaaaaa", "strength", "ÿÿÿÿÿÿ", "short"]

    def damaged(word):
        i = rng.randrange(len(word))
        return rng.choice([word, word, word, word[:i] + word[i + 1:], word[:i] + "e" + word[i:], word[:i] + "a" + word[i + 1:]])

    data = [(i, "1".join(damaged(rng.choice(base)) for _ in range(40)), None, "w", 1) for i in range(300)]
    data += [(400, None, None, "w", 1), (401, "", None, "w", 1), (402, "LETTERS " * 5000, None, "w", 1), data[0], data[0]]
    counts = collections.Counter()
    for key, text, *_ in data:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            mark = zlib.crc32(f"{key}:{word}".encode())
            at = mark % len(word)
            counts[word if mark % 199 else word[:at] + word[at + 1:]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if distance_one(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    want = {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    got = spelling.spelling_variants(spark.createDataFrame(data, SCHEMA).repartition(3)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want and len(form) > 20
    assert spelling.spelling_variants(empty).count() == 0


def test_roots_of_a_chain(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(9)], "word string, form string")
    assert {tuple(r) for r in spelling.roots(chain).collect()} == {(f"w{i}", "w9") for i in range(9)}
