"""Each text operator against a plain computation over rows made up for the test."""

import collections
import hashlib
import math
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from boxwatch.llm import bpe, exact, graph, licences, mixing, ngram_scores, pages, quality, simhash, token_counts, topk
from tests.test_plans import plan_of

WORDS = "the a cat Sat on mat été naïve 12 345 it's <|endoftext|> 日本 !! x y".split(" ")
SCHEMA = "doc_id bigint, text string, source string, digest string"


def rows():
    """Made-up texts: copies in other case, near copies, nulls, empty, blank and long ones, a repeated row."""
    rng = random.Random(7)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(60)]
    texts += [texts[0], texts[1].upper().replace("É", "é"), None, "", " \t\n", "aaaa" * 500, "word " * 5000, None]
    out = [(i, t, f"s{i % 4}" if i % 9 else None, "extra") for i, t in enumerate(texts)]
    return [*out, out[3], out[3], (None, "no key", "s1", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_tokens_match_the_tokenizers_library(docs, empty, vocabulary_file):
    library = Tokenizer.from_file(vocabulary_file)
    ids = [library.encode(t or "", add_special_tokens=False).ids for _, t, _, _ in rows()]
    want = collections.Counter(
        (r[0], len(i), hashlib.sha256(np.array(i, "<u4").tobytes()).hexdigest(),
         hashlib.sha256(library.decode(i, skip_special_tokens=False).encode()).hexdigest()) for r, i in zip(rows(), ids))
    got = bpe.encode_digests(docs.select("doc_id", "text"), vocabulary_file)
    assert collections.Counter(map(tuple, got.collect())) == want
    counts = token_counts.count_tokens(docs.select("doc_id", "text"), vocabulary_file)
    assert collections.Counter((r.doc_id, r.n_tokens) for r in counts.collect()) == collections.Counter(
        (r[0], len(i)) for r, i in zip(rows(), ids))
    encoded = bpe.encode(docs, vocabulary_file).where("doc_id = 5").first()
    assert encoded.token_ids == ids[5] and encoded.digest == "extra"
    assert bpe.encode(empty, vocabulary_file).count() == token_counts.count_tokens(empty, vocabulary_file).count() == 0


def test_exact_duplicates(docs, empty):
    groups = collections.defaultdict(list)
    for key, text, _, _ in rows():
        groups[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(key)
    got = exact.duplicate_groups(docs).collect()
    assert len(got) == len(rows())
    for r in got:
        keys = groups[r.text_sha256]
        assert r.group_size == len(keys)
        assert r.keep_id == max((k for k in keys if k is not None), default=None)
    assert sum(r.kept for r in got) == len(groups) == exact.drop_duplicates(docs).count()
    assert exact.duplicate_groups(empty).count() == 0


def test_cuckoo_index_grows_and_deletes():
    index = exact.CuckooIndex(buckets=2)
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(2000)]
    for i, d in enumerate(digests):
        assert index.find(d) is None
        index.insert(d, [i])
    assert all(index.delete(d) for d in digests[::2])
    assert [index.find(d) for d in digests] == [None if i % 2 == 0 else [i] for i in range(2000)]


def test_gray_index_finds_every_link():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    codes = np.unique(np.r_[centres, *[centres ^ np.uint64(1) << rng.integers(0, 40, 40, dtype=np.uint64)
                                       for _ in range(12)]])
    index = simhash.GrayIndex(codes, 16)
    label = np.arange(len(codes))
    near = (np.bitwise_count(index.codes[:, None] ^ index.codes) <= 3) & (
        index.codes[:, None] >> np.uint64(48) == index.codes >> np.uint64(48))
    while True:
        lower = np.where(near, label, len(codes)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    assert (index.groups(3) == label).all()


def test_near_duplicates(docs, empty):
    got = simhash.near_duplicates(docs).where("doc_id is not null").collect()
    prints = {r.doc_id: r.fingerprint % 2**64 for r in got}
    assert len(got) == len(rows()) - 1
    assert all(prints[k] == simhash.fingerprint((t or "").encode()) for k, t, _, _ in rows() if k is not None)
    component = {k: k for k in prints}
    for _ in prints:
        component = {k: min(component[j] for j in prints if (prints[j] ^ prints[k]).bit_count() <= 3) for k in prints}
    assert {r.doc_id: r.component_id for r in got} == component
    assert simhash.near_duplicates(empty).count() == 0


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)]
    got = dict(map(tuple, graph.components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}}


def test_mix_shares_the_total_by_weight(docs, empty):
    sizes, got = collections.Counter(), mixing.mix(docs).collect()
    for _, text, source, _ in rows():
        sizes[source] += len((text or "").encode().split())
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, rest, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while rest > 1e-6:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += rest * weight[s] / total
        rest = sum(max(0, target[s] - 3 * sizes[s]) for s in names)
        target = {s: min(t, 3 * sizes[s]) for s, t in target.items()}
        open_ = {s for s in names if target[s] < 3 * sizes[s]}
    taken = collections.Counter()
    for r in got:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(target[r.source]) and 0 <= r.taken <= 3 * r.size
    assert all(abs(taken[s] - target[s]) <= 1 for s in names) and len(got) == len(rows())
    assert mixing.mix(empty).count() == 0


def test_ngram_scores(docs, empty):
    texts = [(k, (t or "").encode().lower().split()) for k, t, _, _ in rows()]
    one = collections.Counter(w for _, t in texts for w in t)
    two = collections.Counter(p for _, t in texts for p in zip(t, t[1:]))

    def mean(t):
        total = math.log(0.4 * one[t[0]] / one.total())
        for a, b in zip(t, t[1:]):
            total += math.log(two[a, b] / one[a] if two[a, b] else 0.4 * one[b] / one.total())
        return total / len(t)

    want = {k: mean(t) if t else None for k, t in texts}
    got = ngram_scores.score(docs).collect()
    assert len(got) == len(texts)
    assert all(r.log_score == (want[r.doc_id] and pytest.approx(want[r.doc_id])) for r in got)
    assert ngram_scores.score(empty).count() == 0


def test_ngram_counts_are_sorted_one_range_at_a_time(docs, monkeypatch):
    whole = {(r.doc_id, r.n_words, r.log_score and round(r.log_score, 9)) for r in ngram_scores.score(docs).collect()}
    monkeypatch.setattr(ngram_scores, "BUCKET_WORDS", 200)
    scored = ngram_scores.score(docs)
    buckets = -(-sum(r.n_words for r in scored.collect()) // 200)
    dealt = [int(n) for n in re.findall(r"hashpartitioning\(bucket#\d+, (\d+)\)", plan_of(scored))]
    assert dealt and min(dealt) >= buckets > 8
    assert {(r.doc_id, r.n_words, r.log_score and round(r.log_score, 9)) for r in scored.collect()} == whole


def test_ngram_counts_take_one_python_worker_a_task(docs):
    stages = plan_of(ngram_scores.score(docs)).split("Exchange (")
    assert max(len(re.findall(r"In(?:Arrow|Pandas) \(\d+\)", stage)) for stage in stages) == 1


def test_a_full_range_of_ngram_counts_takes_little_memory():
    rng, size = np.random.default_rng(3), ngram_scores.BUCKET_WORDS // 4
    lists = [ngram_scores._packed(rng.integers(1, 2**64, size, np.uint64), np.sort(rng.integers(0, 2000, size, np.int32)),
                                  np.ones(size, np.int32), np.arange(2000) + 2000 * part, 2**64) for part in range(8)]
    tracemalloc.start()
    try:
        ngram_scores._weighed(pa.Table.from_batches(lists))
        assert tracemalloc.get_traced_memory()[1] < 200_000_000
    finally:
        tracemalloc.stop()


def test_licence_notices(spark, empty):
    filler = "one two three four five six seven"
    texts = [f"{filler} {text} {filler}" for _, text in licences.NOTICES] + [filler, None, "", "under the MIT License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    known = licences.notices(spark)
    got = {(r.doc_id, r.notice) for r in licences.find_licences(docs, known).collect()}
    assert got == {(i, i) for i in range(len(licences.NOTICES))}
    assert licences.find_licences(empty, known).count() == 0


def test_short_and_similar_licence_notices(spark):
    gnu = ("you can redistribute it under the terms of the GNU {}General Public License as published by the Free "
           "Software Foundation, either version {} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met: 2. Redistributions in binary form must reproduce the above copyright notice "
           "in the documentation and/or other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY")
    third = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
             "promote products derived from this software without specific prior written permission. ")
    want = {"Some prose.\nAll rights reserved.": {"LicenseRef-All-Rights-Reserved"}, "all rights reserved":
            {"LicenseRef-All-Rights-Reserved"}, "All rights are reserved.": set(), gnu.format("", 2): {"GPL-2.0"},
            gnu.format("", 3): {"GPL-3.0"}, gnu.format("Lesser ", "2.1"): {"LGPL-2.1"}, gnu.format("Lesser ", 3):
            {"LGPL-3.0"}, gnu.format("Affero ", 3): {"AGPL-3.0"}, bsd.format(""): {"LicenseRef-BSD", "BSD-2-Clause"},
            bsd.format(third): {"LicenseRef-BSD", "BSD-3-Clause"},
            "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"}}
    docs = spark.createDataFrame(list(enumerate(want)), "doc_id bigint, text string")
    got = {text: set() for text in want}
    for r in licences.find_licences(docs, licences.notices(spark)).collect():
        got[list(want)[r.doc_id]].add(r.licence)
    assert got == want


def test_page_text(spark):
    page = ('<html><head><title>t</title></head><body><nav>menu</nav><div class="ad">buy</div><div id="post-{0}">'
            "<h1>Title &amp; more</h1><p>First <b>bo</b>ld\n text {0}.<p>Second<br>line with enough words</div>"
            '<div class="comments">nice</div><script>var a="</p>";</script><footer>end</footer></body></html>')
    data = [(i, "http://h.example/x", page.format(i)) for i in range(4)] + [(8, None, None), (9, "bad", "")]
    got = {r.page_id: r.text for r in pages.extract(
        spark.createDataFrame(data, "page_id bigint, url string, html string")).collect()}
    assert got == {**{i: f"Title & more First bold text {i}. Second line with enough words" for i in range(4)}, 8: "", 9: ""}


@pytest.mark.parametrize("wrapper", ['div class="content with-sidebar"', 'div class="post no-comments"', "form", 'div id="widget"'])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_page_text_in_a_wrapper(wrapper, inner):
    page = (f"<body><{wrapper}><nav>menu</nav><{inner}><p>The whole text of the page.</{inner}>"
            f'<div class="ad">buy</div></{wrapper.split()[0]}></body>')
    assert pages.main_text(page, None) == "The whole text of the page."


def test_page_text_in_several_containers():
    lead, body = "lead " * 30, "body " * 70
    page = f'<body><div class="x"><div class="lead">{lead}</div><div class="body">{body}</div></div><footer>end</footer></body>'
    assert pages.main_text(page, None) == (lead + body).strip()
    # Another layout's path holds only a teaser here.
    other = f'<body><div class="teaser">short</div><div class="story">{body}</div></body>'
    assert body.strip() in pages.main_text(other, "/body/div.teaser")


@pytest.mark.parametrize("outer", ["article", "div"])
def test_page_text_keeps_the_headline_and_leaves_named_parts_out(outer):
    body = "body " * 70
    head = "<header><h1>Headline</h1></header>" if outer == "article" else '<div class="entry-header"><h1>Headline</h1></div>'
    parts = "".join(f'<div class="{name}"><p>no {name}</p></div>' for name in
                    ("site-footer", "cookie-banner", "ad-slot", "comment-list", "social_links"))
    page = f"<body><header>Site</header><{outer}>{head}<p>{body}</p>{parts}</{outer}>{parts}</body>"
    assert pages.main_text(page, None) == f"Headline {body.strip()}"


def test_quality_on_held_out_texts(spark, empty):
    """Made-up texts: bad ones hold words that no good one has."""
    rng = random.Random(1)
    good, bad = [f"w{i}" for i in range(50)], ["spam", "junk", "trash"]
    data = [(i, " ".join(rng.choices(good, k=40) + (rng.choices(bad, k=4) if i % 3 == 0 else []))) for i in range(600)]
    docs = spark.createDataFrame([*data, (None, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 3 != 0) for i in range(300)], "doc_id bigint, good boolean")
    got = quality.resample(docs, labels).where("doc_id >= 300").collect()
    assert sum(r.kept == (r.doc_id % 3 != 0) for r in got) >= 0.98 * len(got)
    assert quality.resample(docs, labels.limit(0)).where("not kept").count() == 0
    assert quality.resample(empty, labels).count() == 0


def test_quality_keeps_the_top_k_of_the_noisy_scores(spark, monkeypatch):
    monkeypatch.setattr(quality, "TEMPERATURE", 0.5)
    rng = random.Random(3)
    data = [(i, " ".join(rng.choices(["spam", *"abcdefgh"], k=rng.randint(0, 30))), "x") for i in range(500)]
    docs = spark.createDataFrame(data, "doc_id bigint, text string, kept string")
    labels = spark.createDataFrame([(i, "spam" not in t) for i, t, _ in data], "doc_id bigint, good boolean")
    got = quality.resample(docs, labels, columns=["doc_id"]).selectExpr("*", "xxhash64(doc_id) as h").collect()

    def noisy(r):
        return r.importance - 0.5 * math.log(-math.log((r.h % 2**40 + 0.5) / 2**40))

    kept = {r.doc_id for r in got if r.kept}
    assert kept == {r.doc_id for r in sorted(got, key=noisy)[-len(kept):]}
    # The noise matters: not simply the highest scores stay.
    assert 0 < len(kept) < 500 and kept != {r.doc_id for r in sorted(got, key=lambda r: r.importance)[-len(kept):]}
    assert quality.drawn_labels(labels, "doc_id", 100).count() in range(60, 140)


def test_quality_of_very_long_texts(spark):
    """Made-up texts: bad ones hold four bad words each, one good text in ten holds one by chance."""
    rng = random.Random(2)
    good, bad = [f"w{i}" for i in range(50)], ["spam", "junk", "trash"]

    def clean():
        return rng.choices(good, k=40) + (rng.choices(bad) if rng.random() < 0.1 else [])

    def junk():
        return rng.choices(good, k=40) + rng.choices(bad, k=4)

    data = [(i, " ".join(clean() if i % 3 else junk())) for i in range(300)]
    data += [(300 + i, " ".join(w for _ in range(50) for w in (clean() if i % 2 else junk()))) for i in range(20)]
    docs = spark.createDataFrame(data, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 3 != 0) for i in range(300)], "doc_id bigint, good boolean")
    kept = {r.doc_id for r in quality.resample(docs, labels).where("kept and doc_id >= 300").collect()}
    assert kept == set(range(301, 320, 2))


def test_top_k_with_ties_and_bad_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 300)
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in rng.integers(-2, 3, 6) / 4]) for i in range(900)]
    odd = [(2000, None), (2001, [1.0] * 5 + [None]), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6)]
    table = topk.integer_vectors(spark.createDataFrame(vectors + odd, "vec_id bigint, v array<double>"), "vec_id", "v")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_k(table, table.where("id % 50 = 0")).collect()}
    whole = np.floor(np.array([v for _, v in vectors]) * 256).astype(int)
    for q in range(0, 900, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        assert [got[q, n + 1] for n in range(5)] == [(i, scores[i]) for i in best]
