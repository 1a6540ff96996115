"""Ranked search and importance sampling on small made-up texts, against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from kelime.llm import ball_tree, byte_words, importance

DOCS = "doc_id long, text string, score string, item_id int"
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_words(text):
    """Words by the character classes that the byte table stands for."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(SMALL))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few words with copies, ties and odd characters, and no text at all."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Çok", "ğ", "İx", " ", "\u0085", "naïve", "你好", "A1"]
    rows = [rng.choice([" ", ", ", "\n", "_"]).join(rng.choices(words, k=rng.randrange(1, 90))) for _ in range(300)]
    rows += [rows[0], rows[0], rows[5].upper(), None, "", " \t--", "w1", "\x00w2\x7fw3", "rare " + rows[7], "w1 " * 3000]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", i) for i, t in texts.items()], DOCS).repartition(3)


def test_words_equal_the_character_classes(texts, monkeypatch):
    monkeypatch.setattr(byte_words, "BLOCK", 7)
    for text in texts.values():
        found = [w.decode() for block in byte_words.word_blocks((text or "").encode()) for w in block]
        assert found == brute_words(text)


def test_ranks_equal_brute_force(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(ball_tree, "TREE", 64)
    monkeypatch.setattr(ball_tree, "LEAF", 4)
    monkeypatch.setattr(ball_tree, "BLOCK_QUERIES", 7)
    rng = random.Random(4)
    items = [(i, " ".join(rng.choices(brute_words(texts[i]), k=6))) for i in range(20)]
    items += [(20, None), (21, "unknown words"), (22, "rare RARE w1"), (None, "w5"), (23, "w5")]
    got = ball_tree.rank(docs, spark.createDataFrame(items, "item_id long, text string"), 10).collect()
    counts = {d: Counter(brute_words(t)) for d, t in texts.items()}
    holders = Counter(w for c in counts.values() for w in c)
    n_docs, total = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    expected = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            m = 10 + 90 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(brute_words(text)) if c[w])
            scores += [(-score, doc)] if score > 0 else []
        expected += [(item, at + 1, doc, -score) for at, (score, doc) in enumerate(sorted(scores)[:10])]
    assert Counter(map(tuple, got)) == Counter(expected)


def test_search_of_empty_tables_finds_nothing(spark, docs):
    items = spark.createDataFrame([(1, "w1"), (2, None)], "item_id long, text string")
    assert ball_tree.rank(docs.limit(0), items).collect() == []
    assert ball_tree.rank(docs, items.limit(0)).collect() == []
    assert ball_tree.rank(docs, items.filter("text IS NULL")).collect() == []


def test_bounds_rule_out_most_leaves_of_clustered_vectors():
    # Made-up vectors: 16 topics with 20 terms each; a query asks for the terms of one topic.
    rng = np.random.default_rng(5)
    topic = rng.integers(0, 16, 4096)
    terms = np.concatenate([20 * t + np.sort(rng.choice(20, 8, replace=False)) for t in topic]).astype(np.int32)
    rows = ball_tree.Vectors(np.arange(4096), np.arange(0, 4097 * 8, 8), terms, rng.integers(1, 10**9, len(terms)))
    queries = ball_tree.Queries([np.arange(20 * t, 20 * t + 20) for t in range(16)], 320)
    best = [[] for _ in range(16)]
    leaves = 4096 // ball_tree.LEAF
    assert ball_tree.search(ball_tree.grow(rows, queries), queries, best, 10) < 16 * leaves / 4
    sums = rows.values.reshape(-1, 8).sum(axis=1)
    for t, found in enumerate(best):
        own = np.flatnonzero(topic == t)
        assert sorted(found, reverse=True) == sorted(((int(sums[i]), -int(i)) for i in own), reverse=True)[:10]


def brute_buckets(text):
    words = brute_words(text)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_draw_equals_brute_force(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(byte_words, "BLOCK", 50)
    target = [" ".join(f"w{i}" for i in range(at, at + 12)) for at in range(10)] + [None, ""]
    got = {r.doc_id: r for r in importance.draw(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    own = {d: brute_buckets(t) for d, t in texts.items()}
    ours, theirs = Counter(b for f in own.values() for b in f), Counter(b for t in target for b in brute_buckets(t))
    s, t = ours.total() + 10_000, theirs.total() + 10_000
    gain = [math.floor(1000 * math.log((theirs[b] + 1) * s / ((ours[b] + 1) * t))) for b in range(10_000)]
    scores = {}
    for doc, buckets in own.items():
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        scores[doc] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        assert (got[doc].n_words, got[doc].n_features) == (len(brute_words(texts[doc])), len(buckets))
        assert (got[doc].weight, got[doc].score) == (weight, scores[doc])
    long_enough = sorted((d for d in own if len(brute_words(texts[d])) >= 20), key=lambda d: (-scores[d], d))
    ranks = {d: at + 1 for at, d in enumerate(long_enough[:len(long_enough) * 5 // 100])}
    assert {d: r.rank for d, r in got.items()} == {d: ranks.get(d) for d in own} and len(ranks) > 5


def test_sample_prefers_target_text_and_keeps_columns(spark, docs):
    # Made-up corpus: a tenth of the texts speaks like the target.
    rng = random.Random(6)
    rows = [(i, " ".join(f"{'t' if i % 10 == 0 else 'o'}{rng.randrange(50)}" for _ in range(40)), "s", i) for i in range(1000)]
    corpus = spark.createDataFrame([*rows, (None, None, None, None)], DOCS)
    target = spark.createDataFrame([(" ".join(f"t{i}" for i in range(50)),)], "text string")
    drawn = importance.sample(corpus, target).collect()
    assert len(drawn) == 50 and all(r.doc_id % 10 == 0 and r.score == "s" for r in drawn)
    assert importance.draw(corpus, target.limit(0)).count() == 1001
    assert importance.draw(corpus.limit(0), target).collect() == []
