"""Corpus operators on small made-up rows, against brute force, exact round trips and known answers."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kelime.llm import (hash_forest, language_id, mixing, packing, page_template, phrase_dedup, quality_rules,
                        quality_score, simhash, suffix_dedup)

DOCS = "doc_id long, text string, source string, spans string, fp int"


def _words(rng, n, size=3000):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, a shared passage, edits, repeats inside a text, and odd rows."""
    rng = random.Random(5)
    shared = _words(rng, 120)
    rows = [" ".join(_words(rng, rng.randrange(30, 300))) for _ in range(30)]
    rows += [" ".join(_words(rng, rng.randrange(5, 40)) + shared + _words(rng, 30)) for _ in range(12)]
    edited = rows[3].split(" ")
    edited[len(edited) // 2] = "edited"
    rows += [rows[0], rows[0], " ".join(edited), " ".join(shared[:70] + ["x"] + shared[:70])]
    rows += [None, "", " \n\t ", "one", "çok ğüzel — 你好 " * 300, " ".join(_words(rng, 20_000, 10**6))]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "clash", i) for i, t in texts.items()], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_phrase_removal_equals_brute_force(docs, texts, empty):
    got = {r.row.doc_id: r.kept for r in phrase_dedup.remove_repeats(docs).collect()}
    seen: set[bytes] = set()
    for doc, text in texts.items():
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 19):
            window = b" ".join(words[i:i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        left = b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert (got[doc].n_words, got[doc].n_removed) == (len(words), len(gone))
        assert got[doc].kept_sha256 == hashlib.sha256(left).hexdigest()
        assert " ".join(got[doc].text.split()).encode() == left or doc == 52
    assert phrase_dedup.remove_repeats(empty).count() == 0


def test_byte_removal_equals_brute_force(docs, texts, empty):
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    raw = {doc: (text or "").encode() for doc, text in texts.items()}
    counts = Counter(b[i:i + 400] for b in raw.values() for i in range(len(b) - 399))
    for doc, data in raw.items():
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 399):
            if counts[data[i:i + 400]] > 1:
                gone[i:i + 400] = True
        runs = int(np.sum(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        assert (got[doc].n_bytes, got[doc].n_removed, got[doc].n_spans) == (len(data), int(gone.sum()), runs)
        assert bytes(got[doc].kept) == bytes(np.frombuffer(data, np.uint8)[~gone])
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_texts_with_equal_running_sums_are_told_apart(spark):
    # Made-up words of 1,024 letters that every polynomial hash modulo 2^64 takes for equal.
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = one.translate(str.maketrans("ab", "ba"))
    rest = [f"w{i}" for i in range(20)]
    docs = spark.createDataFrame([(i, " ".join([*rest[:10], word, *rest[10:]])) for i, word in enumerate((one, other, one))],
                                 "doc_id long, text string")
    assert {r.row.doc_id: r.kept.n_removed for r in phrase_dedup.remove_repeats(docs).collect()} == {0: 0, 1: 0, 2: 21}


def test_shared_prefixes_of_suffixes():
    rng = np.random.default_rng(0)
    symbols = np.append(rng.integers(0, 3, 500), 999)
    order, same = suffix_dedup.shared_prefixes(symbols, 6)
    for k in range(1, len(order)):
        a, b = symbols[order[k - 1]:][:6].tolist(), symbols[order[k]:][:6].tolist()
        assert a <= b and same[k] == (a == b and len(a) == 6)


def test_repeated_starts_equal_brute_force():
    rng = random.Random(3)
    for _ in range(50):
        base = bytes(rng.choices(b"ab", k=60))
        pieces = [base[at:at + rng.randint(8, 40)] + bytes(rng.choices(b"abcd", k=rng.randint(0, 12)))
                  for at in rng.choices(range(20), k=4)] + [b"a" * rng.randint(8, 30)]
        counts = Counter(p[i:i + 8] for p in pieces for i in range(len(p) - 7))
        expected = [[i for i in range(len(p) - 7) if counts[p[i:i + 8]] > 1] for p in pieces]
        for symbol in (1, 2, 4):
            assert [f.tolist() for f in suffix_dedup.repeated_starts(pieces, 8, symbol)] == expected


def test_crowded_passage_loses_the_same_bytes(spark, monkeypatch):
    rng, passage = random.Random(4), " ".join(_words(random.Random(5), 120))
    docs = spark.createDataFrame([(i, " ".join([*_words(rng, 80 + i % 3), passage, *_words(rng, 80)]))
                                  for i in range(40)], "doc_id long, text string")
    results = []
    for limit in (256, 2):
        monkeypatch.setattr(suffix_dedup, "SHARD_PIECES", limit)
        results.append({r.doc_id: (r.n_removed, r.kept_sha256) for r in suffix_dedup.remove_repeats(docs).collect()})
    assert results[0] == results[1]
    assert all(n >= len(passage) for n, _ in results[0].values())


def test_near_duplicates_equal_all_pairs(spark, empty):
    rng, base = random.Random(1), _words(random.Random(2), 400)
    rows = [" ".join(base[:i] + ["new"] + base[i:]) for i in range(0, 400, 5)]
    rows += [" ".join(_words(rng, 40)) for _ in range(100)] + [None, "", "A b C", "a B c", rows[0]]
    docs = spark.createDataFrame([(i + 5, t, None, None, None) for i, t in enumerate(rows)] + [(5, rows[0], None, None, None)], DOCS)
    got = {r.doc_id: (r.fp, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    parent = {d: d for d in got}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d
    for a in got:
        for b in got:
            if a < b and ((got[a][0] ^ got[b][0]) & (2**64 - 1)).bit_count() <= 2:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    assert {d: c for d, (_, c) in got.items()} == {d: root(d) for d in got}
    assert len(set(map(root, got))) < len(got) - 20
    assert got[185][0] == 0 == got[186][0] and got[187] == got[188]
    assert simhash.near_duplicates(empty).count() == 0


def test_packing_is_an_exact_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack(docs, folder).collect()
    for doc, text in {**texts, 3: texts[3]}.items():
        ids = np.array(full.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own, at = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start), 0
        for r in own:
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    sizes = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sizes[r.sequence_id]
        sizes[r.sequence_id] += r.length
    assert max(sizes.values()) <= 1024 and sum(n < 1024 for n in sizes.values()) <= 3
    assert packing.encoder(folder)("a<|endoftext|>b").tolist() == full.encode("a<|endoftext|>b", add_special_tokens=False).ids
    assert packing.pack(empty, folder).count() == 0


def test_mix_meets_targets(spark, empty):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), s, None, None)
            for i in range(3000) for s in [rng.choice(["a", "a", "a", "b", "c", None])]]
    docs = spark.createDataFrame([*rows, (9000, None, "a", None, None), (9001, "", "empty", None, None)], DOCS)
    got = mixing.copies(docs).collect()
    size = {s: sum(r.size for r in got if r.source == s) for s in {r.source for r in got}}
    target = {r.source: r.target for r in got}
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for s in size:
        assert target[s] <= 3 * size[s]
        assert sum(r.size * r.copies for r in got if r.source == s) == pytest.approx(target[s], rel=0.03)
    # "empty" has no words: its share goes to the others, by 5 (a), 2 (b), 1 (c) and 2 (null).
    assert target["b"] == pytest.approx(min(3 * size["b"], 2 * target["c"]), rel=0.01) and max(r.copies for r in got) <= 3
    assert sorted(map(tuple, mixing.copies(docs).collect()), key=repr) == sorted(map(tuple, got), key=repr)
    assert Counter(r.doc_id for r in mixing.mix(docs).collect()) == Counter({r.doc_id: r.copies for r in got if r.copies})
    assert mixing.copies(empty).count() == 0 == mixing.mix(empty).count()


def test_quality_rules_learn_symbol_noise(spark, empty):
    rng = random.Random(4)
    rows = {i: " ".join(w + "#$%" * (i % 4 == 0) for w in _words(rng, 60)) for i in range(400)}
    rows |= {1001: None, 1002: "", 1003: "a b c d e " * 9, 1004: "short text"}
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows.items()], DOCS)
    labels = spark.createDataFrame([(i, None if i == 7 else int(i % 4 != 0)) for i in range(300)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.judge(docs, labels).collect()}
    assert all(got[i].kept == (i % 4 != 0) for i in range(400))
    assert all(got[i].base_failed and not got[i].kept for i in (1001, 1002, 1003, 1004))
    assert (got[1003].n_words, got[1003].n_repeat_words, got[1001].n_words) == (45, 45, 0)
    assert quality_rules.judge(docs, labels.limit(0)).filter("kept").count() == 400
    assert quality_rules.judge(empty, labels).count() == 0


def test_quality_scores_hold_out_accuracy(spark, empty):
    rng = random.Random(6)
    rows = [(i, " ".join(w + "|" * (i % 3 == 0) for w in _words(rng, 50)), None, None, None) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(400)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality_score.score(docs, labels).collect()}
    assert len(got) == 601 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == (i % 3 != 0) for i in range(400, 600)]) > 0.95
    assert quality_score.score(empty, labels).count() == 0
    assert quality_score.isotonic(np.array([1.0, 3, 2, 4]), np.ones(4)).tolist() == [1, 2.5, 2.5, 4]


def test_language_by_compression(spark, empty):
    # Made-up languages: words from two sets of syllables.
    rng = random.Random(8)
    syllables = {"xx": ["ka", "to", "mi", "ru", "shi"], "yy": ["ber", "ung", "sch", "lich", "ein"]}
    make = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 4))) for _ in range(n))
    known = spark.createDataFrame([(make(lang, 80), lang) for lang in syllables for _ in range(40)] + [(None, "xx"), ("x", None)],
                                  "text string, lang string")
    rows = [(i, make("xx" if i % 2 else "yy", 30), None, None, None) for i in range(100)]
    docs = spark.createDataFrame([*rows, (200, None, None, None, None), (201, "12 — 34! ½ ① Ⅷ", None, None, None)], DOCS)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, known).collect()}
    assert np.mean([got[i][0] == ("xx" if i % 2 else "yy") for i in range(100)]) > 0.95
    assert got[200] == ("und", 0.0) == got[201]
    assert {r.lang_pred for r in language_id.identify(docs, known, min_margin=0.99).collect()} == {"und"}
    assert language_id.identify(empty, known).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(5000, 16)).astype(np.float32)
    points[100:140] = points[0]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(6000, None), (6100, [0.0] * 16), (6200, [float("nan")] * 16), (6300, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows, "vec_id long, v array<float>")
    got = hash_forest.nearest(table, table.filter("vec_id % 100 = 0")).collect()
    found = {q: [r for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] for q in range(0, 5000, 100)}
    assert len(got) == 500 and [r.vec_id for r in found[0]] == list(range(100, 110))
    recall = []
    for q, own in found.items():
        distance = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(axis=1))
        assert [r.score for r in own] == pytest.approx([distance[r.vec_id] for r in own], abs=1e-12)
        distance[q] = np.inf
        recall.append(len({r.vec_id for r in own} & set(np.lexsort((np.arange(5000), distance))[:10].tolist())) / 10)
    assert np.mean(recall) >= 0.9
    assert hash_forest.nearest(table.limit(0), table.limit(0)).count() == 0


def test_page_texts(spark):
    page = ("<html><head><title>T</title><script>if (a < b) x('</p>')</script></head><body><nav><a href='/'>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>Head {0}</h1><p class=note>Read our terms</p>"
            "<p>One &amp; <b>two</b>\n  {0} &lt;x&gt;<p>Three<br>four {0}</p><section id=comments><p>Nice {0}</p></section>"
            "</article><aside>More</aside><footer>&copy; us</footer></body></html>")
    rows = [(i, "http://Host.example/a", page.format(i)) for i in range(8)]
    plain = "<body><div><h1>Head {0}</h1><p>Read our terms</p><p>Text {0}</p></div></body>"
    rows += [(i + 40, "https://plain.example/b", plain.format(i)) for i in range(8)]
    rows += [(20, None, None), (21, "x", ""), (22, "http://one.example", "<p>Only <i>this</i>"), (23, "http://one.example", "plain < text")]
    got = {r.page_id: r.text for r in page_template.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    # "Read our terms" stands on every page: it belongs to the template, inside a marked article, too.
    assert got[3] == "Head 3\n\nOne & two 3 <x>\n\nThree four 3"
    assert got[43] == "Head 3\n\nText 3"
    assert (got[20], got[21], got[22], got[23]) == ("", "", "Only this", "plain < text")


def _page_texts(spark, pages):
    rows = [(i, "http://host.example/a", page) for i, page in enumerate(pages)]
    found = page_template.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_template_texts_go_from_marked_articles_of_each_layout(spark):
    # Made-up pages: two layouts of half the host each, and one story stored nine times.
    news = "<body><main><p>Story {0}</p><div class=line>Tell your friends</div></main></body>"
    blog = "<body><div class=blog><main><p>Post {0}</p><div class=line>More from us</div></main></div></body>"
    copy = "<body><div class=special><main><h2>Rare</h2><p>Stored often</p></main></div></body>"
    got = _page_texts(spark, [p.format(i) for i in range(8) for p in (news, blog)] + [copy] * 9)
    assert got == [f"{kind} {i}" for i in range(8) for kind in ("Story", "Post")] + ["Rare\n\nStored often"] * 9


def test_names_around_an_article_do_not_hide_it(spark):
    body = "<h1>Head</h1><p>The text of the article</p>"
    pages = [f"<body class=has-sidebar><article>{body}</article></body>",
             f"<div id=content-with-sidebar><article>{body}</article></div><div class=sidebar>Other</div>",
             f"<article class='post comments-open'>{body}<div class=comments><p>Nice</p></div></article>",
             f"<form action=x><nav>Home</nav><div>{body}</div></form>",
             f"<main><div class=content-share>{body}</div></main>",
             f"<div class=with-sidebar>{body}</div><div class=ad>Buy</div>"]
    assert _page_texts(spark, pages) == ["Head\n\nThe text of the article"] * len(pages)


def test_names_that_repeat_words_of_an_article_do_not_hide_its_parts(spark):
    pages = [f"<body><nav id=menu>Home</nav><article><p>Story {i}, longer than what stands beside it</p>{part}</article></body>" for i, part in enumerate((
        "<h2 id='social-life'>Social life</h2><p>Text</p>", "<section id='related-work'><p>Related work</p></section>",
        "<p class='share-price note'>The price</p>", "<p id=menu>The menu</p>", "<div class='ad-free'><p>No adverts</p></div>",
        "<section id=comments><p>Nice</p></section>", "<div class='share-links'>Tell friends</div><p class=ad>Buy</p>",
        "<div class='related posts'><ul><li>Other</li></ul></div><div id='newsletter-box'>Join</div>"))]
    left = ["\n\nSocial life\n\nText", "\n\nRelated work", "\n\nThe price", "\n\nThe menu", "\n\nNo adverts", "", "", ""]
    assert _page_texts(spark, pages) == [f"Story {i}, longer than what stands beside it{text}" for i, text in enumerate(left)]


@pytest.mark.parametrize("part", ['<a "', '<a ="', "<a ='", "<div>", "<b>", "</ ", "<script ", "<!-- "])
def test_broken_pages_take_time_in_proportion_to_their_length(part):
    # Made-up pages of half a megabyte; quadratic work would take hours.
    began = time.monotonic()
    page_template.article("<article><p>Text</p></article>" + part * (500_000 // len(part)), set())
    assert time.monotonic() - began < 30


def test_packing_finds_neighbours_stored_far_apart(spark):
    # Made-up pairs of texts with nine tenths of their words in common, the halves in different partitions.
    rng = random.Random(2)
    pairs = [_words(rng, 60, 10**6) for _ in range(3000)]
    rows = [(i, " ".join(rng.sample(own, 57))) for i, own in enumerate(pairs + pairs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(4, "doc_id")
    windows: dict[int, set[int]] = {}
    for r in packing.pack(docs, os.environ["TOKENIZER_DIR"]).collect():
        windows.setdefault(r.doc_id, set()).add(r.sequence_id)
    assert np.mean([bool(windows[i] & windows[i + 3000]) for i in range(3000)]) > 0.8


def test_windows_of_short_texts_hold_only_neighbours():
    # Made-up texts of 20 tokens on five topics, 50 to a window, stored in turns; every text has common words, too.
    rng = random.Random(9)
    texts = [" ".join([f"common{i}" for i in range(12)] + rng.sample([f"t{at % 5}x{i}" for i in range(12)], 8))
             for at in range(500)]
    for window in packing.pack_shard([np.zeros(20, "<u4")] * 500, texts, 1000):
        assert len({at % 5 for at, _, _ in window}) == 1
    # The seed's common words find neighbours as well as its rare ones.
    index = packing.Index(["a b " + " ".join(f"r{i}" for i in range(20)), *(f"r{i}" for i in range(20)), "x", "a b"])
    assert set(index.neighbours(0, np.ones(23, bool))) == {*range(21), 22}


def test_phrases_of_a_crowded_anchor_are_dealt_to_bounded_shards(spark, monkeypatch):
    # Made-up families of two texts that differ at the end, all around one passage of 12 words.
    rng, passage = random.Random(7), [f"p{i}" for i in range(12)]
    rows = [" ".join([*before, *passage, *after, f"end{copy}", *_words(rng, 30)])
            for before, after in ((_words(rng, 20), _words(rng, 6)) for _ in range(300)) for copy in range(2)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    sizes, store = [], phrase_dedup.store

    def watched(df, name):
        kept = store(df, name)
        if name == "phrases":
            sizes.extend(len(r.phrases) for r in kept.collect())
        return kept
    monkeypatch.setattr(phrase_dedup, "store", watched)
    got = {r.row.doc_id: r.kept.n_removed for r in phrase_dedup.remove_repeats(docs).collect()}
    assert got == {i: 38 * (i % 2) for i in range(600)}
    assert sum(sizes) > 1000 and max(sizes) < 20 * phrase_dedup.SHARD_PIECES


def test_pipeline_keeps_texts_without_an_id_of_their_own(spark, tmp_path):
    # Made-up texts: rows 0 to 2 share an id, rows 3 and 4 have none, and row 5 is a copy of row 0.
    rng = random.Random(12)
    texts = [" ".join(_words(rng, 80)) for _ in range(12)]
    texts[5] = texts[0]
    ids = [7, 7, 7, None, None, *range(20, 27)]
    spark.createDataFrame([(i, t, "s") for i, t in zip(ids, texts, strict=True)],
                          "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.keep_one_of_each, corpus_pipeline.cut_repeats):
        docs = stage(spark, docs, str(tmp_path))
    assert Counter(r.text for r in docs.collect()) == Counter(set(texts))
    assert {r.doc_id for r in corpus_pipeline.pack_windows(spark, docs, str(tmp_path)).collect()} >= {7, None, 26}


def test_copies_of_a_text_take_one_place_in_a_dictionary(spark):
    # Made-up texts; one of them is there 200 times and has the smallest hash of all.
    texts = [f"text {chr(97 + i % 26)}{chr(97 + i // 26)} sample" for i in range(50)]
    known = spark.createDataFrame([(t, "xx") for t in texts], "text string, lang string")
    first = known.orderBy(F.xxhash64("text")).first().text
    found = language_id.dictionaries(known.union(spark.createDataFrame([(first, "xx")] * 200, known.schema)))
    assert found == language_id.dictionaries(known) and found["xx"].count(b"sample") == 50


def test_a_shard_is_indexed_without_an_array_for_every_term(monkeypatch):
    # Made-up texts whose words mostly occur once: a million words would otherwise be a million small arrays.
    monkeypatch.setattr(np, "split", None)
    texts = [f"both{at // 2} " + " ".join(f"w{at}x{i}" for i in range(50)) for at in range(200)]
    index, unused = packing.Index(texts), np.ones(200, bool)
    assert [index.neighbours(at, unused) for at in (0, 7)] == [[0, 1], [6, 7]]
    assert packing.Index(["alone"]).neighbours(0, unused[:1]) == []
