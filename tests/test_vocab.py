"""Counting, vocabularies and pair counts against collections.Counter."""

from __future__ import annotations

from collections import Counter

from kelime.operators import vocab as V

# Made-up sentences; "a" is a hot word, "z" occurs once.
SENTENCES = [["a", "b", "a", "c"], ["a", "a", "a"], [], ["b", "c", "z"], ["a", "b"]]


def _frame(spark):
    return spark.createDataFrame([(i, s) for i, s in enumerate(SENTENCES)], "line_id long, words array<string>")


def test_term_counts(spark):
    got = {r["word"]: r["count"] for r in V.term_counts(_frame(spark)).collect()}
    assert got == Counter(w for s in SENTENCES for w in s)


def test_vocab_build_ranks_by_count_then_word(spark):
    got = V.vocab_build(V.term_counts(_frame(spark)), min_count=2).orderBy("word_id").collect()
    counts = Counter(w for s in SENTENCES for w in s)
    want = sorted(((w, c) for w, c in counts.items() if c >= 2), key=lambda x: (-x[1], x[0]))
    assert [(r["word"], r["count"], r["word_id"]) for r in got] == [(w, c, i) for i, (w, c) in enumerate(want)]


def test_bigram_counts_stay_inside_lines(spark):
    got = {(r["w1"], r["w2"]): r["count"] for r in V.bigram_counts(_frame(spark)).collect()}
    want = Counter((s[i], s[i + 1]) for s in SENTENCES for i in range(len(s) - 1))
    assert got == want


def test_term_vectors_hold_the_counts_of_known_words(spark):
    rows = [("a", ["x", "y", "x"]), ("b", []), ("c", None), ("d", ["unknown"]), ("e", ["z", "x", "unknown"])]
    tokens = spark.createDataFrame(rows, "path string, words array<string>")
    vocab = spark.createDataFrame([("x", 0), ("y", 1), ("z", 2)], "word string, word_id long")
    got = {r["path"]: r["features"].toArray().tolist() for r in V.term_vectors(tokens, vocab, ["path"]).collect()}
    assert got == {"a": [2, 1, 0], "b": [0, 0, 0], "c": [0, 0, 0], "d": [0, 0, 0], "e": [1, 0, 1]}
