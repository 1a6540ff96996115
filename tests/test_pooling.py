"""Pooling of word vectors by document against NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from kelime.operators import vectors as VX


def test_a_word_brings_its_vector_once_to_a_block(spark):
    docs = spark.createDataFrame([(0, ["a", "b", "a"] * 50), (0, ["b", "x"]), (1, ["a"])], "_b int, words array<string>")
    vectors = spark.createDataFrame([(0, "a", [1.0]), (1, "b", [2.0]), (2, "a", [3.0])], "word_id long, word string, vector array<float>")
    rows = VX.vectors_by_block(docs, vectors).collect()
    assert sorted((r["_of"], r["word"], r["vec"]) for r in rows) == [(0, "a", [3.0]), (0, "b", [2.0]), (1, "a", [3.0])]


def test_pooled_documents_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(VX, "DOCS_PER_BLOCK", 7)
    rng = np.random.default_rng(5)
    table = rng.normal(size=(30, 4)).astype(np.float32)
    vectors = spark.createDataFrame([(i, f"w{i}", x.tolist()) for i, x in enumerate(table)], "word_id long, word string, vector array<float>")
    texts = {f"d{i}": rng.integers(0, 40, size=i * 3).tolist() for i in range(40)} | {"unknown": [35, 36]}
    docs = spark.createDataFrame([(k, [f"w{i}" for i in t]) for k, t in texts.items()] + [("null", None)], "path string, words array<string>")
    rows = {r["path"]: r for r in VX.pool_documents(docs, vectors).collect()}
    assert len(rows) == len(texts) + 1 and rows["null"]["n_known"] == 0 and rows["null"]["sum"] is None
    for path, ids in texts.items():
        own, row = table[[i for i in ids if i < 30]].astype(float), rows[path]
        assert (row["n_tokens"], row["n_known"]) == (len(ids), len(own))
        if len(own):
            assert all(np.allclose(row[c], getattr(own, c)(axis=0)) for c in ("sum", "min", "max"))
        else:
            assert row["sum"] is row["min"] is row["max"] is None


def test_documents_that_share_a_key_are_pooled_together(spark):
    docs = spark.createDataFrame([("d", ["a"]), ("d", ["b", "b"]), (None, ["a"])], "path string, words array<string>")
    vectors = spark.createDataFrame([(0, "a", [1.0]), (1, "b", [2.0])], "word_id long, word string, vector array<float>")
    rows = VX.pool_documents(docs, vectors).orderBy(F.col("n_tokens"), F.col("n_known")).collect()
    assert [(r["path"], r["n_tokens"], r["n_known"], r["sum"]) for r in rows] == [
        (None, 1, 0, None), ("d", 1, 3, [5.0]), ("d", 2, 3, [5.0])]
