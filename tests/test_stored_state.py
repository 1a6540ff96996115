"""Stored tables and models that can't be read are errors, and stay as they are."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from kelime.operators.vocab import count_vectorize
from kelime.plans import models, vectors
from kelime.streaming import articles as SA

T0 = dt.datetime(2024, 1, 1)


def _tree(path):
    return {os.path.join(d, f): open(os.path.join(d, f), "rb").read() for d, _, names in os.walk(path) for f in names}


def test_merge_into_unreadable_table_raises_and_changes_nothing(spark, tmp_path):
    for part in ("current", "deliveries"):
        (tmp_path / "t" / part).mkdir(parents=True)
        (tmp_path / "t" / part / "part-0.parquet").write_bytes(b"damaged on purpose for this test")
    before = _tree(tmp_path / "t")
    rows = spark.createDataFrame([(1, "news/spor/spor001.txt", "gol", 3, T0, T0)], SA.ARTICLE_FILES_SCHEMA)
    with pytest.raises(Exception):
        SA.merge_articles(rows, str(tmp_path / "t"), buckets=2)
    assert _tree(tmp_path / "t") == before


def test_damaged_model_raises_and_is_not_replaced(spark, tables_dir, tmp_path):
    (tmp_path / "m" / "metadata").mkdir(parents=True)
    (tmp_path / "m" / "metadata" / "part-00000").write_text("damaged on purpose for this test")
    before = _tree(tmp_path / "m")
    with pytest.raises(Exception):
        models.predict_categories(spark, tables_dir, str(tmp_path / "m"))
    assert _tree(tmp_path / "m") == before


def test_vocabulary_keeps_every_term(spark):
    n = (1 << 18) + 1000
    tokens = spark.range(n, numPartitions=4).selectExpr("id AS path", "array(concat('w', id)) AS words")
    assert count_vectorize(tokens).count() == n


def test_article_in_both_splits_votes_with_its_own_text(spark, tmp_path):
    # Made up: spor001 is about "mac" in the test split and about "para" in the training split.
    files = [("news/spor/test/spor001.txt", "mac"), ("news/spor/train/spor001.txt", "para"),
             ("news/spor/train/spor002.txt", "mac"), ("news/ekonomi/train/ekonomi003.txt", "para")]
    spark.createDataFrame([(i, p, t, len(t), T0, T0) for i, (p, t) in enumerate(files)],
                          SA.ARTICLE_FILES_SCHEMA).write.parquet(str(tmp_path / "article_files.parquet"))
    spark.createDataFrame([(0, "mac", [1.0, 0.0]), (1, "para", [0.0, 1.0])],
                          "word_id long, word string, vector array<float>").write.parquet(str(tmp_path / "word_vectors.parquet"))
    got = vectors.knn_classify_articles(spark, str(tmp_path), k=1).collect()
    assert [tuple(r) for r in got] == [("spor001.txt", 4.0, 4.0)]


def test_measures_can_choose_different_neighbours(spark, tmp_path):
    # Made up: the test article points the way of the long vector but lies nearer to the short one.
    files = [("news/spor/test/spor001.txt", "a\r\na"), ("news/spor/train/spor002.txt", "b"),
             ("news/ekonomi/train/ekonomi003.txt", "c"), ("news/ekonomi/test/ekonomi004.txt", "unknown"),
             ("news/ekonomi/train/ekonomi005.txt", "")]
    spark.createDataFrame([(i, p, t, len(t), T0, T0) for i, (p, t) in enumerate(files)],
                          SA.ARTICLE_FILES_SCHEMA).write.parquet(str(tmp_path / "article_files.parquet"))
    spark.createDataFrame([(0, "a", [1.0, 0.0]), (1, "b", [9.0, 0.0]), (2, "c", [1.0, 1.0])],
                          "word_id long, word string, vector array<float>").write.parquet(str(tmp_path / "word_vectors.parquet"))
    got = vectors.knn_by_measure(spark, str(tmp_path), k=1, report_path=str(tmp_path / "report")).collect()
    assert {tuple(r) for r in got} == {
        ("cosine", "news/spor/test/spor001.txt", 4.0, 4.0, 1.0),
        ("euclidean", "news/spor/test/spor001.txt", 4.0, 0.0, -1.0),
        ("cosine", "news/ekonomi/test/ekonomi004.txt", 0.0, None, None),
        ("euclidean", "news/ekonomi/test/ekonomi004.txt", 0.0, None, None)}
    report = {r.measure: r.accuracy for r in spark.read.parquet(str(tmp_path / "report")).collect()}
    assert report == {"cosine": 0.5, "euclidean": 0.0}
