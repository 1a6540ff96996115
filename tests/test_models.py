"""Category models: training, choice, saved state, and scoring of tables and streams."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from kelime.plans import models
from kelime.sources import articles
from kelime.streaming import articles as streamed


def test_saved_forest_predicts_better_than_majority(spark, tables_dir, tmp_path):
    path = str(tmp_path / "forest")
    trained = models.train_forest_model(spark, tables_dir, path)
    assert sorted(r["category"] for r in trained.collect()) == ["ekonomi", "magazin", "saglik", "siyasi", "spor"]
    preds = models.predict_categories(spark, tables_dir, path)
    valid = preds.filter(F.col("path").rlike("^news/(ekonomi|magazin|saglik|siyasi|spor)/[a-z]+[0-9]+\\.txt$"))
    truth = F.regexp_extract("path", "/([a-z]+)[0-9]+\\.txt$", 1)
    row = valid.agg(F.avg((truth == F.col("category")).cast("double")).alias("acc"),
                    F.avg((truth == "magazin").cast("double")).alias("share")).first()
    assert row["acc"] > row["share"]
    assert preds.filter(F.col("category").isNull()).count() == 0


def test_logistic_regression_beats_majority_on_held_out_articles(spark):
    # The smallest tables hold only two test articles; the next scale holds a usable test split.
    preds = models.train_eval_logreg(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    row = preds.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc")).first()
    counts = [r["n"] for r in preds.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()]
    assert row["acc"] > max(counts) / sum(counts)


@pytest.fixture(scope="module")
def made_articles(spark, tmp_path_factory):
    """Made-up articles: each category has words of its own; lines end with CR LF and paragraphs are indented."""
    rng, rows = random.Random(2), []
    for category in ("ekonomi", "saglik", "spor"):
        for i in range(60):
            text = "\r\n".join("  " + " ".join(f"{category[:3]}{rng.randrange(20)} ortak{rng.randrange(20)}" for _ in range(4)) for _ in range(5))
            for folder in ("", "train/") if i % 4 else ("", "test/"):
                rows.append((f"news/{category}/{folder}{category}{i:03}.txt", text))
    rows += [("news/spor/spor900.txt", ""), ("news/spor/file_list.txt", "spor001.txt"), ("news/hava/hava001.txt", "spo1 spo2 spo3"),
             ("news/notes.md", "no"), ("news/spor/spaced.txt", "\n spo1\t\t spo2 \r\n\r\nspo3  "), ("news/spor/plain.txt", "spo1 spo2 spo3")]
    folder = str(tmp_path_factory.mktemp("made"))
    (spark.createDataFrame([(i, path, text, len(text)) for i, (path, text) in enumerate(rows)],
                           "file_id long, path string, content string, size_bytes long")
     .withColumns({"landed_at": F.timestamp_seconds("file_id"), "modified_at": F.timestamp_seconds("file_id")})
     .repartition(3).write.parquet(f"{folder}/article_files.parquet"))
    return folder


def test_forest_learns_from_the_tokens_that_it_scores(spark, made_articles, tmp_path):
    models.train_forest_model(spark, made_articles, str(tmp_path / "forest"))
    model = models.load_category_model(str(tmp_path / "forest"))
    # CR LF and indentation give empty tokens, which belong to the vocabulary.
    assert "" in model.stages[1].vocabulary
    docs = spark.read.parquet(f"{made_articles}/article_files.parquet")
    fitted = models.save_classifier("forest", articles.valid_top_articles(docs), str(tmp_path / "again"))
    again = models.load_category_model(str(tmp_path / "again"))
    labels = fitted.stages[0].labels
    scored = {r.file_id: labels[int(r.prediction)] for r in fitted.transform(docs.withColumn("category", F.lit("spor"))).collect()}
    assert scored == {r.file_id: r.category for r in models.predict_text(again, docs, "file_id").collect()}


def test_stream_is_classified_by_the_saved_model_across_a_restart(spark, made_articles, tmp_path):
    base = f"file://{tmp_path}"
    models.train_logreg_model(spark, made_articles, f"{base}/model")
    docs = spark.read.parquet(f"{made_articles}/article_files.parquet")
    for part in range(2):
        docs.filter(F.col("file_id") % 2 == part).write.mode("append").parquet(f"{base}/landing")
        query = streamed.classify_articles(streamed.read_article_stream(spark, f"{base}/landing", 1), f"{base}/model",
                                           f"{base}/table", f"{base}/progress")
        query.awaitTermination()
    got = {r.path: r.category for r in spark.read.parquet(f"{base}/table").collect()}
    assert spark.read.parquet(f"{base}/table").count() == len(got) == docs.filter("path LIKE '%.txt' AND path NOT LIKE '%file_list.txt'").count()
    assert got["news/hava/hava001.txt"] == got["news/spor/spaced.txt"] == got["news/spor/plain.txt"] == "spor"
    assert got["news/spor/spor900.txt"] in ("ekonomi", "saglik", "spor")
    held_out = [path.split("/")[1] == category for path, category in got.items() if "/test/" in path]
    assert len(held_out) == 45 and sum(held_out) > 40


def test_clusters_hold_every_article_once_and_follow_its_words(spark, made_articles):
    rows = models.cluster_articles_kmeans(spark, made_articles, k=3).collect()
    assert sum(r["n"] for r in rows) == 181
    assert {r["cluster"] for r in rows} <= {0, 1, 2} and all(r["n"] > 0 for r in rows)
    largest = {}
    for r in rows:
        largest[r["cluster"]] = max(largest.get(r["cluster"], 0), r["n"])
    assert sum(largest.values()) > 0.6 * 181


def test_topics_list_their_heaviest_words_without_stop_words(spark, tables_dir):
    rows = models.lda_topics(spark, tables_dir).collect()
    assert sorted((r["topic"], r["rank"]) for r in rows) == [(t, n) for t in range(5) for n in range(1, 11)]
    by_rank = sorted(rows, key=lambda r: (r["topic"], r["rank"]))
    assert all(a["weight"] >= b["weight"] for a, b in zip(by_rank, by_rank[1:]) if a["topic"] == b["topic"])
    assert all(0 < r["weight"] <= 1 and r["word"].isalpha() and len(r["word"]) >= 4 for r in rows)
    words = Counter()
    for r in articles.valid_top_articles(spark.read.parquet(f"{tables_dir}/article_files.parquet")).collect():
        words.update(w for w in r["text"].lower().split() if w.isalpha() and len(w) >= 4)
    assert not {r["word"] for r in rows} & {w for w, _ in sorted(words.items(), key=lambda x: (-x[1], x[0]))[:10]}
