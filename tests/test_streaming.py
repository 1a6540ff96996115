"""Streaming sinks: restart without loss or duplicates, idempotent merges, final windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kelime.streaming import articles as SA
from kelime.streaming import lookups as SL

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)

# Made-up deliveries: one path delivered twice, a manifest, an invalid name, a split copy.
DELIVERIES = [
    (1, "news/spor/spor001.txt", "maç\r\nbitti\n", 10, T0, T0),
    (2, "news/spor/file_list.txt", "spor001.txt", 5, T0, T0 + dt.timedelta(minutes=1)),
    (3, "news/spor/train/spor002.txt", "gol", 3, T0, T0 + dt.timedelta(minutes=2)),
    (4, "news/hava/Hava3.txt", "yağmur", 6, T0, T0 + dt.timedelta(minutes=3)),
    (5, "news/spor/spor001.txt", "maç yeniden", 11, T0, T0 + dt.timedelta(minutes=4)),
]


def _files(spark, rows):
    return spark.createDataFrame(rows, SA.ARTICLE_FILES_SCHEMA)


def test_ingest_survives_restart(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _files(spark, DELIVERIES[:2]).coalesce(1).write.mode("append").parquet(landing)
    SA.ingest_articles(SA.read_article_stream(spark, landing, 1), out, ckpt).awaitTermination()
    _files(spark, DELIVERIES[2:]).coalesce(1).write.mode("append").parquet(landing)
    SA.ingest_articles(SA.read_article_stream(spark, landing, 1), out, ckpt).awaitTermination()
    SA.ingest_articles(SA.read_article_stream(spark, landing, 1), out, ckpt).awaitTermination()
    rows = {r["file_id"]: r for r in spark.read.parquet(out).collect()}
    assert sorted(rows) == [1, 3, 4, 5]
    assert rows[1]["text"] == "maç\nbitti" and rows[1]["split"] == "top" and rows[1]["label"] == 4.0
    assert rows[3]["split"] == "train" and rows[3]["id"] == 2
    assert (rows[4]["category"], rows[4]["label"], rows[4]["id"]) == ("InvalidCategory", 5.0, 0)


def test_merge_is_order_free_and_idempotent(spark, tmp_path):
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    SA.merge_articles(_files(spark, DELIVERIES), a, buckets=4)
    for chunk in (DELIVERIES[4:], DELIVERIES[:2], DELIVERIES[2:4], DELIVERIES[:2]):
        SA.merge_articles(_files(spark, chunk), b, buckets=4)
    got_a = sorted(tuple(r) for r in SA.current_articles(spark, a).collect())
    got_b = sorted(tuple(r) for r in SA.current_articles(spark, b).collect())
    assert got_a == got_b
    cur = {r["path"]: r for r in SA.current_articles(spark, a).collect()}
    assert cur["news/spor/spor001.txt"]["file_id"] == 5
    assert cur["news/spor/spor001.txt"]["versions"] == 2
    assert len(cur) == 4


def test_merge_reads_its_batch_once_and_keeps_nothing_cached(spark, tmp_path):
    table, seen = str(tmp_path / "t"), spark.sparkContext.accumulator(0)
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()

    def counted(batches):
        for b in batches:
            seen.add(b.num_rows)
            yield b

    files = _files(spark, DELIVERIES)
    for merges in (1, 2):
        SA.merge_articles(files.mapInArrow(counted, files.schema), table, buckets=4)
        assert seen.value == merges * len(DELIVERIES)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached
    assert SA.current_articles(spark, table).count() == 4


def test_merge_takes_nulls_repeated_rows_and_empty_batches(spark, tmp_path):
    # Made-up deliveries: no path, no id, no time, no content, and one row twice.
    path, t1 = "news/spor/spor001.txt", T0 + dt.timedelta(minutes=1)
    odd = [(1, None, "yolsuz", 6, T0, T0), (None, path, "gol", 3, T0, T0), (2, path, None, 0, T0, t1),
           (2, path, None, 0, T0, t1), (3, path, "zamansız", 8, T0, None), (4, "news/spor/a", "a", 1, T0, None)]
    table = str(tmp_path / "t")
    for chunk in (odd[:3], odd[3:], [], odd):
        SA.merge_articles(_files(spark, chunk), table, buckets=4)
    got = {r["path"]: tuple(r)[1:] for r in SA.current_articles(spark, table).collect()}
    assert got == {path: (2, None, t1, 3), "news/spor/a": (4, "a", None, 1)}


def test_hourly_windows_are_final_counts(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    rows = [(1, "distance", "a", T0), (2, "distance", "", T0 + dt.timedelta(minutes=59)),
            (3, "analogy", "a b c", T0 + dt.timedelta(hours=1)),
            (4, "distance", "EXIT", T0 + dt.timedelta(hours=2, minutes=5))]
    marker = [(9, "end", "", T0 + dt.timedelta(days=4))]
    for chunk in (rows[:2], rows[2:], marker, marker):
        spark.createDataFrame(chunk, SL.LOOKUPS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    SL.write_hourly_counts(SL.read_lookup_stream(spark, landing, 1), out, ckpt).awaitTermination()
    got = {(r["window_start"], r["tool"]): r["n"]
           for r in spark.read.parquet(out).filter(F.col("tool") != "end").collect()}
    assert got == {(T0, "distance"): 2, (T0 + dt.timedelta(hours=1), "analogy"): 1,
                   (T0 + dt.timedelta(hours=2), "distance"): 1}
