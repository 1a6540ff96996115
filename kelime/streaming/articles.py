"""Streaming ingestion of article deliveries and a keyed table of current articles.

Two sinks are offered:

* ``ingest_articles`` appends every taken delivery, labelled from its file
  name, to a Parquet table through Spark's file sink.  The sink and the
  checkpoint folder together make the append exactly-once: a query stopped
  at any point and started again with the same checkpoint resumes after
  the last committed batch.
* ``merge_articles`` keeps one current row per path.  The table is stored
  in hash buckets of the path; a batch rewrites only the buckets it
  touches, with dynamic partition overwrite.  The merge is a grouped max
  plus a set union, so applying batches in any order, or the same batch
  twice, leaves the same table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelime.functions.text import strip_cr_and_final_newline
from kelime.session import path_exists
from kelime.sources import articles as A

# Schema of the article listing rows that land as Parquet files.
ARTICLE_FILES_SCHEMA = ("file_id long, path string, content string, size_bytes long, "
                        "modified_at timestamp, landed_at timestamp")


def read_article_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Article listing rows as a stream of the Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(ARTICLE_FILES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def labelled_deliveries(files: DataFrame) -> DataFrame:
    """Taken deliveries (``.txt``, not a manifest) with split and name labels.

    Works on batch and streaming frames alike: it is a filter and a
    projection, so a stream keeps no state for it.
    """
    name = A.file_name_of()
    ok = name.rlike(A.ARTICLE_NAME)
    category = F.when(ok, F.regexp_extract(name, A.ARTICLE_NAME, 1)).otherwise(F.lit(A.INVALID_CATEGORY))
    split = F.when(F.col("path").rlike(A.SPLIT_PATH),
                   F.regexp_extract("path", A.SPLIT_PATH, 2)).otherwise(F.lit("top"))
    return (files.filter(F.col("path").endswith(".txt") & (name != "file_list.txt"))
            .select("file_id", "path", split.alias("split"),
                    F.when(ok, F.regexp_extract(name, A.ARTICLE_NAME, 2).cast("long"))
                     .otherwise(F.lit(0).cast("long")).alias("id"),
                    category.alias("category"),
                    A.category_label(category).alias("label"),
                    strip_cr_and_final_newline("content").alias("text"),
                    "landed_at"))


def ingest_articles(stream: DataFrame, table_path: str, checkpoint: str,
                    available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Append labelled deliveries of ``stream`` to the Parquet table at ``table_path``."""
    writer = (labelled_deliveries(stream).writeStream.format("parquet")
              .option("path", table_path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def classify_articles(stream: DataFrame, model_path: str, table_path: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append ``(file_id, path, category)`` of every taken delivery, as the stored model predicts it.

    Each delivery is judged by its content alone and keeps no state.  The query
    loads the model when it starts, so a restart goes on with the same one.
    """
    taken = stream.filter(F.col("path").endswith(".txt") & (A.file_name_of() != "file_list.txt"))
    scored = PipelineModel.load(model_path).transform(taken.select("file_id", "path", "content"))
    writer = (scored.select("file_id", "path", F.col("predicted_category").alias("category"))
              .writeStream.format("parquet").option("path", table_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# --------------------------------------------------------------- keyed upsert

def _bucket(n: int):
    return F.pmod(F.xxhash64("path"), F.lit(n)).cast("int")


def _write_buckets(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


def _stored(spark: SparkSession, path: str, buckets: list[int]) -> DataFrame | None:
    """The given buckets of the table at ``path``, or None if there is none yet.

    A table that can't be read is an error.
    """
    return spark.read.parquet(path).filter(F.col("bucket").isin(buckets)) if path_exists(spark, path) else None


def merge_articles(batch: DataFrame, table_path: str, buckets: int = 64) -> None:
    """Merge article deliveries into the keyed table at ``table_path``.

    The table keeps two bucketed parts: ``deliveries``, the set of
    ``(path, file_id)`` ever delivered, and ``current``, one row per path
    with the latest ``landed_at`` (ties: larger ``file_id``) and
    ``versions``, the number of distinct deliveries.  Both are built with
    set semantics and a grouped max, so a replayed batch changes nothing.
    Aggregations combine map-side first, so a path delivered very often is
    never gathered whole in one task.  The batch is read once, and only
    buckets present in it are read and rewritten.
    """
    spark = batch.sparkSession
    cur_path, del_path = f"{table_path}/current", f"{table_path}/deliveries"
    rows = batch.select(_bucket(buckets).alias("bucket"), "path", "file_id", "content", "landed_at").persist()
    deliveries = None
    try:
        # At most ``buckets`` numbers; as constants they limit which folders are read.
        touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]

        deliveries = rows.select("bucket", "path", "file_id")
        old = _stored(spark, del_path, touched)
        if old is not None:
            deliveries = deliveries.unionByName(old.select("bucket", "path", "file_id"))
        deliveries = deliveries.distinct().persist()

        latest = rows
        old = _stored(spark, cur_path, touched)
        if old is not None:
            latest = latest.unionByName(old.select("bucket", "path", "file_id", "content", "landed_at"))
        best = F.max(F.struct("landed_at", "file_id", "content")).alias("_best")
        latest = latest.groupBy("bucket", "path").agg(best).select(
            "bucket", "path", "_best.file_id", "_best.content", "_best.landed_at")
        versions = deliveries.groupBy("bucket", "path").agg(F.count(F.lit(1)).alias("versions"))

        # A dynamic overwrite replaces the old files only after all new ones are written, so both plans may
        # read what they replace.  The deliveries come last: ``current`` is counted from the old ones.
        _write_buckets(latest.join(versions, ["bucket", "path"]), cur_path)
        _write_buckets(deliveries, del_path)
    finally:
        if deliveries is not None:
            deliveries.unpersist()
        rows.unpersist()


def current_articles(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed table as ``(path, file_id, content, landed_at, versions)``."""
    return spark.read.parquet(f"{table_path}/current").select(
        "path", "file_id", "content", "landed_at", F.col("versions").cast("long"))


def upsert_stream(stream: DataFrame, table_path: str, checkpoint: str, buckets: int = 64,
                  available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of ``stream`` into the keyed table."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_articles(batch, table_path, buckets)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
