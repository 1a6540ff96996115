"""Streaming word lookups: answers per micro-batch and hourly counts per tool.

Answers need the blocked similarity search, which runs on static frames,
so every micro-batch is answered inside ``foreachBatch`` against the
static vector table and written to a folder named by its batch id.  A
replayed batch overwrites its own folder, which makes the output
exactly-once together with the checkpoint.

Hourly counts are a plain event-time aggregation: a three-day watermark on
``requested_at`` and append mode, so a window is written once, when no
row can still arrive for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelime.operators import vectors as VX

# Schema of the lookup log rows that land as Parquet files.
LOOKUPS_SCHEMA = "request_id long, tool string, query string, requested_at timestamp"


def read_lookup_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Lookup log rows as a stream of the Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(LOOKUPS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def answer_lookups(lookups: DataFrame, vectors: DataFrame, k: int = 40) -> DataFrame:
    """``(request_id, tool, rank, word, word_id, score)`` for distance and analogy lookups."""
    near = VX.nearest_words(lookups, vectors, k).withColumn("tool", F.lit("distance"))
    ana = VX.word_analogy(lookups, vectors, k).withColumn("tool", F.lit("analogy"))
    cols = ["request_id", "tool", "rank", "word", "word_id", "score"]
    return near.select(*cols).unionByName(ana.select(*cols))


def answer_stream(stream: DataFrame, vectors: DataFrame, out_path: str, checkpoint: str,
                  k: int = 40, available_now: bool = True) -> StreamingQuery:
    """Answer every micro-batch of lookups and write it under ``out_path/batch=<id>``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        (answer_lookups(batch, vectors, k).write.mode("overwrite")
         .parquet(f"{out_path}/batch={batch_id}"))

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_answers(spark: SparkSession, out_path: str) -> DataFrame:
    """All answers written by ``answer_stream``."""
    return spark.read.parquet(out_path).select("request_id", "tool", "rank", "word", "word_id", "score")


def hourly_counts(stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Lookups per tool in tumbling UTC hours, final once the watermark passes."""
    return (stream.withWatermark("requested_at", lateness)
            .groupBy(F.window("requested_at", "1 hour").alias("w"), "tool")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), "tool", "n"))


def write_hourly_counts(stream: DataFrame, out_path: str, checkpoint: str,
                        lateness: str = "3 days", available_now: bool = True) -> StreamingQuery:
    """Append final hourly windows to the Parquet table at ``out_path``."""
    writer = (hourly_counts(stream, lateness).writeStream.format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
