"""Vocabulary files: ``word count`` per line, in rank order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelime.operators.vocab import rank_vocab


def read_vocab_file(spark: SparkSession, path: str, min_count: int = 5) -> DataFrame:
    """Load ``word count`` lines, sum repeated words, prune and rank again.

    Each line splits at its first space; lines without a number after it
    are skipped.  Returns ``(word, count, word_id)``.
    """
    raw = spark.read.text(path)
    word = F.regexp_extract("value", "^([^ ]*) ", 1)
    num = F.regexp_extract("value", "^[^ ]* ([0-9]+)\\s*$", 1)
    parsed = (raw.filter(F.col("value").rlike("^[^ ]* [0-9]+\\s*$"))
              .select(word.alias("word"), num.cast("long").alias("count")))
    summed = parsed.groupBy("word").agg(F.sum("count").alias("count"))
    return rank_vocab(summed.filter(F.col("count") >= min_count)).select("word", "count", "word_id")
