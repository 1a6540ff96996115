"""From raw documents to packed training sequences, one operator of ``kelime.llm`` a stage.

Every stage works on all documents that the one before it kept.  Its result is
written as Parquet under the shared checkpoint folder and read back, so a lost
executor repeats one stage at most.

The first stage gives each row a doc_id of its own, by which all stages tell
rows apart; ``given_id`` keeps the one that it came with and the windows name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelime.llm import mixing, packing, phrase_dedup, quality_rules, simhash
from kelime.llm.tables import store
from kelime.sources.tables import table


def identified(docs: DataFrame) -> DataFrame:
    """``docs`` with unique ids: a row whose doc_id is null or repeated gets a new one above all others."""
    given = F.col("doc_id").cast("long")
    repeated = store(docs.filter("doc_id IS NOT NULL").groupBy(given.alias("_repeated")).count()
                     .filter("count > 1").select("_repeated"), "repeated")
    above = (docs.agg(F.max(given)).first()[0] or 0) + 1
    new = F.lit(max(above, 0)) + F.monotonically_increasing_id()
    rows = docs.withColumn("given_id", given).join(repeated, given == F.col("_repeated"), "left")
    # Stored, since new ids must not change between the reads of a stage.
    return store(rows.withColumn("doc_id", F.when(F.col("given_id").isNull() | F.col("_repeated").isNotNull(), new)
                                 .otherwise(F.col("given_id"))).drop("_repeated"), "identified")


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``."""
    ids = store(kept.select(F.col("doc_id").alias("_kept")), "kept")
    return docs.join(ids, docs["doc_id"] == ids["_kept"], "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject; labels of repeated ids teach nothing."""
    docs = identified(docs)
    return _only(docs, quality_rules.judge(docs, table(spark, sf_dir, "labels")).filter("kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    groups = simhash.near_duplicates(docs)
    return _only(docs, groups.filter("doc_id = component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages from the texts, and documents of which nothing is left."""
    found = phrase_dedup.remove_repeats(docs).filter("kept.n_removed = 0 OR kept.n_removed < kept.n_words")
    changed = {"text": F.col("kept.text"), "n_chars": F.length("kept.text").cast("long")}
    return found.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mixing.mix(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into token windows."""
    return packing.pack(docs.select(F.col("given_id").alias("doc_id"), "text"), os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
