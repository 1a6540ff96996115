"""Jobs of the form ``job(spark, tables_dir)`` that apply the operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelime.llm import (
    ball_tree,
    hash_forest,
    importance,
    language_id,
    mixing,
    packing,
    page_template,
    phrase_dedup,
    quality_rules,
    quality_score,
    simhash,
    suffix_dedup,
    web_archives,
)
from kelime.session import scratch_path
from kelime.sources.tables import table


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints differ in at most two bits."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents by the base rules and a decision list learned from the labels."""
    judged = quality_rules.judge(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, and its source's size and target."""
    taken = mixing.copies(table(spark, tables_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens; ``TOKENIZER_DIR`` names the vocabulary's folder."""
    return packing.pack(table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents from the labels of three quarters of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = language_id.fold(F.col("doc_id"), 4) == 2
    found = language_id.identify(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of all documents from the labels of four fifths of them."""
    held_out = language_id.fold(F.col("doc_id"), 5) == 0
    found = quality_score.score(table(spark, tables_dir, "documents"),
                                table(spark, tables_dir, "labels").filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest other vectors of every hundredth embedding."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("v"))
    return hash_forest.nearest(vectors, vectors.filter("vec_id % 100 = 0"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of all web pages."""
    found = page_template.extract(table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 20-word passages that also start earlier from all documents."""
    found = phrase_dedup.remove_repeats(table(spark, tables_dir, "documents"))
    return found.select("row.doc_id", "kept.n_words", "kept.n_removed", "kept.kept_sha256")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove 400-byte strings that also start elsewhere from all documents."""
    found = suffix_dedup.remove_repeats(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return ball_tree.rank(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the twentieth of all documents that is likeliest to be benchmark text."""
    drawn = importance.draw(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all web pages into archive packages, copies as references, and list the records read back."""
    pages = web_archives.mark_revisits(table(spark, tables_dir, "pages"))
    packages = web_archives.write_packages(pages, scratch_path(spark, "archives"))
    return web_archives.read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
