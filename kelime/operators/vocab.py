"""Vocabularies, term counts and bag-of-words features.

Counting is ``explode`` + ``groupBy().count()``: a partial hash aggregate on
every map task, so a frequent word is combined locally before the shuffle.
Ranking the vocabulary uses the range-partitioned index of
``kelime.operators.ranking`` instead of a single-task window.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from kelime.operators.ranking import global_index, top_k_per_group
from kelime.session import freeze


def term_counts(tokens: DataFrame, words_col: str = "words") -> DataFrame:
    """``(word, count)``: how often each term occurs over all rows."""
    return (tokens.select(F.explode(words_col).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def rank_vocab(counts: DataFrame) -> DataFrame:
    """Number words 0.. by count descending, then word ascending (code points)."""
    return global_index(counts, [F.desc("count"), F.asc("word")], name="word_id")


def vocab_build(counts: DataFrame, min_count: int = 5) -> DataFrame:
    """``(word, count, word_id)``: words seen at least ``min_count`` times, ranked."""
    return rank_vocab(counts.filter(F.col("count") >= min_count))


def vocab_drop_top(counts: DataFrame, n: int = 20) -> DataFrame:
    """Drop the n most frequent terms as stop words and number the rest from 0."""
    stop = counts.orderBy(F.desc("count"), F.asc("word")).limit(n).select("word")
    rest = counts.join(F.broadcast(stop), "word", "left_anti")
    return rank_vocab(rest).select("word", "count", "word_id")


def doc_term_counts(tokens: DataFrame, vocab: DataFrame, key: str = "path",
                    words_col: str = "words") -> DataFrame:
    """``(key, word_id, count)`` against a given vocabulary; unknown words ignored."""
    occ = tokens.select(key, F.explode(words_col).alias("word"))
    per_doc = occ.groupBy(key, "word").agg(F.count(F.lit(1)).alias("count"))
    return per_doc.join(vocab.select("word", "word_id"), "word").select(key, "word_id", "count")


def fit_vocabulary(tokens: DataFrame, words_col: str = "words",
                   cap: int | None = None, min_df: int = 1) -> DataFrame:
    """Vocabulary of all terms, or of the ``cap`` first by count desc, term asc."""
    counts = term_counts(tokens, words_col)
    if min_df > 1:
        docs = (tokens.select(F.explode(F.array_distinct(words_col)).alias("word"))
                .groupBy("word").agg(F.count(F.lit(1)).alias("df")))
        counts = counts.join(docs.filter(F.col("df") >= min_df).select("word"), "word")
    ranked = rank_vocab(counts)
    return ranked if cap is None else ranked.filter(F.col("word_id") < cap)


def count_vectorize(tokens: DataFrame, key: str = "path", words_col: str = "words",
                    cap: int | None = None) -> DataFrame:
    """``(key, term, count)``: sparse term counts over a vocabulary fitted on all rows."""
    vocab = fit_vocabulary(tokens, words_col, cap).select(F.col("word").alias("term"))
    occ = tokens.select(key, F.explode(words_col).alias("term"))
    per_doc = occ.groupBy(key, "term").agg(F.count(F.lit(1)).alias("count"))
    return per_doc.join(vocab, "term", "left_semi").select(key, "term", "count")


def term_vectors(tokens: DataFrame, vocab: DataFrame, keys: list[str], words_col: str = "words") -> DataFrame:
    """Add ``features``: the counts of each row's words as a sparse vector over ``vocab``.

    ``keys`` tell the rows apart.  The vocabulary is joined as a table, so its
    size is bounded by the cluster and not by one machine; unknown words are
    ignored, and a row without known words has a vector of zeros.
    """
    occ = tokens.select(*keys, F.explode(words_col).alias("word"))
    per_row = (occ.groupBy(*keys, "word").agg(F.count(F.lit(1)).cast("double").alias("_n"))
               .join(vocab.select("word", F.col("word_id").cast("int").alias("_i")), "word")
               .groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_i", "_n"))).alias("_terms")))
    terms = F.coalesce("_terms", F.array().cast("array<struct<_i:int,_n:double>>"))
    parts = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(vocab.count()).cast("int").alias("size"),
                     F.transform(terms, lambda t: t["_i"]).alias("indices"),
                     F.transform(terms, lambda t: t["_n"]).alias("values"))
    # The JSON form is how built-in functions turn a struct into a vector.
    vector = F.from_json(F.to_json(F.struct(parts.alias("v"))), StructType([StructField("v", VectorUDT())]))
    return tokens.join(per_row, keys, "left").select(*tokens.columns, vector["v"].alias("features"))


def hashed_term_counts(tokens: DataFrame, key: str = "path", words_col: str = "words",
                       num_features: int = 5000) -> DataFrame:
    """``(key, bucket, count)``: term counts in MurmurHash3 buckets, no IDF.

    Buckets are those of ``pyspark.ml.feature.HashingTF`` (32-bit MurmurHash3
    of the UTF-8 bytes, seed 42, non-negative modulo).  The sparse vector is
    unpacked JVM-side through its JSON form, never densified.
    """
    tf = HashingTF(inputCol=words_col, outputCol="_tf", numFeatures=num_features)
    vec = tf.transform(tokens.select(key, words_col))
    schema = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"
    unpacked = vec.select(key, F.from_json(F.to_json(F.struct(F.col("_tf").alias("v"))),
                                           f"struct<v:{schema}>").alias("_j"))
    pairs = unpacked.select(key, F.explode(F.arrays_zip("_j.v.indices", "_j.v.values")).alias("_p"))
    return pairs.select(key, F.col("_p.indices").alias("bucket"),
                        F.col("_p.values").cast("long").alias("count"))


def bigram_counts(sentences: DataFrame, words_col: str = "words") -> DataFrame:
    """``(w1, w2, count)``: adjacent pairs within each sentence, never across rows."""
    pairs = sentences.select(F.explode(F.arrays_zip(
        F.slice(words_col, 1, F.greatest(F.size(words_col) - 1, F.lit(0))),
        F.slice(words_col, 2, F.greatest(F.size(words_col) - 1, F.lit(0))))).alias("p"))
    return (pairs.select(F.col("p.0").alias("w1"), F.col("p.1").alias("w2"))
            .groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("count")))


def corpus_stats(sentences: DataFrame, min_count: int = 5, words_col: str = "words") -> DataFrame:
    """One row: tokens, kept_tokens, vocab_size and bigram_types of a corpus.

    Word counts and pair counts are stacked into one narrow table and reduced
    by a single global aggregate (partial sums per map task), so no join of
    one-row results is needed.
    """
    counts = term_counts(sentences, words_col).select(
        F.col("count").alias("_c"), F.lit(None).cast("long").alias("_pair"))
    pairs = bigram_counts(sentences, words_col).select(
        F.lit(None).cast("long").alias("_c"), F.lit(1).cast("long").alias("_pair"))
    both = counts.unionByName(pairs)
    return both.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("tokens"),
        F.coalesce(F.sum(F.when(F.col("_c") >= min_count, F.col("_c"))), F.lit(0)).cast("long")
        .alias("kept_tokens"),
        F.count_if(F.col("_c") >= min_count).cast("long").alias("vocab_size"),
        F.count("_pair").cast("long").alias("bigram_types"))


def keyword_lift(tokens: DataFrame, group: str, min_count: int = 5, k: int = 20,
                 words_col: str = "words") -> DataFrame:
    """``(group, rank, word, count, lift)``: the words most over-represented in each group.

    ``lift = ((n_gw + 1) / (N_g + V)) / ((n_w + 1) / (N + V))`` with add-one
    smoothing, where ``n_gw`` counts the word in the group, ``N_g`` all the
    group's tokens, ``n_w`` the word overall, ``N`` all tokens and ``V`` the
    distinct words.  Words seen fewer than ``min_count`` times in the group
    are skipped; ties go to the smaller word.  All counts are partial
    aggregates, and the per-group top k is limited on both sides of the shuffle.
    """
    per = (tokens.select(group, F.explode(words_col).alias("word"))
           .groupBy(group, "word").agg(F.count(F.lit(1)).alias("count")))
    per = freeze(per)
    words = per.groupBy("word").agg(F.sum("count").alias("n_w"))
    sizes = per.groupBy(group).agg(F.sum("count").alias("n_g"))
    total = per.agg(F.sum("count")).scalar()
    distinct = words.agg(F.count(F.lit(1))).scalar()
    lift = (((F.col("count") + 1) / (F.col("n_g") + distinct))
            / ((F.col("n_w") + 1) / (F.lit(total) + distinct)))
    scored = (per.filter(F.col("count") >= min_count).join(words, "word").join(sizes, group)
              .select(group, "word", "count", lift.cast("double").alias("lift")))
    return top_k_per_group(scored, [group], [F.desc("lift"), F.asc("word")], k).select(
        group, F.col("rank").cast("int").alias("rank"), "word", "count", "lift")
