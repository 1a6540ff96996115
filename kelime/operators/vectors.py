"""Word-vector tables: lookups, nearest words, analogies, pooling, classes.

A vector table is ``(word_id, word, vector)`` where ``word_id`` is the
frequency rank.  Searches go through the blocked exact search of
``kelime.operators.similarity``; pooling brings the vectors to blocks of
documents, so that they travel once a block and not once a token.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from kelime.functions.text import query_words
from kelime.operators.similarity import top_k_similar, unit
from kelime.session import freeze

#: Documents that are pooled together; each of their different words brings its vector once.
DOCS_PER_BLOCK = 1024
#: Tokens whose vectors are looked up at once, which bounds the memory for long documents.
TOKENS_AT_ONCE = 1 << 16


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Every vector scaled to unit length (double precision); zero stays zero."""
    return vectors.select("word_id", "word", unit(F.col("vector")).alias("vector"))


def truncate_vectors(vectors: DataFrame, n: int = 30000) -> DataFrame:
    """Rows of the n most frequent words (``word_id < n``); 0 keeps all."""
    return vectors if n <= 0 else vectors.filter(F.col("word_id") < n)


def lexicon(vectors: DataFrame, fold: bool = False) -> DataFrame:
    """``(key, word_id)``: each word (lowercased when ``fold``) at its lowest word_id."""
    key = F.lower("word") if fold else F.col("word")
    return vectors.groupBy(key.alias("key")).agg(F.min("word_id").alias("word_id"))


def vocab_lookup(lookups: DataFrame, vectors: DataFrame) -> DataFrame:
    """``(request_id, pos, word, word_id)``; unknown words get -1."""
    words = lookups.select("request_id", F.posexplode(query_words("query")).alias("pos", "word"))
    lex = lexicon(vectors).withColumnRenamed("key", "word")
    return (words.join(lex, "word", "left")
            .select("request_id", F.col("pos").cast("int").alias("pos"), "word",
                    F.coalesce("word_id", F.lit(-1)).cast("long").alias("word_id")))


def _sum_arrays(arrs: Column) -> Column:
    first = F.element_at(arrs, 1)
    rest = F.slice(arrs, 2, F.greatest(F.size(arrs) - 1, F.lit(0)))
    return F.aggregate(rest, first, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b))


def resolved_queries(lookups: DataFrame, vectors_unit: DataFrame, tool: str) -> DataFrame:
    """Lookups whose every word resolves: ``(request_id, ids, vecs)`` in word order."""
    words = (lookups.filter(F.col("tool") == tool)
             .select("request_id", F.posexplode(query_words("query")).alias("pos", "word")))
    lex = lexicon(vectors_unit).withColumnRenamed("key", "word")
    res = (words.join(lex, "word", "left")
           .join(vectors_unit.select("word_id", F.col("vector").alias("u")), "word_id", "left"))
    # A typed lookup has a handful of words, so gathering them per request is bounded.
    grouped = res.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count("word_id").alias("_known"),
        F.sort_array(F.collect_list(F.struct("pos", "word_id", "u"))).alias("_w"))
    return (grouped.filter(F.col("_n") == F.col("_known"))
            .select("request_id",
                    F.transform("_w", lambda s: s["word_id"]).alias("ids"),
                    F.transform("_w", lambda s: s["u"]).alias("vecs")))


def _candidates(vectors_unit: DataFrame) -> DataFrame:
    return vectors_unit.select(F.col("word_id").alias("cid"), F.col("word").alias("cword"),
                               F.col("vector").alias("cvec"))


def _answers(hits: DataFrame) -> DataFrame:
    return hits.select(F.col("qid").alias("request_id"), F.col("rank").cast("int").alias("rank"),
                       F.col("cword").alias("word"), F.col("cid").alias("word_id"), "score")


def nearest_words(lookups: DataFrame, vectors: DataFrame, k: int = 40, search=None) -> DataFrame:
    """Distance lookups answered with the k words closest to the summed query vector.

    ``search`` takes the queries, the candidates and k; exact by default.
    """
    uv = normalize_vectors(vectors)
    q = resolved_queries(lookups, uv, "distance")
    queries = q.select(F.col("request_id").alias("qid"), unit(_sum_arrays(F.col("vecs"))).alias("qvec"),
                       F.col("ids").alias("excl"))
    if search:
        return _answers(search(queries, _candidates(uv), k))
    return _answers(top_k_similar(queries, _candidates(uv), k, min_score=-1.0))


def analogy_target(vecs: Column) -> Column:
    """``unit(b - a + c)`` from the unit vectors ``[a, b, c]``."""
    a, b, c = (F.element_at(vecs, i) for i in (1, 2, 3))
    return unit(F.zip_with(F.zip_with(b, a, lambda x, y: x - y), c, lambda x, y: x + y))


def word_analogy(lookups: DataFrame, vectors: DataFrame, k: int = 40) -> DataFrame:
    """Analogy lookups ``a b c`` answered with the k words closest to b - a + c."""
    uv = normalize_vectors(vectors)
    q = resolved_queries(lookups, uv, "analogy").filter(F.size("ids") == 3)
    queries = q.select(F.col("request_id").alias("qid"), analogy_target(F.col("vecs")).alias("qvec"),
                       F.col("ids").alias("excl"))
    return _answers(top_k_similar(queries, _candidates(uv), k, min_score=0.0))


# --------------------------------------------------------------- pooling

def word_vectors_by_word(vectors: DataFrame) -> DataFrame:
    """``(word, vec)``: one vector per word, the highest word_id row winning."""
    return vectors.groupBy("word").agg(F.max_by("vector", "word_id").alias("vec"))


def _pool_block(docs: pa.Table, vectors: pa.Table) -> pa.Table:
    """Pools the documents ``(_b, key, words)`` of a block with the vectors ``(_of, word, vec)`` of their words."""
    key, words = docs.column(1), docs.column("words").combine_chunks()
    # Documents that share a key are pooled together; the last slot is for null keys and stays empty.
    owner = key.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
    slots = len(docs) + 1
    tokens = np.repeat(owner, pc.list_value_length(words).fill_null(0).to_numpy())
    at = pc.index_in(words.flatten(), vectors.column("word")).fill_null(-1).to_numpy()
    known = (at >= 0) & (tokens >= 0)
    order = np.argsort(tokens[known], kind="stable")
    tokens, at = tokens[known][order], at[known][order]
    n_known = np.bincount(tokens, minlength=slots)
    vecs = vectors.column("vec").combine_chunks()
    matrix = vecs.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vecs), -1 if len(vecs) else 0)
    shape = (slots, matrix.shape[1])
    total, low, high = np.zeros(shape), np.full(shape, np.inf), np.full(shape, -np.inf)
    for lo in range(0, len(tokens), TOKENS_AT_ONCE):
        own, starts = np.unique(tokens[lo:lo + TOKENS_AT_ONCE], return_index=True)
        rows = matrix[at[lo:lo + TOKENS_AT_ONCE]]
        total[own] += np.add.reduceat(rows, starts)
        low[own] = np.minimum(low[own], np.minimum.reduceat(rows, starts))
        high[own] = np.maximum(high[own], np.maximum.reduceat(rows, starts))
    pooled = [pa.array([stat[o] if n_known[o] else None for o in owner], pa.list_(pa.float64())) for stat in (total, low, high)]
    return pa.table([key, pc.list_value_length(words), pa.array(n_known[owner], pa.int32()), *pooled],
                    [docs.column_names[1], "n_tokens", "n_known", "sum", "min", "max"])


def vectors_by_block(docs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``(_of, word, vec)``: the vector of each different word of each block ``_b`` of ``docs``, once."""
    needed = docs.select("_b", F.explode("words").alias("word")).distinct()
    return needed.join(word_vectors_by_word(vectors), "word").select(F.col("_b").alias("_of"), "word", "vec")


def pool_documents(tokens: DataFrame, vectors: DataFrame, key: str = "path",
                   words_col: str = "words") -> DataFrame:
    """``(key, n_tokens, n_known, sum, min, max)`` of known word vectors per document.

    Documents are dealt to blocks of about ``DOCS_PER_BLOCK``.  A block gets the
    vector of each of its different words once, however often they occur.
    Documents without a known token keep their row with null stats.
    """
    docs = tokens.select(key, F.col(words_col).alias("words"))
    blocks = max(1, math.ceil(docs.count() / DOCS_PER_BLOCK))
    docs = docs.select(F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("_b"), key, "words").repartition("_b")
    stats = [StructField(c, ArrayType(DoubleType())) for c in ("sum", "min", "max")]
    schema = StructType([docs.schema[key], StructField("n_tokens", IntegerType()), StructField("n_known", IntegerType()), *stats])
    return docs.groupBy("_b").cogroup(vectors_by_block(docs, vectors).groupBy("_of")).applyInArrow(_pool_block, schema)


def vector_dim(vectors: DataFrame) -> Column:
    """The table's vector width, as a scalar subquery."""
    return vectors.agg(F.max(F.size("vector"))).scalar()


def doc_vector_avg(pooled: DataFrame, dim: Column, key: str = "path") -> DataFrame:
    """Sum of known vectors over the number of all tokens; zeros if none known, null if no token."""
    zeros = F.array_repeat(F.lit(0.0), dim)
    avg = F.transform("sum", lambda x: x / F.col("n_tokens"))
    vec = (F.when(F.col("n_tokens") == 0, F.lit(None).cast("array<double>"))
           .when(F.col("n_known") == 0, zeros).otherwise(avg))
    return pooled.select(key, "n_tokens", "n_known", vec.alias("vector"))


def doc_vector_min(pooled: DataFrame, dim: Column, key: str = "path") -> DataFrame:
    """Element-wise minimum of known vectors, starting from one."""
    ones = F.array_repeat(F.lit(1.0), dim)
    vec = F.when(F.col("n_known") == 0, ones).otherwise(F.transform("min", lambda x: F.least(x, F.lit(1.0))))
    return pooled.select(key, vec.alias("vector"))


def doc_vector_max(pooled: DataFrame, dim: Column, key: str = "path") -> DataFrame:
    """Element-wise maximum of known vectors, starting from zero."""
    zeros = F.array_repeat(F.lit(0.0), dim)
    vec = F.when(F.col("n_known") == 0, zeros).otherwise(F.transform("max", lambda x: F.greatest(x, F.lit(0.0))))
    return pooled.select(key, vec.alias("vector"))


def nonzero_unit(vec: Column) -> Column:
    """Unit vector, or null for a null or all-zero vector (which has no cosine)."""
    u = unit(vec)
    nz = F.exists(vec, lambda x: x != 0)
    return F.when(vec.isNotNull() & nz, u)


# --------------------------------------------------------------- classes

def spherical_kmeans(vectors: DataFrame, k: int = 500, rounds: int = 10) -> DataFrame:
    """``(word_id, word, class)`` by deterministic spherical k-means.

    Start with ``class = word_id mod k``.  Each round a centroid is the unit
    sum of its members' raw vectors; each word takes the class with the
    largest dot product, the lowest class on ties.  Empty or zero-sum
    classes drop out for good.  Centroids are k rows, so each round is a
    grouped sum plus a blocked top-1 search; the state is checkpointed per
    round.
    """
    raw = vectors.select("word_id", "word", F.transform("vector", lambda x: x.cast("double")).alias("v"))
    state = freeze(raw.withColumn("class", F.pmod(F.col("word_id"), F.lit(k)).cast("int")))
    for _ in range(rounds):
        sums = (state.groupBy("class")
                .agg(Summarizer.sum(array_to_vector("v")).alias("_s"))
                .select("class", vector_to_array("_s").alias("_sum")))
        cents = sums.select(F.col("class").cast("long").alias("cid"), F.lit("").alias("cword"),
                            nonzero_unit(F.col("_sum")).alias("cvec")).filter(F.col("cvec").isNotNull())
        queries = state.select(F.col("word_id").alias("qid"), F.col("v").alias("qvec"))
        best = top_k_similar(queries, cents, 1, q_block=4096, c_block=1024)
        state = freeze(state.drop("class").join(
            best.select(F.col("qid").alias("word_id"), F.col("cid").cast("int").alias("class")), "word_id"))
    return state.select("word_id", "word", "class")
