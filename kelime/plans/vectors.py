"""Jobs over the imported word-vector model, lookups and analogy questions.

Each job takes ``(spark, tables_dir)`` and reads ``word_vectors``,
``lookups``, ``analogy_questions`` or ``article_files`` from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelime.functions import text as T
from kelime.operators import vectors as VX
from kelime.operators.cell_search import approx_top_k
from kelime.plans import articles as PA
from kelime.operators.ranking import global_index, top_k_per_group
from kelime.operators.similarity import similar_pairs, top_k_similar, unit
from kelime.session import freeze, output_path
from kelime.sources import articles as A
from kelime.sources import questions as Q
from kelime.sources import vector_files as VF
from kelime.sources.lines import write_ordered_text
from kelime.sources.tables import table


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "word_vectors")


def _lookups(spark, tables_dir):
    return table(spark, tables_dir, "lookups")


def normalize_vectors(spark, tables_dir):
    """Every word vector scaled to unit length."""
    return VX.normalize_vectors(_vectors(spark, tables_dir))


def truncate_vectors(spark, tables_dir, n: int = 30000):
    """The n most frequent rows of the vector table."""
    return VX.truncate_vectors(_vectors(spark, tables_dir), n)


def vocab_lookup(spark, tables_dir):
    """Vocabulary position of every word of every logged lookup (-1 when unknown)."""
    return VX.vocab_lookup(_lookups(spark, tables_dir), _vectors(spark, tables_dir))


def nearest_words_lookup(spark, tables_dir, k: int = 40):
    """Each distance lookup answered with its 40 nearest words by cosine."""
    return VX.nearest_words(_lookups(spark, tables_dir), _vectors(spark, tables_dir), k)


def analogy_lookup(spark, tables_dir, k: int = 40):
    """Each analogy lookup ``a b c`` answered with the 40 words closest to b - a + c."""
    return VX.word_analogy(_lookups(spark, tables_dir), _vectors(spark, tables_dir), k)


def approx_nearest_words(spark, tables_dir, k: int = 10):
    """Distance lookups answered with about the ten nearest words, from an index of cells.

    Scores are exact cosines; a few of the nearest words may be missing.
    """
    out = VX.nearest_words(_lookups(spark, tables_dir), _vectors(spark, tables_dir), k, approx_top_k)
    return out.select("request_id", "rank", "word_id", "word", "score")


def similar_word_pairs(spark, tables_dir, min_score: float = 0.8):
    """All word pairs of the vector table with cosine at least 0.8."""
    v = _vectors(spark, tables_dir).select(F.col("word_id").alias("id"), "word", F.col("vector").alias("vec"))
    return similar_pairs(v, min_score)


# --------------------------------------------------------------- analogy questions

def questions_scan(spark, tables_dir):
    """The analogy question file as one row per question with its section."""
    return Q.questions_scan(table(spark, tables_dir, "analogy_questions"))


def _fold_questions(question_lines, vectors, limit, headed=True):
    vectors = VX.truncate_vectors(vectors, limit)
    qs = Q.questions_scan(question_lines, headed)
    lex = VX.lexicon(vectors, fold=True)
    cols = ["a", "b", "c", "expected"]
    for c in cols:
        qs = qs.join(lex.select(F.col("key").alias(f"_{c}k"), F.col("word_id").alias(f"{c}_id")),
                     F.lower(F.col(c)) == F.col(f"_{c}k"), "left").drop(f"_{c}k")
    return qs, vectors


def analogy_coverage(spark, tables_dir, limit: int = 0):
    """Share of analogy questions whose four words are all known to the model."""
    qs, _ = _fold_questions(table(spark, tables_dir, "analogy_questions"), _vectors(spark, tables_dir), limit, headed=False)
    known = F.col("a_id").isNotNull() & F.col("b_id").isNotNull() & F.col("c_id").isNotNull() & \
        F.col("expected_id").isNotNull()
    return qs.agg(F.count_if(known).cast("long").alias("seen"),
                  F.count(F.lit(1)).cast("long").alias("total")).select(
        "seen", "total", F.try_divide(F.col("seen") * 100.0, F.col("total")).alias("pct"))


def analogy_accuracy_report(spark, tables_dir, limit: int = 30000, semantic_sections: int = 5):
    """Top-1 analogy accuracy per section with running total, semantic and syntactic accuracy."""
    return analogy_report(table(spark, tables_dir, "analogy_questions"), _vectors(spark, tables_dir),
                          limit, semantic_sections)


def analogy_report(question_lines, vectors, limit: int = 30000, semantic_sections: int = 5):
    """Score any ``(word_id, word, vector)`` table on an analogy question file."""
    qs, vectors = _fold_questions(question_lines, vectors, limit)
    seen = qs.filter(F.col("a_id").isNotNull() & F.col("b_id").isNotNull() & F.col("c_id").isNotNull()
                     & F.col("expected_id").isNotNull())
    uv = VX.normalize_vectors(vectors)
    by_id = uv.select("word_id", F.col("vector").alias("u"))
    with_vecs = seen
    for c in ("a", "b", "c"):
        with_vecs = with_vecs.join(by_id.select(F.col("word_id").alias(f"{c}_id"), F.col("u").alias(f"_{c}u")),
                                   f"{c}_id")
    queries = with_vecs.select(
        F.col("question_id").alias("qid"),
        VX.analogy_target(F.array("_au", "_bu", "_cu")).alias("qvec"),
        F.array("a_id", "b_id", "c_id").alias("excl"))
    cands = uv.select(F.col("word_id").alias("cid"), F.col("word").alias("cword"), F.col("vector").alias("cvec"))
    best = top_k_similar(queries, cands, 1, min_score=0.0).select(
        F.col("qid").alias("question_id"), F.col("cword").alias("_pred"))
    scored = seen.join(best, "question_id", "left").select(
        "section_no", (F.coalesce(F.lower("_pred") == F.lower("expected"), F.lit(False))).alias("_ok"))
    per_section = scored.groupBy("section_no").agg(
        F.count_if("_ok").cast("long").alias("correct"), F.count(F.lit(1)).cast("long").alias("seen"))
    secs = Q.sections(question_lines)
    rows = secs.join(per_section, "section_no", "left").select(
        "section_no", "section", F.coalesce("correct", F.lit(0)).alias("correct"),
        F.coalesce("seen", F.lit(0)).alias("seen"))
    # One row per section of the question file: a small table, so a global
    # running window over it is cheap.
    run = Window.orderBy("section_no").rowsBetween(Window.unboundedPreceding, 0)
    sem = F.col("section_no") <= semantic_sections

    def running(cond):
        c = F.sum(F.when(cond, F.col("correct")).otherwise(0)).over(run)
        s = F.sum(F.when(cond, F.col("seen")).otherwise(0)).over(run)
        return F.when(s > 0, c / s)

    return rows.select(
        "section_no", "section", "correct", "seen",
        F.when(F.col("seen") > 0, F.col("correct") / F.col("seen")).alias("accuracy"),
        running(F.lit(True)).alias("total_acc"),
        running(sem).alias("semantic_acc"),
        running(~sem).alias("syntactic_acc"))


# --------------------------------------------------------------- document vectors

def _prefix_pooled(spark, tables_dir):
    docs = A.corpus_scan(table(spark, tables_dir, "article_files"))
    toks = docs.select("path", T.tokens_prefix("text", 5).alias("words"))
    vectors = _vectors(spark, tables_dir)
    return VX.pool_documents(toks, vectors, "path"), VX.vector_dim(vectors)


def doc_vector_avg(spark, tables_dir):
    """Each article pooled as its known word vectors' sum over its token count."""
    pooled, dim = _prefix_pooled(spark, tables_dir)
    return VX.doc_vector_avg(pooled, dim)


def doc_vector_min(spark, tables_dir):
    """Element-wise minimum of each article's known word vectors, from one."""
    pooled, dim = _prefix_pooled(spark, tables_dir)
    return VX.doc_vector_min(pooled, dim)


def doc_vector_max(spark, tables_dir):
    """Element-wise maximum of each article's known word vectors, from zero."""
    pooled, dim = _prefix_pooled(spark, tables_dir)
    return VX.doc_vector_max(pooled, dim)


def similar_articles(spark, tables_dir, k: int = 10):
    """The ten most similar other articles of every article by averaged word vectors."""
    avg = doc_vector_avg(spark, tables_dir)
    docs = avg.select("path", VX.nonzero_unit(F.col("vector")).alias("u")).filter(F.col("u").isNotNull())
    ids = global_index(docs, [F.asc("path")], name="_id")
    queries = ids.select(F.col("_id").alias("qid"), F.col("u").alias("qvec"), F.array("_id").alias("excl"))
    cands = ids.select(F.col("_id").alias("cid"), F.col("path").alias("cword"), F.col("u").alias("cvec"))
    hits = top_k_similar(queries, cands, k)
    names = ids.select(F.col("_id").alias("qid"), "path")
    return hits.join(names, "qid").select("path", F.col("rank").cast("int").alias("rank"),
                                          F.col("cword").alias("other_path"), "score")


def neighbour_vote(hits: DataFrame, train: DataFrame) -> DataFrame:
    """``(qid, prediction, closeness)``: the commonest label of the neighbours, ties to the lower one."""
    votes = (hits.join(train.select(F.col("_id").alias("cid"), F.col("label").alias("_vote")), "cid")
             .groupBy("qid", "_vote").agg(F.count(F.lit(1)).alias("_n"), F.max("score").alias("_best")))
    return votes.groupBy("qid").agg(
        F.max_by("_vote", F.struct(F.col("_n"), -F.col("_vote"))).alias("prediction"),
        F.max("_best").alias("closeness"))


def knn_classify_articles(spark, tables_dir, k: int = 5):
    """Test articles labelled by a k-nearest-neighbour vote over training document vectors."""
    arts = A.labelled_split_articles(table(spark, tables_dir, "article_files"))
    toks = arts.select("path", "doc_key", "split", "label", T.tokens_prefix("text", 5).alias("words"))
    vectors = _vectors(spark, tables_dir)
    pooled = VX.pool_documents(toks.select("path", "words"), vectors, "path")
    avg = VX.doc_vector_avg(pooled, VX.vector_dim(vectors), "path")
    # By path: an article in both splits has a vector of its own in each.
    docs = freeze(toks.select("path", "doc_key", "split", "label").join(
        avg.select("path", VX.nonzero_unit(F.col("vector")).alias("u")), "path"))
    train = global_index(docs.filter(F.col("split") == "train").filter(F.col("u").isNotNull()),
                         [F.asc("doc_key"), F.asc("path")], name="_id")
    test = global_index(docs.filter(F.col("split") == "test"), [F.asc("doc_key"), F.asc("path")], name="_id")
    queries = test.filter(F.col("u").isNotNull()).select(F.col("_id").alias("qid"), F.col("u").alias("qvec"))
    cands = train.select(F.col("_id").alias("cid"), F.col("doc_key").alias("cword"), F.col("u").alias("cvec"))
    winner = neighbour_vote(top_k_similar(queries, cands, k), train)
    return (test.select(F.col("_id").alias("qid"), "doc_key", "label")
            .join(winner, "qid", "left").select("doc_key", "label", F.col("prediction").cast("double")))


def nearest_labels(docs: DataFrame, k: int = 5) -> DataFrame:
    """``(path, label, n_words, n_known, prediction)`` of the test rows of ``docs``, by cosine to its training rows.

    ``docs`` also has ``split`` and ``unit``, a vector of unit length; rows without one have no neighbours.
    """
    train = global_index(docs.filter("split = 'train' AND unit IS NOT NULL"), [F.asc("path")], name="_id")
    test = global_index(docs.filter("split = 'test'"), [F.asc("path")], name="_id")
    hits = top_k_similar(test.filter("unit IS NOT NULL").select(F.col("_id").alias("qid"), F.col("unit").alias("qvec")),
                         train.select(F.col("_id").alias("cid"), F.col("path").alias("cword"), F.col("unit").alias("cvec")), k)
    return (test.withColumnRenamed("_id", "qid").join(neighbour_vote(hits, train), "qid", "left")
            .select("path", "label", "n_words", "n_known", F.col("prediction").cast("double")))


def knn_by_measure(spark, tables_dir, k: int = 5, report_path: str | None = None):
    """Nearest-neighbour labels of the test articles by cosine and by Euclidean distance.

    One row per measure and test article, with the closeness of its nearest
    training article.  Articles without a known word have no neighbours.  The
    accuracy of each measure is written to ``report_path``.
    """
    arts = A.labelled_split_articles(table(spark, tables_dir, "article_files"))
    toks = arts.select("path", "split", "label", T.tokens_prefix("content", 5).alias("words"))
    vectors = _vectors(spark, tables_dir)
    avg = VX.doc_vector_avg(VX.pool_documents(toks.select("path", "words"), vectors), VX.vector_dim(vectors))
    docs = freeze(toks.select("path", "split", "label").join(avg.select("path", "vector"), "path")
                  .withColumn("unit", VX.nonzero_unit(F.col("vector"))))
    train = global_index(docs.filter("split = 'train' AND unit IS NOT NULL"), [F.asc("path")], name="_id")
    test = global_index(docs.filter("split = 'test'"), [F.asc("path")], name="_id")

    def classified(name: str, vector: str, measure: str) -> DataFrame:
        hits = top_k_similar(
            test.filter("unit IS NOT NULL").select(F.col("_id").alias("qid"), F.col(vector).alias("qvec")),
            train.select(F.col("_id").alias("cid"), F.col("path").alias("cword"), F.col(vector).alias("cvec")),
            k, measure=measure)
        return (test.withColumnRenamed("_id", "qid").join(neighbour_vote(hits, train), "qid", "left")
                .select(F.lit(name).alias("measure"), "path", "label", F.col("prediction").cast("double"), "closeness"))

    found = freeze(classified("cosine", "unit", "dot").union(classified("euclidean", "vector", "euclidean")))
    right = F.coalesce(F.col("prediction") == F.col("label"), F.lit(False))
    (found.groupBy("measure").agg(F.avg(right.cast("int")).alias("accuracy"))
     .write.mode("overwrite").parquet(report_path or output_path(spark, "knn-measures")))
    return found


# --------------------------------------------------------------- word classes

def word_classes_job(spark, tables_dir, k: int = 500, rounds: int = 10, path: str | None = None):
    """Spherical k-means classes of the word vectors, exported in class order."""
    classes = VX.spherical_kmeans(_vectors(spark, tables_dir), k, rounds)
    write_ordered_text(classes, F.concat_ws(" ", "word", F.col("class").cast("string")),
                       [F.asc("class"), F.asc("word"), F.asc("word_id")], path or output_path(spark, "classes"))
    return classes


# --------------------------------------------------------------- files

def vectors_text_roundtrip(spark, tables_dir, path: str | None = None):
    """Export the vector table as a text vector file and read it back."""
    path = path or output_path(spark, "vectors-text")
    VF.write_vectors_text(_vectors(spark, tables_dir), path)
    return VF.read_vectors_text(spark, path)


def vectors_binary_roundtrip(spark, tables_dir, path: str | None = None):
    """Export the vector table as one binary float32 file and load it back."""
    path = path or f"{output_path(spark, 'vectors')}.bin"
    VF.write_vectors_binary(_vectors(spark, tables_dir), path)
    return VF.read_vectors_binary(spark, path)


# --------------------------------------------------------------- DuckDB statements

NORMALIZE_VECTORS_SQL = r"""
SELECT word_id, word,
       CASE WHEN sqrt(list_sum(list_transform(vector, lambda x: x::DOUBLE * x::DOUBLE))) > 0
            THEN list_transform(vector, lambda x: x::DOUBLE / sqrt(list_sum(list_transform(vector, lambda y: y::DOUBLE * y::DOUBLE))))
            ELSE list_transform(vector, lambda x: x::DOUBLE) END AS vector
FROM word_vectors
"""

TRUNCATE_VECTORS_SQL = "SELECT word_id, word, vector FROM word_vectors WHERE word_id < 30000"

VOCAB_LOOKUP_SQL = r"""
WITH w AS (SELECT request_id, unnest(list_filter(string_split(query, ' '), lambda x: x <> '')) AS word,
                  generate_subscripts(list_filter(string_split(query, ' '), lambda x: x <> ''), 1) - 1 AS pos
           FROM lookups),
lex AS (SELECT word, min(word_id) AS word_id FROM word_vectors GROUP BY word)
SELECT request_id, pos::INTEGER AS pos, w.word, coalesce(lex.word_id, -1)::BIGINT AS word_id
FROM w LEFT JOIN lex USING (word)
"""

ANALOGY_COVERAGE_SQL = r"""
WITH q AS (SELECT list_filter(string_split(trim(replace(line, chr(13), '')), ' '), lambda x: x <> '') AS w
           FROM analogy_questions WHERE NOT starts_with(line, ': ')),
q4 AS (SELECT w FROM q WHERE len(w) = 4),
lex AS (SELECT DISTINCT lower(replace(word, 'İ', 'i' || chr(775))) AS lw FROM word_vectors)
SELECT count(*) FILTER (WHERE (SELECT count(*) FROM lex WHERE lw IN (lower(replace(w[1], 'İ', 'i' || chr(775))), lower(replace(w[2], 'İ', 'i' || chr(775))), lower(replace(w[3], 'İ', 'i' || chr(775))), lower(replace(w[4], 'İ', 'i' || chr(775)))))
                              = len(list_distinct([lower(replace(w[1], 'İ', 'i' || chr(775))), lower(replace(w[2], 'İ', 'i' || chr(775))), lower(replace(w[3], 'İ', 'i' || chr(775))), lower(replace(w[4], 'İ', 'i' || chr(775)))])))::BIGINT AS seen,
       count(*)::BIGINT AS total,
       100.0 * seen / total AS pct
FROM q4
"""

NEAREST_WORDS_LOOKUP_SQL = r"""
WITH u AS (SELECT word_id, word,
                  CASE WHEN sqrt(list_sum(list_transform(vector, lambda x: x::DOUBLE * x::DOUBLE))) > 0
                       THEN list_transform(vector, lambda x: x::DOUBLE / sqrt(list_sum(list_transform(vector, lambda y: y::DOUBLE * y::DOUBLE))))
                       ELSE list_transform(vector, lambda x: x::DOUBLE) END AS v
           FROM word_vectors),
lex AS (SELECT word, min(word_id) AS word_id FROM word_vectors GROUP BY word),
qw AS (SELECT request_id, unnest(ws) AS word, generate_subscripts(ws, 1) AS pos
       FROM (SELECT request_id, list_filter(string_split(query, ' '), lambda x: x <> '') AS ws
             FROM lookups WHERE tool = 'distance')),
qr AS (SELECT qw.request_id, qw.pos, lex.word_id, u.v FROM qw LEFT JOIN lex USING (word) LEFT JOIN u USING (word_id)),
qs AS (SELECT request_id, list(word_id ORDER BY pos) AS ids,
              list_reduce(list(v ORDER BY pos), lambda a, b: list_transform(list_zip(a, b), lambda z: z[1] + z[2])) AS s
       FROM qr GROUP BY request_id HAVING count(word_id) = count(*)),
qn AS (SELECT request_id, ids,
              CASE WHEN sqrt(list_sum(list_transform(s, lambda x: x * x))) > 0
                   THEN list_transform(s, lambda x: x / sqrt(list_sum(list_transform(s, lambda y: y * y))))
                   ELSE s END AS q
       FROM qs),
sc AS (SELECT qn.request_id, u.word, u.word_id, list_dot_product(qn.q, u.v) AS score
       FROM qn CROSS JOIN u WHERE NOT list_contains(qn.ids, u.word_id) AND len(u.v) = len(qn.q)),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, word_id) AS rank
      FROM sc WHERE score > -1)
SELECT request_id, rank::INTEGER AS rank, word, word_id, score FROM r WHERE rank <= 40
"""

ANALOGY_LOOKUP_SQL = r"""
WITH u AS (SELECT word_id, word,
                  CASE WHEN sqrt(list_sum(list_transform(vector, lambda x: x::DOUBLE * x::DOUBLE))) > 0
                       THEN list_transform(vector, lambda x: x::DOUBLE / sqrt(list_sum(list_transform(vector, lambda y: y::DOUBLE * y::DOUBLE))))
                       ELSE list_transform(vector, lambda x: x::DOUBLE) END AS v
           FROM word_vectors),
lex AS (SELECT word, min(word_id) AS word_id FROM word_vectors GROUP BY word),
qw AS (SELECT request_id, unnest(ws) AS word, generate_subscripts(ws, 1) AS pos
       FROM (SELECT request_id, list_filter(string_split(query, ' '), lambda x: x <> '') AS ws
             FROM lookups WHERE tool = 'analogy')),
qr AS (SELECT qw.request_id, qw.pos, lex.word_id, u.v FROM qw LEFT JOIN lex USING (word) LEFT JOIN u USING (word_id)),
qs AS (SELECT request_id, list(word_id ORDER BY pos) AS ids, list(v ORDER BY pos) AS vs
       FROM qr GROUP BY request_id HAVING count(word_id) = count(*) AND count(*) = 3),
qt AS (SELECT request_id, ids,
              list_transform(list_zip(list_transform(list_zip(vs[2], vs[1]), lambda z: z[1] - z[2]), vs[3]),
                             lambda z: z[1] + z[2]) AS t
       FROM qs),
qn AS (SELECT request_id, ids,
              CASE WHEN sqrt(list_sum(list_transform(t, lambda x: x * x))) > 0
                   THEN list_transform(t, lambda x: x / sqrt(list_sum(list_transform(t, lambda y: y * y))))
                   ELSE t END AS q
       FROM qt),
sc AS (SELECT qn.request_id, u.word, u.word_id, list_dot_product(qn.q, u.v) AS score
       FROM qn CROSS JOIN u WHERE NOT list_contains(qn.ids, u.word_id) AND len(u.v) = len(qn.q)),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, word_id) AS rank
      FROM sc WHERE score > 0)
SELECT request_id, rank::INTEGER AS rank, word, word_id, score FROM r WHERE rank <= 40
"""

_POOLED_SQL = r"""
d AS (SELECT path, words FROM (""" + PA.TOKENIZE_PREFIX_SQL + r""")),
dim AS (SELECT max(len(vector)) AS n FROM word_vectors),
wv AS (SELECT word, list_transform(arg_max(vector, word_id), lambda x: x::DOUBLE) AS vec FROM word_vectors GROUP BY word),
k AS (SELECT t.path, wv.vec FROM (SELECT path, unnest(words) AS w FROM d) t JOIN wv ON wv.word = t.w),
s AS (SELECT path, count(*) AS n_known,
             list_reduce(list(vec), lambda a, b: list_transform(list_zip(a, b), lambda z: z[1] + z[2])) AS sm,
             list_reduce(list(vec), lambda a, b: list_transform(list_zip(a, b), lambda z: least(z[1], z[2]))) AS mn,
             list_reduce(list(vec), lambda a, b: list_transform(list_zip(a, b), lambda z: greatest(z[1], z[2]))) AS mx
      FROM k GROUP BY path)
"""

DOC_VECTOR_AVG_SQL = "WITH " + _POOLED_SQL + r"""
SELECT d.path, len(d.words)::INTEGER AS n_tokens, coalesce(s.n_known, 0)::INTEGER AS n_known,
       CASE WHEN len(d.words) = 0 THEN NULL
            WHEN s.sm IS NULL THEN list_transform(range((SELECT n FROM dim)), lambda i: 0.0)
            ELSE list_transform(s.sm, lambda x: x / len(d.words)) END AS vector
FROM d LEFT JOIN s USING (path)
"""

DOC_VECTOR_MIN_SQL = "WITH " + _POOLED_SQL + r"""
SELECT d.path, CASE WHEN s.mn IS NULL THEN list_transform(range((SELECT n FROM dim)), lambda i: 1.0)
                    ELSE list_transform(s.mn, lambda x: least(x, 1.0)) END AS vector
FROM d LEFT JOIN s USING (path)
"""

DOC_VECTOR_MAX_SQL = "WITH " + _POOLED_SQL + r"""
SELECT d.path, CASE WHEN s.mx IS NULL THEN list_transform(range((SELECT n FROM dim)), lambda i: 0.0)
                    ELSE list_transform(s.mx, lambda x: greatest(x, 0.0)) END AS vector
FROM d LEFT JOIN s USING (path)
"""

SIMILAR_ARTICLES_SQL = r"""
WITH a AS (""" + DOC_VECTOR_AVG_SQL + r"""),
n AS (SELECT path, vector, sqrt(list_sum(list_transform(vector, lambda y: y * y))) AS norm FROM a
      WHERE vector IS NOT NULL),
u AS (SELECT path, list_transform(vector, lambda x: x / norm) AS v FROM n WHERE norm > 0),
sc AS (SELECT x.path, y.path AS other_path, list_dot_product(x.v, y.v) AS score
       FROM u x JOIN u y ON x.path <> y.path),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, other_path) AS rank FROM sc)
SELECT path, rank::INTEGER AS rank, other_path, score FROM r WHERE rank <= 10
"""

QUESTIONS_SCAN_SQL = r"""
WITH l AS (SELECT line_no, line, starts_with(line, ': ') AS hdr FROM analogy_questions),
h AS (SELECT line_no, trim(replace(substr(line, 3), chr(13), '')) AS section,
             row_number() OVER (ORDER BY line_no) AS section_no
      FROM l WHERE hdr),
q AS (SELECT line_no, list_filter(string_split_regex(trim(replace(line, chr(13), '')), ' +'), lambda x: x <> '') AS w
      FROM l WHERE NOT hdr)
SELECT q.line_no::BIGINT AS question_id, h.section_no::INTEGER AS section_no, h.section,
       q.w[1] AS a, q.w[2] AS b, q.w[3] AS c, q.w[4] AS expected
FROM q ASOF JOIN h ON q.line_no >= h.line_no
WHERE len(q.w) = 4
"""

SIMILAR_WORD_PAIRS_SQL = r"""
WITH v AS (SELECT word_id, word, list_transform(vector, lambda x: x::DOUBLE) AS v,
                  sqrt(list_sum(list_transform(vector, lambda x: x::DOUBLE * x::DOUBLE))) AS n
           FROM word_vectors)
SELECT x.word_id AS left_id, y.word_id AS right_id, x.word AS left_word, y.word AS right_word,
       list_dot_product(x.v, y.v) / (x.n * y.n) AS score
FROM v x JOIN v y ON x.word_id < y.word_id AND len(x.v) = len(y.v)
WHERE x.n > 0 AND y.n > 0 AND list_dot_product(x.v, y.v) / (x.n * y.n) >= 0.8
"""

VECTORS_BINARY_ROUNDTRIP_SQL = r"""
SELECT (row_number() OVER (ORDER BY word_id) - 1)::BIGINT AS word_id, word, vector FROM word_vectors
"""

VECTORS_TEXT_ROUNDTRIP_SQL = r"""
WITH r AS (SELECT word, (row_number() OVER (ORDER BY word_id) - 1)::BIGINT AS word_id, vector FROM word_vectors)
SELECT word, max(word_id) AS word_id,
       arg_max(list_transform(vector, lambda x: round(x::DOUBLE, 6)::FLOAT), word_id) AS vector
FROM r GROUP BY word
"""

KNN_CLASSIFY_ARTICLES_SQL = r"""
WITH f AS (SELECT path, arg_max(content, (landed_at, file_id)) AS content FROM article_files
           WHERE regexp_full_match(path, 'news/[^/]+/(train|test)/[a-z]+[0-9]+\.txt') GROUP BY path),
a AS (SELECT regexp_extract(path, '[^/]+$') AS doc_key, regexp_extract(path, 'news/[^/]+/(train|test)/', 1) AS split,
             CASE regexp_extract(path, '([a-z]+)[0-9]+\.txt$', 1) WHEN 'ekonomi' THEN 0.0 WHEN 'magazin' THEN 1.0
                  WHEN 'saglik' THEN 2.0 WHEN 'siyasi' THEN 3.0 WHEN 'spor' THEN 4.0 ELSE 5.0 END::DOUBLE AS label,
             list_transform(list_filter(regexp_split_to_array(content, '[ \r\n]'), lambda w: w <> ''),
                            lambda w: lower(replace(substr(w, 1, 5), 'İ', 'i' || chr(775)))) AS words
      FROM f),
d AS (SELECT * FROM a WHERE label < 5),
wv AS (SELECT word, list_transform(arg_max(vector, word_id), lambda x: x::DOUBLE) AS vec FROM word_vectors GROUP BY word),
k AS (SELECT t.split, t.doc_key, wv.vec FROM (SELECT split, doc_key, unnest(words) AS w FROM d) t JOIN wv ON wv.word = t.w),
s AS (SELECT split, doc_key,
             list_reduce(list(vec), lambda a, b: list_transform(list_zip(a, b), lambda z: z[1] + z[2])) AS sm
      FROM k GROUP BY split, doc_key),
v AS (SELECT d.split, d.doc_key, d.label, list_transform(s.sm, lambda x: x / len(d.words)) AS vec
      FROM d JOIN s USING (split, doc_key)),
n AS (SELECT *, sqrt(list_sum(list_transform(vec, lambda y: y * y))) AS norm FROM v),
u AS (SELECT split, doc_key, label, list_transform(vec, lambda x: x / norm) AS uv FROM n WHERE norm > 0),
sc AS (SELECT q.doc_key, c.doc_key AS other, c.label AS vote, list_dot_product(q.uv, c.uv) AS score
       FROM u q JOIN u c ON q.split = 'test' AND c.split = 'train'),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY score DESC, other) AS rk FROM sc)
        WHERE rk <= 5),
votes AS (SELECT doc_key, vote, count(*) AS n FROM top GROUP BY doc_key, vote),
win AS (SELECT doc_key, arg_max(vote, (n, -vote)) AS prediction FROM votes GROUP BY doc_key)
SELECT d.doc_key, d.label, win.prediction FROM d LEFT JOIN win USING (doc_key) WHERE d.split = 'test'
"""

#: The exact answers, which the approximate search is measured against.
EXACT_NEAREST_WORDS_SQL = r"""
SELECT request_id, rank, word_id, word, score FROM (""" + NEAREST_WORDS_LOOKUP_SQL + r""") WHERE rank <= 10
"""

ANALOGY_ACCURACY_REPORT_SQL = r"""
WITH qs AS (""" + QUESTIONS_SCAN_SQL + r"""),
v AS (SELECT * FROM word_vectors WHERE word_id < 30000),
f AS (SELECT lower(replace(word, 'İ', 'i' || chr(775))) AS k, min(word_id) AS word_id FROM v GROUP BY 1),
u AS (SELECT word_id, word,
             CASE WHEN sqrt(list_sum(list_transform(vector, lambda x: x::DOUBLE * x::DOUBLE))) > 0
                  THEN list_transform(vector, lambda x: x::DOUBLE / sqrt(list_sum(list_transform(vector, lambda y: y::DOUBLE * y::DOUBLE))))
                  ELSE list_transform(vector, lambda x: x::DOUBLE) END AS uv
      FROM v),
q AS (SELECT qs.question_id, qs.section_no, qs.expected,
             fa.word_id AS a_id, fb.word_id AS b_id, fc.word_id AS c_id, fe.word_id AS e_id
      FROM qs
      LEFT JOIN f fa ON fa.k = lower(replace(qs.a, 'İ', 'i' || chr(775)))
      LEFT JOIN f fb ON fb.k = lower(replace(qs.b, 'İ', 'i' || chr(775)))
      LEFT JOIN f fc ON fc.k = lower(replace(qs.c, 'İ', 'i' || chr(775)))
      LEFT JOIN f fe ON fe.k = lower(replace(qs.expected, 'İ', 'i' || chr(775)))),
seen AS (SELECT * FROM q WHERE a_id IS NOT NULL AND b_id IS NOT NULL AND c_id IS NOT NULL AND e_id IS NOT NULL),
t0 AS (SELECT s.question_id, s.a_id, s.b_id, s.c_id,
              list_transform(list_zip(list_transform(list_zip(ub.uv, ua.uv), lambda z: z[1] - z[2]), uc.uv),
                             lambda z: z[1] + z[2]) AS tv
       FROM seen s JOIN u ua ON ua.word_id = s.a_id JOIN u ub ON ub.word_id = s.b_id JOIN u uc ON uc.word_id = s.c_id),
t AS (SELECT question_id, a_id, b_id, c_id,
             CASE WHEN sqrt(list_sum(list_transform(tv, lambda x: x * x))) > 0
                  THEN list_transform(tv, lambda x: x / sqrt(list_sum(list_transform(tv, lambda y: y * y))))
                  ELSE tv END AS tv
      FROM t0),
sc AS (SELECT * FROM (SELECT t.question_id, u.word, u.word_id, list_dot_product(t.tv, u.uv) AS score
                      FROM t CROSS JOIN u
                      WHERE u.word_id NOT IN (t.a_id, t.b_id, t.c_id) AND len(u.uv) = len(t.tv))
       WHERE score > 0),
best AS (SELECT question_id, arg_max(word, (score, -word_id)) AS pred FROM sc GROUP BY question_id),
per AS (SELECT s.section_no,
               count(*) FILTER (WHERE lower(replace(b.pred, 'İ', 'i' || chr(775)))
                                      = lower(replace(s.expected, 'İ', 'i' || chr(775)))) AS correct,
               count(*) AS seen
        FROM seen s LEFT JOIN best b USING (question_id) GROUP BY s.section_no),
secs AS (SELECT trim(replace(substr(line, 3), chr(13), '')) AS section,
                row_number() OVER (ORDER BY line_no) AS section_no
         FROM analogy_questions WHERE starts_with(line, ': ')),
r AS (SELECT secs.section_no, secs.section, coalesce(per.correct, 0) AS correct, coalesce(per.seen, 0) AS seen
      FROM secs LEFT JOIN per USING (section_no)),
w AS (SELECT *,
             sum(correct) OVER o AS c_all, sum(seen) OVER o AS s_all,
             sum(CASE WHEN section_no <= 5 THEN correct ELSE 0 END) OVER o AS c_sem,
             sum(CASE WHEN section_no <= 5 THEN seen ELSE 0 END) OVER o AS s_sem,
             sum(CASE WHEN section_no > 5 THEN correct ELSE 0 END) OVER o AS c_syn,
             sum(CASE WHEN section_no > 5 THEN seen ELSE 0 END) OVER o AS s_syn
      FROM r WINDOW o AS (ORDER BY section_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT section_no::INTEGER AS section_no, section, correct::BIGINT AS correct, seen::BIGINT AS seen,
       CASE WHEN seen > 0 THEN correct / seen END AS accuracy,
       CASE WHEN s_all > 0 THEN c_all / s_all END AS total_acc,
       CASE WHEN s_sem > 0 THEN c_sem / s_sem END AS semantic_acc,
       CASE WHEN s_syn > 0 THEN c_syn / s_syn END AS syntactic_acc
FROM w
"""
