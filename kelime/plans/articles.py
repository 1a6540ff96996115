"""Jobs over the article listing: scanning, labelling, tokenising, counting.

Each job takes ``(spark, tables_dir)``, reads ``article_files`` from that
folder and returns a DataFrame.  The ``*_SQL`` constants state the same
results in DuckDB SQL over the same tables; the test suite compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelime.functions import text as T
from kelime.operators import vocab as V
from kelime.operators.labels import category_index, key_split
from kelime.operators.ranking import top_k_per_group
from kelime.sources import articles as A
from kelime.sources.tables import table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "article_files")


def _scanned(spark, tables_dir):
    return A.corpus_scan(_files(spark, tables_dir))


# --------------------------------------------------------------- scanning

def corpus_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every top-folder article file as ``(path, file_name, folder, text)``."""
    return _scanned(spark, tables_dir)


def label_from_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article id, category and label parsed from each top-folder file name."""
    return A.label_from_filename(_scanned(spark, tables_dir))


def split_scan(spark: SparkSession, tables_dir: str, mode: str = "all") -> DataFrame:
    """Train and test copies (and, for mode ``all``, top-folder files) by split."""
    return A.split_scan(_files(spark, tables_dir), mode=mode)


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed numeric label of each article's category name; unknown names get 5."""
    return A.label_from_filename(_scanned(spark, tables_dir)).select("path", "category", "label")


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories of the training copies numbered by descending frequency."""
    train = A.split_scan(_files(spark, tables_dir), mode="train")
    return category_index(train)


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 10,
                     train_share: float = 0.75) -> DataFrame:
    """Reproducible 75/25 split of labelled articles, hashed from the path."""
    labelled = A.label_from_filename(_scanned(spark, tables_dir)).filter(F.col("label") < A.INVALID_LABEL)
    return labelled.select("path", "label", key_split("path", seed, train_share).alias("split"))


def train_test_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles whose space-split tokens are identical in the train and test folders."""
    both = A.split_scan(_files(spark, tables_dir), mode="all").filter(F.col("split").isin("train", "test"))
    toks = both.select("category", "file_name", "split", T.tokens_space("text").alias("words"))
    train = toks.filter(F.col("split") == "train").select("category", "file_name", "words")
    test = toks.filter(F.col("split") == "test").select("category", "file_name", "words")
    common = train.intersect(test)
    return common.select("category", "file_name", F.size("words").cast("int").alias("n_words"))


# --------------------------------------------------------------- tokenising

def tokenize_regex(spark, tables_dir):
    """Lowercased whitespace-run tokens of every top-folder article."""
    return _scanned(spark, tables_dir).select("path", T.tokens_regex("text").alias("words"))


def tokenize_simple(spark, tables_dir):
    """Lowercased single-whitespace tokens, keeping leading and inner empties."""
    return _scanned(spark, tables_dir).select("path", T.tokens_simple("text").alias("words"))


def tokenize_space(spark, tables_dir, glue_lines: bool = False):
    """Case-kept space tokens, trimmed, empties dropped; lines are boundaries."""
    return _scanned(spark, tables_dir).select("path", T.tokens_space("text", glue_lines).alias("words"))


def tokenize_alpha(spark, tables_dir, locale: str = "tr"):
    """All-letter tokens of four or more letters, Turkish-aware lowercase."""
    return _scanned(spark, tables_dir).select("path", T.tokens_alpha("text", locale).alias("words"))


def tokenize_prefix(spark, tables_dir, n: int = 5):
    """Tokens cut to their first five characters, then lowercased."""
    return _scanned(spark, tables_dir).select("path", T.tokens_prefix("text", n).alias("words"))


# --------------------------------------------------------------- counting

def term_counts(spark, tables_dir):
    """Corpus frequency of every lowercased whitespace token."""
    return V.term_counts(tokenize_regex(spark, tables_dir))


def vocab_drop_top(spark, tables_dir, n: int = 20):
    """Vocabulary of all-letter tokens without the n most frequent, numbered from 0."""
    return V.vocab_drop_top(V.term_counts(tokenize_alpha(spark, tables_dir)), n)


def doc_term_counts(spark, tables_dir):
    """Per-article counts of the stop-word-free vocabulary."""
    toks = tokenize_alpha(spark, tables_dir)
    vocab = V.vocab_drop_top(V.term_counts(toks), 20)
    return V.doc_term_counts(toks, vocab, key="path")


def count_vectorize(spark, tables_dir):
    """Sparse counts of a vocabulary fitted on single-whitespace tokens."""
    return V.count_vectorize(tokenize_simple(spark, tables_dir), key="path", cap=1 << 18)


def hashing_tf(spark, tables_dir, num_features: int = 5000):
    """Token counts in 5,000 MurmurHash3 buckets per article."""
    return V.hashed_term_counts(tokenize_regex(spark, tables_dir), key="path",
                                num_features=num_features)


def word_cloud_terms(spark, tables_dir, n: int = 50):
    """Top n words of each category with a size class from 1 to 10."""
    docs = A.valid_top_articles(_files(spark, tables_dir))
    toks = docs.select("category", F.filter(
        F.regexp_extract_all(T.lower_dotted_i("text"), F.lit("[^ \\t\\n\\r\\f]+"), 0),
        lambda w: w.rlike("^\\p{L}{4,}\\z")).alias("words"))
    counts = (toks.select("category", F.explode("words").alias("word"))
              .groupBy("category", "word").agg(F.count(F.lit(1)).alias("count")))
    top = top_k_per_group(counts, ["category"], [F.desc("count"), F.asc("word")], n, rank_col="id")
    # The first-ranked row of each category carries its largest count.
    biggest = top.filter(F.col("id") == 1).select("category", F.col("count").alias("_max"))
    return (top.join(biggest, "category")
            .select("category", F.col("id").cast("int").alias("id"), "word", "count",
                    F.ceil(F.lit(10.0) * F.col("count") / F.col("_max")).cast("int").alias("size")))


def category_keywords(spark, tables_dir, k: int = 20, min_count: int = 5):
    """The 20 words most over-represented in each category's articles, by smoothed lift.

    A compact description of what each category is about, for reports next
    to the word cloud: lowercased whitespace tokens of the valid top-folder
    articles, words seen at least five times in the category.
    """
    docs = A.valid_top_articles(_files(spark, tables_dir))
    toks = docs.select("category", T.tokens_regex("text").alias("words"))
    return V.keyword_lift(toks, "category", min_count, k)


def article_size_quantiles(spark, tables_dir, accuracy: int = 10000):
    """Approximate median, 90th and 99th percentile of file size per folder.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    folder holding most files never gathers its sizes in one place; the rank
    error is at most 1/accuracy of the folder's count.
    """
    files = _files(spark, tables_dir)
    top = (files.select("path", "file_id", "landed_at", "size_bytes")
           .filter(F.col("path").rlike(A.TOP_PATH))
           .filter(~A.file_name_of().contains("file_list")))
    latest = A.latest_per_path(top)
    q = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], accuracy)
    return (latest.groupBy(F.regexp_extract("path", A.TOP_PATH, 1).alias("folder"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("folder", "n", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99")))


def approx_top_terms(spark, tables_dir, share: float = 0.01):
    """Heavy-hitter terms of each category: those above ``share`` of its tokens.

    Counts come from a grouped count with map-side partial aggregation, so
    every estimate is exact (well inside the stated error), and the per-
    category totals come from the same counts table.
    """
    docs = A.valid_top_articles(_files(spark, tables_dir))
    occ = docs.select("category", F.explode(T.tokens_regex("text")).alias("word"))
    counts = occ.groupBy("category", "word").agg(F.count(F.lit(1)).alias("est_count"))
    totals = counts.groupBy("category").agg(F.sum("est_count").alias("_n"))
    return (counts.join(totals, "category")
            .filter(F.col("est_count") >= F.lit(share) * F.col("_n"))
            .select("category", "word", "est_count"))


# --------------------------------------------------------------- DuckDB statements

# Top-folder article files, latest delivery per path, CRs and a final LF removed.
CORPUS_SCAN_SQL = r"""
SELECT path,
       regexp_extract(path, '[^/]+$') AS file_name,
       split_part(path, '/', 2) AS folder,
       regexp_replace(replace(content, chr(13), ''), '\n$', '') AS text
FROM article_files
WHERE regexp_full_match(path, 'news/[^/]+/[^/]+')
  AND NOT contains(regexp_extract(path, '[^/]+$'), 'file_list')
QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1
"""

# Article id, category and label parsed from the file name.
LABEL_FROM_FILENAME_SQL = r"""
WITH s AS (""" + CORPUS_SCAN_SQL + r""")
SELECT path,
       CASE WHEN regexp_full_match(file_name, '[a-z]+[0-9]+\.txt')
            THEN CAST(regexp_extract(file_name, '^[a-z]+([0-9]+)', 1) AS BIGINT) ELSE 0 END AS id,
       CASE WHEN regexp_full_match(file_name, '[a-z]+[0-9]+\.txt')
            THEN regexp_extract(file_name, '^([a-z]+)', 1) ELSE 'InvalidCategory' END AS category,
       CASE WHEN NOT regexp_full_match(file_name, '[a-z]+[0-9]+\.txt') THEN 5.0
            ELSE CASE regexp_extract(file_name, '^([a-z]+)', 1)
                 WHEN 'ekonomi' THEN 0.0 WHEN 'magazin' THEN 1.0 WHEN 'saglik' THEN 2.0
                 WHEN 'siyasi' THEN 3.0 WHEN 'spor' THEN 4.0 ELSE 5.0 END END::DOUBLE AS label,
       CASE WHEN regexp_full_match(file_name, '[a-z]+[0-9]+\.txt') THEN text ELSE 'invalid' END AS text
FROM s
"""

LABEL_ENCODE_SQL = r"""
SELECT path, category, label FROM (""" + LABEL_FROM_FILENAME_SQL + r""")
"""

# Train/test copies and top-folder files of the five category folders.
SPLIT_SCAN_SQL = r"""
SELECT path,
       regexp_extract(path, '[^/]+$') AS file_name,
       split_part(path, '/', 2) AS category,
       CASE WHEN regexp_full_match(path, 'news/[^/]+/(train|test)/[^/]+') THEN split_part(path, '/', 3)
            ELSE 'all' END AS split,
       regexp_replace(replace(content, chr(13), ''), '\n$', '') AS text
FROM article_files
WHERE split_part(path, '/', 2) IN ('ekonomi', 'magazin', 'saglik', 'siyasi', 'spor')
  AND (regexp_full_match(path, 'news/[^/]+/(train|test)/[^/]+') OR regexp_full_match(path, 'news/[^/]+/[^/]+'))
  AND length(regexp_extract(path, '[^/]+$')) > 10
  AND NOT contains(regexp_extract(path, '[^/]+$'), 'file')
QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1
"""

LABEL_INDEX_SQL = r"""
WITH t AS (SELECT category, count(*)::BIGINT AS n FROM (""" + SPLIT_SCAN_SQL + r""") WHERE split = 'train'
           GROUP BY category)
SELECT category, (row_number() OVER (ORDER BY n DESC, category) - 1)::DOUBLE AS label, n FROM t
"""

TRAIN_TEST_SPLIT_SQL = r"""
SELECT path, label,
       CASE WHEN ('0x' || substr(md5('10:' || path), 1, 8))::BIGINT / 4294967296.0 < 0.75
            THEN 'train' ELSE 'test' END AS split
FROM (""" + LABEL_FROM_FILENAME_SQL + r""") WHERE label < 5
"""

TOKENIZE_REGEX_SQL = r"""
SELECT path, regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[^ \t\n\r\f]+') AS words
FROM (""" + CORPUS_SCAN_SQL + r""")
"""

TOKENIZE_ALPHA_SQL = r"""
SELECT path,
       list_filter(regexp_extract_all(lower(translate(text, 'İI', 'iı')), '[^ \t\n\r\f]+'),
                   lambda w: regexp_full_match(w, '\pL{4,}')) AS words
FROM (""" + CORPUS_SCAN_SQL + r""")
"""

TOKENIZE_PREFIX_SQL = r"""
SELECT path,
       list_transform(list_filter(regexp_split_to_array(text, '[ \r\n]'), lambda w: w <> ''),
                      lambda w: lower(replace(substr(w, 1, 5), 'İ', 'i' || chr(775)))) AS words
FROM (""" + CORPUS_SCAN_SQL + r""")
"""

TERM_COUNTS_SQL = r"""
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(words) AS word FROM (""" + TOKENIZE_REGEX_SQL + r"""))
GROUP BY word
"""

VOCAB_DROP_TOP_SQL = r"""
WITH c AS (SELECT word, count(*)::BIGINT AS count
           FROM (SELECT unnest(words) AS word FROM (""" + TOKENIZE_ALPHA_SQL + r""")) GROUP BY word),
r AS (SELECT word, count, row_number() OVER (ORDER BY count DESC, word) - 1 AS rk FROM c)
SELECT word, count, (rk - 20)::BIGINT AS word_id FROM r WHERE rk >= 20
"""

DOC_TERM_COUNTS_SQL = r"""
WITH v AS (""" + VOCAB_DROP_TOP_SQL + r"""),
o AS (SELECT path, unnest(words) AS word FROM (""" + TOKENIZE_ALPHA_SQL + r"""))
SELECT o.path, v.word_id, count(*)::BIGINT AS count FROM o JOIN v USING (word) GROUP BY o.path, v.word_id
"""

WORD_CLOUD_TERMS_SQL = r"""
WITH d AS (SELECT category, text FROM (""" + LABEL_FROM_FILENAME_SQL + r""") WHERE label < 5),
o AS (SELECT category, unnest(list_filter(regexp_extract_all(lower(replace(text, 'İ', 'i')), '[^ \t\n\r\f]+'),
                                          lambda w: regexp_full_match(w, '\pL{4,}'))) AS word FROM d),
c AS (SELECT category, word, count(*)::BIGINT AS count FROM o GROUP BY category, word),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY count DESC, word) AS id,
             max(count) OVER (PARTITION BY category) AS mx FROM c)
SELECT category, id::INTEGER AS id, word, count, ceil(10.0 * count / mx)::INTEGER AS size FROM r WHERE id <= 50
"""

CATEGORY_KEYWORDS_SQL = r"""
WITH d AS (SELECT category, text FROM (""" + LABEL_FROM_FILENAME_SQL + r""") WHERE label < 5),
o AS (SELECT category, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[^ \t\n\r\f]+')) AS word
      FROM d),
c AS (SELECT category, word, count(*)::BIGINT AS count FROM o GROUP BY ALL),
w AS (SELECT word, sum(count) AS n_w FROM c GROUP BY word),
g AS (SELECT category, sum(count) AS n_g FROM c GROUP BY category),
t AS (SELECT sum(count) AS n, (SELECT count(*) FROM w) AS v FROM c),
s AS (SELECT c.category, c.word, c.count,
             ((c.count + 1) / (g.n_g + t.v)) / ((w.n_w + 1) / (t.n + t.v)) AS lift
      FROM c JOIN w USING (word) JOIN g USING (category) CROSS JOIN t WHERE c.count >= 5),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY lift DESC, word) AS rank FROM s)
SELECT category, rank::INTEGER AS rank, word, count, lift FROM r WHERE rank <= 20
"""

TOKENIZE_SIMPLE_SQL = r"""
SELECT path, CASE WHEN t = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(t, '[ \t\n\r\f]') END AS words
FROM (SELECT path, regexp_replace(lower(replace(text, 'İ', 'i' || chr(775))), '[ \t\n\r\f]+$', '') AS t
      FROM (""" + CORPUS_SCAN_SQL + r"""))
"""

TOKENIZE_SPACE_SQL = r"""
SELECT path,
       list_filter(list_transform(regexp_split_to_array(text, '[ \n]'),
                                  lambda w: regexp_replace(w, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
                   lambda w: w <> '') AS words
FROM (""" + CORPUS_SCAN_SQL + r""")
"""
