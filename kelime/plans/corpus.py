"""Jobs over the one-sentence-per-line training corpus (``corpus_lines``).

Cleaning, vocabulary, phrase mining and the inputs of the embedding
trainer.  Each job takes ``(spark, tables_dir)``; jobs that must leave files
behind write them under ``kelime.output.dir`` (or the shared checkpoint
folder) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelime.functions import text as T
from kelime.operators import phrases as P
from kelime.operators import sampling as S
from kelime.operators import vocab as V
from kelime.session import freeze, output_path
from kelime.sources import lines as L
from kelime.sources.tables import table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "corpus_lines")


def line_words(spark, tables_dir) -> DataFrame:
    """``(line_id, words)``: each line split on spaces and tabs, CR removed, case kept."""
    return _lines(spark, tables_dir).select("line_id", T.words_space_tab("text").alias("words"))


# --------------------------------------------------------------- cleaning

def normalize_corpus(spark, tables_dir):
    """Lowercase, unify quotes, pad punctuation, blank symbols and digits."""
    return _lines(spark, tables_dir).select("line_id", T.normalize_corpus_text("text").alias("text"))


def normalize_for_phrases(spark, tables_dir):
    """Unify apostrophes and blank every character outside ASCII letters, ' and _."""
    return _lines(spark, tables_dir).select("line_id", T.normalize_for_phrases_text("text").alias("text"))


def drop_short_lines(spark, tables_dir, min_fields: int = 2):
    """Normalised lines split on LF, keeping pieces with two or more fields."""
    norm = normalize_corpus(spark, tables_dir)
    parts = norm.select("line_id", F.posexplode(T.split_sentences("text")).alias("part_no", "text"))
    fields = F.size(F.regexp_extract_all("text", F.lit("[^ \\t]+"), 0))
    return (parts.filter(fields >= min_fields)
            .select("line_id", F.col("part_no").cast("int").alias("part_no"), "text"))


def tokenize_sentences(spark, tables_dir):
    """LF-separated sentences of each line as words split on spaces and tabs."""
    lines = _lines(spark, tables_dir)
    return (lines.select("line_id", F.posexplode(T.split_sentences("text")).alias("sentence_no", "s"))
            .select("line_id", F.col("sentence_no").cast("int").alias("sentence_no"),
                    T.words_space_tab("s").alias("words")))


# --------------------------------------------------------------- vocabulary

def corpus_stats(spark, tables_dir, min_count: int = 5):
    """Token, kept-token, vocabulary and bigram-type totals of the corpus."""
    return V.corpus_stats(tokenize_sentences(spark, tables_dir), min_count)


def vocab_build(spark, tables_dir, min_count: int = 5):
    """Words seen at least five times, ranked by count then word."""
    counts = V.term_counts(tokenize_sentences(spark, tables_dir))
    return V.vocab_build(counts, min_count).select("word", "count", "word_id")


def _vocab_line(vocab: DataFrame):
    return F.concat_ws(" ", F.col("word"), F.col("count").cast("string"))


def write_vocab(vocab: DataFrame, path: str) -> None:
    """Save ``word count`` lines in rank order."""
    L.write_ordered_text(vocab, _vocab_line(vocab), [F.asc("word_id")], path)


def vocab_from_corpus(spark, tables_dir, min_count: int = 5, path: str | None = None):
    """Count, prune and rank the corpus vocabulary, and save it as a text file."""
    vocab = freeze(vocab_build(spark, tables_dir, min_count))
    write_vocab(vocab, path or output_path(spark, "vocab"))
    return vocab.select("word_id", "word", "count")


def vocab_write(spark, tables_dir, min_count: int = 5, path: str | None = None):
    """Save the corpus vocabulary and read the file back as numbered lines."""
    vocab = vocab_build(spark, tables_dir, min_count)
    path = path or output_path(spark, "vocab-text")
    write_vocab(vocab, path)
    return L.read_lines_in_order(spark, path).select("line_no", F.col("value").alias("line"))


def approx_vocab_size(spark, tables_dir, rsd: float = 0.01):
    """Exact token count and a HyperLogLog++ estimate of distinct words."""
    toks = tokenize_sentences(spark, tables_dir).select(F.explode("words").alias("w"))
    return toks.agg(F.count(F.lit(1)).cast("long").alias("tokens"),
                    F.approx_count_distinct("w", rsd).cast("long").alias("distinct_words"))


# --------------------------------------------------------------- phrases

def bigram_counts(spark, tables_dir):
    """Adjacent word pairs within each line."""
    return V.bigram_counts(tokenize_sentences(spark, tables_dir))


def phrase_scores(spark, tables_dir, min_count: int = 5):
    """Scores of frequent adjacent pairs: how much more often than chance."""
    return P.phrase_scores(tokenize_sentences(spark, tables_dir), min_count)


def phrase_merge(spark, tables_dir, threshold: float = 100.0, min_count: int = 5):
    """Lines rewritten with pairs above the threshold joined by an underscore."""
    sent = line_words(spark, tables_dir)
    scores = P.phrase_scores(sent, min_count)
    return P.phrase_merge(sent, scores, threshold, keys=["line_id"]).select("line_id", "words")


def phrase_corpus_two_pass(spark, tables_dir, thresholds=(200.0, 100.0), min_count: int = 5,
                           path: str | None = None):
    """Two phrase passes over the phrase-normalised corpus, then lowercase; saved as text."""
    lines = _lines(spark, tables_dir)
    sent = lines.select("line_id", F.regexp_extract_all(
        T.normalize_for_phrases_text("text"), F.lit("[^ \\t]+"), 0).alias("words"))
    merged = P.phrase_passes(sent, thresholds, min_count, keys=["line_id"])
    out = merged.select("line_id", F.lower(F.array_join("words", " ")).alias("text"))
    out = freeze(out)
    L.write_ordered_text(out, F.col("text"), [F.asc("line_id")], path or output_path(spark, "phrases"))
    return out


# --------------------------------------------------------------- trainer inputs

def _encoded(spark, tables_dir, min_count=5, max_len=1000):
    sent = line_words(spark, tables_dir)
    vocab = freeze(V.vocab_build(V.term_counts(sent), min_count))
    return S.encode_sentences(sent, vocab, "line_id", "words", max_len), vocab


def encode_sentences(spark, tables_dir, min_count: int = 5, max_len: int = 1000):
    """Lines as vocabulary ids, unknown words removed, cut in chunks of 1,000."""
    return _encoded(spark, tables_dir, min_count, max_len)[0]


def subsample_frequent(spark, tables_dir, sample: float = 1e-3, seed: int = 1):
    """Encoded chunks with frequent words randomly dropped as the trainer does."""
    chunks, vocab = _encoded(spark, tables_dir)
    return S.subsample_frequent(chunks, vocab, sample, seed)


def context_windows(spark, tables_dir, window: int = 5, seed: int = 1):
    """Each centre word with its context inside a random radius."""
    chunks, _ = _encoded(spark, tables_dir)
    return S.context_windows(chunks, window, seed)


def negative_samples(spark, tables_dir, k: int = 5, seed: int = 1):
    """One positive and k noise words per training position."""
    chunks, vocab = _encoded(spark, tables_dir)
    examples = chunks.select(
        "line_id", "chunk", F.posexplode("ids").alias("pos", "target"))
    # Positions inside a line stay below 2^24, leaving the high bits to the line id.
    examples = examples.select(
        (F.shiftleft(F.col("line_id"), 24) + F.col("chunk") * F.lit(1000) + F.col("pos")).alias("example_id"),
        "target")
    return S.negative_samples(examples, vocab, k, seed)


# --------------------------------------------------------------- files

def line_corpus_roundtrip(spark, tables_dir, path: str | None = None):
    """Write the corpus as plain and gzip text files per source, read it back.

    Returns the gzip read-back; the plain files are read by the same reader.
    """
    lines = _lines(spark, tables_dir)
    clean = lines.select("source", "line_no", F.translate("text", "\r\n", "  ").alias("text"))
    base = path or output_path(spark, "lines")
    order = [F.asc("source"), F.asc("line_no")]
    L.write_ordered_text(clean, F.col("text"), order, f"{base}/plain", partition_by=["source"],
                         copies={f"{base}/gzip": "gzip"})
    back = L.read_lines_in_order(spark, f"{base}/gzip", group=["source"])
    return back.select(F.col("source").cast("string"), "line_no", F.col("value").alias("text"))


def read_line_corpus(spark: SparkSession, path: str, group: list[str] | None = None) -> DataFrame:
    """Read a written line corpus (plain or compressed) with line numbers."""
    return L.read_lines_in_order(spark, path, group)


# --------------------------------------------------------------- DuckDB statements

CORPUS_TOKENS_SQL = r"""
SELECT line_id, regexp_extract_all(replace(text, chr(13), ''), '[^ \t]+') AS words FROM corpus_lines
"""

BIGRAM_COUNTS_SQL = r"""
WITH t AS (""" + CORPUS_TOKENS_SQL + r"""),
p AS (SELECT words[i] AS w1, words[i + 1] AS w2 FROM t, range(1, len(t.words)) r(i))
SELECT w1, w2, count(*)::BIGINT AS count FROM p GROUP BY w1, w2
"""

VOCAB_BUILD_SQL = r"""
WITH c AS (SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(words) AS word FROM (""" + CORPUS_TOKENS_SQL + r"""))
           GROUP BY word)
SELECT word, count, (row_number() OVER (ORDER BY count DESC, word) - 1)::BIGINT AS word_id FROM c WHERE count >= 5
"""

VOCAB_FROM_CORPUS_SQL = "SELECT word_id, word, count FROM (" + VOCAB_BUILD_SQL + ")"

VOCAB_WRITE_SQL = "SELECT word_id + 1 AS line_no, word || ' ' || count AS line FROM (" + VOCAB_BUILD_SQL + ")"

CORPUS_STATS_SQL = r"""
WITH c AS (SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(words) AS word FROM (""" + CORPUS_TOKENS_SQL + r"""))
           GROUP BY word)
SELECT (SELECT coalesce(sum(count), 0) FROM c)::BIGINT AS tokens,
       (SELECT coalesce(sum(count), 0) FROM c WHERE count >= 5)::BIGINT AS kept_tokens,
       (SELECT count(*) FROM c WHERE count >= 5)::BIGINT AS vocab_size,
       (SELECT count(*) FROM (""" + BIGRAM_COUNTS_SQL + r"""))::BIGINT AS bigram_types
"""

PHRASE_SCORES_SQL = r"""
WITH c AS (SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(words) AS word FROM (""" + CORPUS_TOKENS_SQL + r"""))
           GROUP BY word),
tot AS (SELECT sum(count)::DOUBLE AS t FROM c),
b AS (""" + BIGRAM_COUNTS_SQL + r""")
SELECT b.w1, b.w2, b.count, (b.count - 5.0) / a.count / c2.count * tot.t AS score
FROM b JOIN c a ON a.word = b.w1 JOIN c c2 ON c2.word = b.w2, tot
WHERE b.count >= 5 AND a.count >= 5 AND c2.count >= 5
"""

NORMALIZE_FOR_PHRASES_SQL = r"""
SELECT line_id, regexp_replace(replace(translate(text, '’′', ''''''), '''''', ' '), '[^A-Za-z''_ \n]', ' ', 'g') AS text
FROM corpus_lines
"""

TOKENIZE_SENTENCES_SQL = r"""
SELECT line_id, (s.i - 1)::INTEGER AS sentence_no,
       regexp_extract_all(replace(string_split(text, chr(10))[s.i], chr(13), ''), '[^ \t]+') AS words
FROM corpus_lines, range(1, len(string_split(text, chr(10))) + 1) s(i)
"""


ENCODE_SENTENCES_SQL = r"""
WITH v AS (""" + VOCAB_BUILD_SQL + r"""),
t AS (SELECT line_id, unnest(w) AS word, generate_subscripts(w, 1) AS pos
      FROM (SELECT line_id, regexp_extract_all(replace(text, chr(13), ''), '[^ \t]+') AS w FROM corpus_lines)),
k AS (SELECT t.line_id, t.pos, v.word_id FROM t JOIN v USING (word)),
n AS (SELECT line_id, word_id, row_number() OVER (PARTITION BY line_id ORDER BY pos) - 1 AS i FROM k)
SELECT line_id, (i // 1000)::INTEGER AS chunk, list(word_id ORDER BY i) AS ids FROM n GROUP BY line_id, i // 1000
"""

LINE_CORPUS_ROUNDTRIP_SQL = r"""
SELECT source, row_number() OVER (PARTITION BY source ORDER BY line_no)::BIGINT AS line_no,
       translate(text, chr(13) || chr(10), '  ') AS text
FROM corpus_lines
"""

NORMALIZE_CORPUS_SQL = r"""
WITH s0 AS (SELECT line_id, lower(replace(text, 'İ', 'i' || chr(775))) AS t FROM corpus_lines),
s1 AS (SELECT line_id, replace(replace(translate(t, '’′', ''''''), '''''', ' '), '''', ' '' ') AS t FROM s0),
s2 AS (SELECT line_id, replace(replace(translate(t, '“”', '""'), '"', ' " '), '.', ' . ') AS t FROM s1),
s3 AS (SELECT line_id, regexp_replace(replace(replace(t, '<br />', ' '), ', ', ' , '), '([()!?])', ' \1 ', 'g') AS t
       FROM s2),
s4 AS (SELECT line_id, translate(replace(translate(t, ';:', '  '), '-', ' - '), '=*|«', '    ') AS t FROM s3)
SELECT line_id, translate(t, '0123456789', '          ') AS text FROM s4
"""

DROP_SHORT_LINES_SQL = r"""
WITH n AS (""" + NORMALIZE_CORPUS_SQL + r"""),
p AS (SELECT line_id, string_split(text, chr(10)) AS parts FROM n)
SELECT line_id, (i - 1)::INTEGER AS part_no, parts[i] AS text
FROM p, range(1, len(parts) + 1) r(i)
WHERE len(regexp_extract_all(parts[i], '[^ \t]+')) >= 2
"""
