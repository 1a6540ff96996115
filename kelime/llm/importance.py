"""Drawing documents that resemble a target text, by importance weights of hashed word runs.

Runs of one to three words are hashed into buckets, by CRC-32 so that a longer
run goes on from the checksum of the shorter one.  A bucket that the target uses
more often than the corpus does gains, one that it uses less often loses.  The
gains of a document's runs are its log weight; Gumbel noise on top and a cut at
the highest scores draw documents in proportion to their weights, without
replacement.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelime.llm.byte_words import word_blocks
from kelime.llm.tables import store
from kelime.operators.ranking import global_index

BUCKETS = 10_000


def runs(text: bytes) -> Iterator[tuple[int, Iterator[int]]]:
    """(number of words, bucket of every run of one to three words), a pair for each block of the text."""
    before: list[bytes] = []
    for new in word_blocks(text):
        words = before + new
        following = [b" " + w for w in words]
        one = list(map(crc32, words))
        two = list(map(crc32, following[1:], one))
        three = map(crc32, following[2:], two)
        # Runs that lie within the words of the block before have been counted there.
        found = chain(one[len(before):], two[max(len(before) - 1, 0):], three)
        yield len(new), map(BUCKETS.__rmod__, found)
        before = words[-2:]


def bucket_counts(texts: DataFrame) -> Counter[int]:
    """How many runs of the column ``text`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for _, buckets in runs(text.as_py()):
                    total.update(buckets)
        yield pa.record_batch([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.int64())],
                              ["bucket", "n"])

    found = (texts.filter("text IS NOT NULL").select(F.col("text").cast("binary"))
             .mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")))
    return Counter({r.bucket: r.n for r in found.collect()})


def gains(corpus: Counter[int], target: Counter[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus."""
    ours, theirs = float(corpus.total() + BUCKETS), float(target.total() + BUCKETS)
    return [math.floor(1000 * math.log((target[b] + 1) * ours / ((corpus[b] + 1) * theirs))) for b in range(BUCKETS)]


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, which depends on nothing but the document's id and the seed."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    h = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weigh(docs: DataFrame, target: DataFrame, seed: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every row of ``docs``."""
    gain = gains(bucket_counts(docs), bucket_counts(target))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(*batch.columns, strict=True):
                doc, n_words, n_features, weight = doc.as_py(), 0, 0, 0
                for n, buckets in runs(text.as_py() or b""):
                    own = list(map(gain.__getitem__, buckets))
                    n_words, n_features, weight = n_words + n, n_features + len(own), weight + sum(own)
                rows.append((doc, n_words, n_features, weight, weight + noise(doc, seed)))
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                      ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long, score long")


def draw(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those likeliest to be target text.

    ``docs`` has doc_id and text, ``target`` has text.  Returns a row for every
    row of ``docs``: doc_id, n_words, n_features, weight, score and rank, which
    counts from 1 by falling score and then rising doc_id and is null for
    documents that are not drawn.  Null and empty texts have no words and weight
    0, repeated rows take part each for itself, a null doc_id has noise of its
    own and stands first among equal scores.  Further columns are ignored, an
    empty target prefers rare runs, and an empty table gives an empty result.
    """
    weighed = store(weigh(docs, target, seed), "weighed")
    long_enough = weighed.filter(F.col("n_words") >= min_words)
    drawn = percent * long_enough.count() // 100
    ranked = global_index(long_enough, [F.desc("score"), F.asc("doc_id")], "_at")
    rank = F.when(F.col("_at") < drawn, F.col("_at") + 1)
    return ranked.withColumn("rank", rank).drop("_at").unionByName(
        weighed.filter(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long")))


def sample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """The rows of ``docs`` whose doc_id ``draw`` draws, with all their columns."""
    drawn = draw(docs, target, percent, min_words, seed).filter("rank IS NOT NULL")
    ids = store(drawn.select(F.col("doc_id").alias("_drawn")), "drawn")
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_drawn"]), "left_semi")
