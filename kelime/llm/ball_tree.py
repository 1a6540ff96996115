"""Ranked lexical search by exact inner products over ball trees of sparse vectors.

A document is a vector with a whole number for each term that the queries use:
the term's weight times its saturated frequency.  A query is the set of its
terms, so its score is the sum of a document's numbers there.  Every task keeps
its documents in balls: a centre, and a radius that no member exceeds.  A
query's score inside a ball is at most its score at the centre plus the radius
times the root of the number of its terms that the ball's members use.  Balls
are visited by that bound, best first, until none can hold a better document
than those found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush, heappushpop
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelime.llm.byte_words import word_blocks
from kelime.llm.tables import store
from kelime.operators.ranking import top_k_per_group

#: Documents of one tree, and of one of its leaves.
TREE, LEAF = 16_384, 128
#: Queries that are answered in one pass over the documents: at most so many, with at most so many terms.
BLOCK_QUERIES, BLOCK_TERMS = 1024, 1 << 16
#: Far more than the rounding of double-precision sums adds up to.
SLACK = 1e-9


class Vectors(NamedTuple):
    """Sparse rows: row i has ``values[k]`` at ``terms[k]`` for k from ``begin[i]`` to ``begin[i + 1]``."""

    ids: np.ndarray
    begin: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        size = np.diff(self.begin)[rows]
        begin = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(begin[-1]) + np.repeat(self.begin[rows] - begin[:-1], size)
        return Vectors(self.ids[rows], begin, self.terms[at], self.values[at])

    def dot(self, other: np.ndarray) -> np.ndarray:
        """Inner product of every row with a dense vector; exact for whole numbers.  No row may be empty."""
        return np.add.reduceat(self.values * other[self.terms], self.begin[:-1])


class Ball(NamedTuple):
    """A centre's scores and the radius, as bounds by query; then either members or two smaller balls."""

    bounds: np.ndarray
    members: Vectors | None
    inner: tuple[Ball, ...]


class Queries:
    """Term sets of a block of queries."""

    def __init__(self, terms: list[np.ndarray], n_terms: int):
        self.terms, self.n_terms = terms, n_terms
        self.number = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        self.all = np.concatenate(terms)

    def bounds(self, centre: np.ndarray, radius: float) -> np.ndarray:
        """What no member of a ball can exceed, for every query.

        Members differ from the centre only in terms that some member has, where the centre is above 0.
        """
        own = centre[self.all]
        shared = np.bincount(self.number, own > 0, len(self.terms))
        return (np.bincount(self.number, own, len(self.terms)) + np.sqrt(shared) * radius) * (1 + SLACK) + 1


def grow(rows: Vectors, queries: Queries) -> Ball:
    """Ball tree over ``rows``: each ball is halved until few members are left."""
    n = len(rows.ids)
    values, width = rows.values.astype(float), queries.n_terms
    centre = np.bincount(rows.terms, values, width) / n
    squares = np.add.reduceat(values * values, rows.begin[:-1])
    norms = np.sqrt(np.maximum(squares, 1))

    own = centre @ centre
    # The slack covers digits that cancel out.
    away = np.maximum(squares - 2 * rows.dot(centre) + own, 0) + SLACK * (squares + own)
    bounds = queries.bounds(centre, math.sqrt(away.max()))
    if n <= LEAF:
        return Ball(bounds, rows, ())
    # Halved along the direction in which members differ most, found by power iteration on their unit vectors.
    sizes, towards = np.diff(rows.begin), np.random.default_rng(0).normal(size=width)
    for _ in range(4):
        along = rows.dot(towards) / norms
        along -= along.mean()
        towards = np.bincount(rows.terms, values * np.repeat(along / norms, sizes), width)
    order = np.argsort(along, kind="stable")
    return Ball(bounds, None, tuple(grow(rows.take(np.sort(half)), queries)
                                    for half in (order[:n // 2], order[n // 2:])))


def search(tree: Ball, queries: Queries, best: list[list[tuple[int, int]]], k: int) -> int:
    """Bring ``best``, each query's k best (score, -id), up to date with a tree; returns how many leaves were scored."""
    visited = 0
    for q, (terms, found) in enumerate(zip(queries.terms, best, strict=True)):
        wanted = np.zeros(queries.n_terms, np.int64)
        wanted[terms] = 1
        ahead = [(-tree.bounds[q], 0, tree)]
        while ahead:
            bound, _, ball = heappop(ahead)
            least = found[0][0] if len(found) == k else 1
            if -bound < least:
                break
            for inner in ball.inner:
                heappush(ahead, (-inner.bounds[q], id(inner), inner))
            if ball.members is not None:
                visited += 1
                scores = ball.members.dot(wanted)
                for at in np.flatnonzero(scores >= least).tolist():
                    entry = (int(scores[at]), -int(ball.members.ids[at]))
                    if len(found) < k:
                        heappush(found, entry)
                    else:
                        heappushpop(found, entry)
    return visited


def query_blocks(items: DataFrame) -> Iterator[tuple[list[int | None], list[list[bytes]]]]:
    """Ids and distinct terms of the queries, a block at a time."""
    names: list[int | None] = []
    terms: list[list[bytes]] = []
    for row in items.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).toLocalIterator():
        own = set().union(*word_blocks(bytes(row[1] or b"")))
        if names and (len(names) == BLOCK_QUERIES or sum(map(len, terms)) + len(own) > BLOCK_TERMS):
            yield names, terms
            names, terms = [], []
        names.append(row[0])
        terms.append(sorted(own))
    if names:
        yield names, terms


def term_counts(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, tf): each document's length in terms, and its counts of the numbered ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, begin, terms, tf = [], [0], [], []
            for text in batch.column(1):
                counts: Counter[bytes] = Counter()
                for words in word_blocks(text.as_py()):
                    counts.update(words)
                sizes.append(counts.total())
                own = [t for t in counts if t in number]
                terms += map(number.__getitem__, own)
                tf += map(counts.__getitem__, own)
                begin.append(len(terms))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), *(
                pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(c, kind))
                for c, kind in ((terms, pa.int32()), (tf, pa.int64())))], ["doc_id", "n", "terms", "tf"])

    return (docs.filter("text IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(run, "doc_id long, n long, terms array<int>, tf array<long>").filter("n > 0"))


def answer(docs: DataFrame, names: list[int | None], texts: list[list[bytes]], k: int) -> DataFrame:
    """(query, item_id, doc_id, score): the k best of every task's documents for a block of queries."""
    number = {term: i for i, term in enumerate(sorted(set().union(*texts)))}
    counted = store(term_counts(docs, number), "terms")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(number), np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))

    def vectors(batch: pa.RecordBatch) -> Vectors:
        ids, n, terms, tf = batch.columns
        begin = terms.offsets.to_numpy().astype(np.int64)
        # Python's whole numbers don't overflow in this product.
        length = np.array([10 + 90 * size * n_docs // n_terms for size in n.to_pylist()], np.int64)
        terms, tf = (c.values.to_numpy()[begin[0]:begin[-1]] for c in (terms, tf))
        saturated = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(length, np.diff(begin)))
        return Vectors(ids.to_numpy(), begin - begin[0], terms, weights[terms] * saturated)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries([np.array([number[t] for t in own], np.int64) for own in texts], len(number))
        best: list[list[tuple[int, int]]] = [[] for _ in texts]
        waiting: list[Vectors] = []

        def flush() -> None:
            sizes = np.concatenate([np.diff(v.begin) for v in waiting])
            rows = Vectors(np.concatenate([v.ids for v in waiting]), np.concatenate([[0], np.cumsum(sizes)]),
                           np.concatenate([v.terms for v in waiting]), np.concatenate([v.values for v in waiting]))
            search(grow(rows, queries), queries, best, k)
            waiting.clear()

        for batch in batches:
            for at in range(0, batch.num_rows, TREE):
                waiting.append(vectors(batch.slice(at, TREE)))
                if sum(len(v.ids) for v in waiting) >= TREE:
                    flush()
        if waiting:
            flush()
        rows = [(q, names[q], -doc, score) for q, found in enumerate(best) for score, doc in found]
        if rows:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                  ["query", "item_id", "doc_id", "score"])

    return (counted.filter("doc_id IS NOT NULL AND size(terms) > 0")
            .mapInArrow(run, "query long, item_id long, doc_id long, score long"))


def rank(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents for each row of ``items``: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` has item_id and text.  Scores are
    above 0 and fall with the rank, which counts from 1; equal scores stand by
    rising doc_id.  Null and empty texts have no terms: such documents count
    nowhere and such items find nothing.  Repeated rows take part each for
    itself.  A document without a doc_id counts in the statistics but can't be
    named in the result.  Further columns are ignored, and an empty table on
    either side gives an empty result.  Queries are answered in blocks, one pass
    over the documents each.
    """
    found = [store(top_k_per_group(answer(docs, names, texts, k), ["query"], [F.desc("score"), F.asc("doc_id")], k)
                   .select("item_id", "rank", "doc_id", "score"), "ranked")
             for names, texts in query_blocks(items) if any(texts)]
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found, empty) if len(found) != 1 else found[0]
