"""Nearest neighbours with a forest of hash prefixes.

Each tree gives every vector a long string of hash symbols and keeps the strings
in a sorted array.  A query descends every tree to its longest matching prefix
and then ascends all trees together, one symbol at a time, until enough
candidates share its prefixes; these are ranked by their exact distance.

A symbol is the axis, with its sign, that a randomly rotated vector points along
most; close vectors agree on it far more often than distant ones.  The vectors
are dealt into blocks of bounded size with a forest each, and every block of
queries visits every block of vectors, so the recall does not depend on how many
vectors there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelime.llm.tables import store

TREES = 48
SYMBOLS = 6
#: Ascending stops at this many candidates in a block.
CANDIDATES = 200
BLOCK = 2048
QUERY_BLOCK = 4096


class Forest:
    """Sorted arrays of hash strings over one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors = vectors
        rng, size = np.random.default_rng(seed), vectors.shape[1]
        self.turns = [[np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(SYMBOLS)]
                      for _ in range(TREES)]
        keys = [self._strings(vectors, tree) for tree in range(TREES)]
        self.order = [np.argsort(k, kind="stable") for k in keys]
        self.sorted = [k[o] for k, o in zip(keys, self.order, strict=True)]

    def _strings(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        """Hash strings with one byte for each symbol, as numbers that sort alike."""
        out = np.zeros(len(vectors), np.uint64)
        for turn in self.turns[tree]:
            turned = vectors @ turn
            axis = np.abs(turned).argmax(axis=1)
            symbol = 2 * axis + (turned[np.arange(len(vectors)), axis] > 0)
            out = out << np.uint64(8) | (symbol % 256).astype(np.uint64)
        return out

    def candidates(self, queries: np.ndarray, enough: int) -> list[np.ndarray]:
        """For each query, the positions of the vectors that share its prefixes."""
        strings = [self._strings(queries, tree) for tree in range(TREES)]
        found: list[np.ndarray | None] = [None] * len(queries)
        for length in range(SYMBOLS, 0, -1):
            rest = np.uint64((1 << 8 * (SYMBOLS - length)) - 1)
            low = np.array([np.searchsorted(a, s & ~rest) for a, s in zip(self.sorted, strings, strict=True)])
            high = np.array([np.searchsorted(a, s | rest, "right") for a, s in zip(self.sorted, strings, strict=True)])
            for at in np.flatnonzero((high - low).sum(axis=0) >= enough):
                if found[at] is None:
                    same = np.unique(np.concatenate(
                        [o[a:b] for o, a, b in zip(self.order, low[:, at], high[:, at], strict=True)]))
                    found[at] = same if len(same) >= enough else None
        return [np.arange(len(self.vectors)) if f is None else f for f in found]


def _search(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of one block for each query of another."""
    rows = []
    if len(vectors) and len(queries):
        points, asked = np.stack(vectors["v"]).astype(float), np.stack(queries["v"]).astype(float)
        ids = vectors["ids"].tolist()
        first = np.array([i[0] for i in ids])
        for query, near, own in zip(asked, Forest(points).candidates(asked, CANDIDATES), queries["vec_id"], strict=True):
            distance = np.sqrt(((points[near] - query) ** 2).sum(axis=1))
            # One more than k: the query's own vector may be among them.
            best = np.lexsort((first[near], distance))[:k + 1]
            pairs = sorted((distance[b], i) for b in best for i in ids[near[b]] if i != own)
            rows += [(own, i, d) for d, i in pairs[:k]]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return (query_id, rank, vec_id, score): the ``k`` nearest rows found for each query.

    Both tables have vec_id and v, an array of numbers.  A query's own row is no
    candidate.  Null or zero vectors, and those with null or non-finite parts,
    take no part on either side.  Equal distances rank the smaller vec_id first.
    Equal vectors are folded before the search and each keeps its k + 1 smallest
    ids, all that a result of k rows can name.  Other columns are ignored; an
    empty table gives an empty result.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select("vec_id", F.col("v").cast("array<double>").alias("v")).filter(
            F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("v", lambda x: x != 0))

    smallest = Window.partitionBy("v").orderBy("vec_id")
    points = store(usable(vectors).withColumn("_n", F.row_number().over(smallest)).filter(F.col("_n") <= k + 1)
                   .groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "points")
    asked = store(usable(queries), "queries")
    blocks, asks = -(-points.count() // BLOCK) or 1, -(-asked.count() // QUERY_BLOCK) or 1
    dealt = points.select("ids", "v", F.pmod(F.xxhash64("v"), F.lit(blocks)).cast("int").alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(asks - 1))).alias("ask"))
    visits = asked.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(asks)).cast("int").alias("ask"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = (dealt.groupBy("block", "ask").cogroup(visits.groupBy("block", "ask"))
             .applyInPandas(lambda a, b: _search(a, b, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
