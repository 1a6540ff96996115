"""Approximate nearest vectors: an index of cells, of which a query visits only the closest.

Centres are trained by spherical k-means on a bounded sample; every vector is
then placed in the cell of its nearest centre.  A query is compared with the
vectors of about ``VISITED`` of the cells.  Scores are exact, but a near vector
in a cell that was not visited is missed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelime.operators.ranking import top_k_per_group
from kelime.operators.similarity import (_HITS_SCHEMA, _block_count, _top_k_block, assign_cells, cut_into_blocks,
                                         sampled_units, MAX_CELLS)
from kelime.session import freeze

#: Vectors that the centres are trained on.
SAMPLE = 16384
#: Vectors a cell, as long as there are fewer than ``MAX_CELLS`` cells.
CELL_ROWS = 24
#: Share of the cells that a query visits, and the fewest.
VISITED, FEWEST = 1 / 8, 8
#: Queries that a task unfolds into their cells at once.
QUERIES_AT_ONCE = 64


def train_centres(units: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """``cells`` unit vectors, each the mean direction of the rows of ``units`` closest to it."""
    centres = units[np.random.default_rng(0).permutation(len(units))[:cells]]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        # A centre that lost all its rows stays where it was.
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return centres


def _visits(centres: list[np.ndarray], counts: dict[int, int], k: int):
    """Rows ``(qid, cell)``: the closest cells of each query, more where they hold fewer than k vectors."""
    starts = np.cumsum([0] + [len(c) for c in centres])
    by_length = {c.shape[1]: (int(s), c, np.array([counts.get(int(s) + i, 0) for i in range(len(c))]))
                 for s, c in zip(starts, centres)}

    def run(batches):
        for batch in batches:
            # A query is repeated for each of its cells, so only a few are unfolded at once.
            for df in (batch.iloc[at:at + QUERIES_AT_ONCE] for at in range(0, len(batch), QUERIES_AT_ONCE)):
                cells = []
                for vec, excluded in zip(df["qvec"], df["excl"]):
                    if len(vec) not in by_length:
                        cells.append([-len(vec)])
                        continue
                    start, matrix, sizes = by_length[len(vec)]
                    order = np.argsort(-(matrix @ np.asarray(vec, dtype=np.float64)), kind="stable")
                    enough = np.searchsorted(np.cumsum(sizes[order]), k + len(excluded)) + 1
                    cells.append((start + order[:max(enough, FEWEST, int(len(order) * VISITED))]).tolist())
                yield df.assign(cell=cells).explode("cell").astype({"cell": "int32"})
    return run


def approx_top_k(queries: DataFrame, candidates: DataFrame, k: int, q_block: int = 1024,
                 c_block: int = 4096) -> DataFrame:
    """About the k candidates with the highest cosine per query, ties to the lower cid.

    Takes and returns the same columns as ``top_k_similar``, with unit vectors
    on both sides.  Vectors are compared only with vectors of the same length;
    null vectors take no part.
    """
    vectors = candidates.filter("cvec IS NOT NULL").select(F.col("cid").alias("id"), "cword", F.col("cvec").alias("vec"))
    cells = min(MAX_CELLS, _block_count(vectors, CELL_ROWS))
    sample = sampled_units(vectors, SAMPLE)
    sampled = sum(len(units) for units in sample)
    centres = [train_centres(units, max(1, cells * len(units) // sampled)) for units in sample]
    placed = freeze(assign_cells(vectors, centres))
    # At most MAX_CELLS rows, and one for each further vector length.
    counts = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}
    placed, blocks = cut_into_blocks(placed, counts, c_block)
    held = candidates.sparkSession.createDataFrame([(cell, b) for cell, own in blocks.items() for b in own],
                                                   "cell int, _b int")
    nq = _block_count(queries, q_block)
    q = (queries.filter("qvec IS NOT NULL").select("qid", "qvec", "excl")
         .mapInPandas(_visits(centres, counts, k), "qid long, qvec array<double>, excl array<long>, cell int")
         .join(held, "cell")
         .withColumn("_qb", F.pmod(F.xxhash64("qid"), F.lit(nq)).cast("int")))
    c = placed.select("_b", F.col("id").alias("cid"), "cword", F.col("vec").alias("cvec"),
                      F.explode(F.sequence(F.lit(0), F.lit(nq - 1))).alias("_qb"))
    hits = (q.groupBy("_qb", "_b").cogroup(c.groupBy("_qb", "_b"))
            .applyInPandas(_top_k_block(k, None, "dot"), _HITS_SCHEMA))
    return top_k_per_group(hits, ["qid"], [F.desc("score"), F.asc("cid")], k)
