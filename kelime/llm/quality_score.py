"""Quality scores from document statistics.

Random Fourier features approximate a Gaussian kernel over a handful of text
statistics.  Ridge regression on them needs only the normal equations, which
every partition sums up for itself; isotonic regression then turns the raw
scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelime.llm.quality_rules import RATIOS, text_statistics, with_ratios
from kelime.llm.tables import store

FEATURES = 128
KERNEL_WIDTH = 2.0
RIDGE = 1e-3
#: Raw scores are calibrated on a grid of this many steps.
STEPS = 1000


def document_features(docs: DataFrame) -> DataFrame:
    """(doc_id, x): logarithms of the length and of the text's shares, from the whole text."""
    columns = [F.log1p(F.col("n_words")), *(F.log1p(100 * F.col(c)) for c in RATIOS)]
    return with_ratios(text_statistics(docs)).select("doc_id", F.array(*columns).alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fourier_map(mean: np.ndarray, std: np.ndarray, seed: int = 0) -> Callable[[np.ndarray], np.ndarray]:
    """Random cosine features whose products approximate a Gaussian kernel, and a constant."""
    rng = np.random.default_rng(seed)
    turn = rng.normal(size=(len(mean), FEATURES)) / KERNEL_WIDTH
    shift = rng.uniform(0, 2 * np.pi, FEATURES)

    def features(x: np.ndarray) -> np.ndarray:
        waves = np.cos(((x - mean) / std).clip(-5, 5) @ turn + shift) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(x), 1))])
    return features


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` by weighted squares."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + v * w) / (last[1] + w)
            last[1] += w
            last[2] += n
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit(known: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Learn the score of ``known`` (x, quality 0 or 1): a function from statistics to probabilities.

    All labelled rows count.  What reaches the driver is one sum per cell of the
    normal equations and one per step of the calibration, whatever their number.
    Without rows every score is 0.5; with a single label it is that label.
    """
    moments = known.select(F.posexplode("x"), "quality").groupBy("pos").agg(
        F.avg("col").alias("m"), F.stddev_pop("col").alias("s")).orderBy("pos").collect()
    if not moments:
        return lambda x: np.full(len(x), 0.5)
    features = fourier_map(np.array([r.m for r in moments]), np.array([r.s or 1.0 for r in moments]))
    width, size = len(moments), FEATURES + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = features(_matrix(batch.column(0), width))
            total += z.T @ np.column_stack([z, batch.column(1).to_numpy(zero_copy_only=False)])
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = (known.select("x", F.col("quality").cast("double")).mapInArrow(sums, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell"))
    total = cells["value"].to_numpy().reshape(size, size + 1)
    n = total[-1, -2]
    weights = np.linalg.solve(total[:, :-1] + RIDGE * n * np.eye(size), total[:, -1])

    def raw(x: np.ndarray) -> np.ndarray:
        return np.clip(features(x) @ weights, 0, 1)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.rint(raw(_matrix(batch.column(0), width)) * STEPS).astype(np.int64)
            yield pa.record_batch([pa.array(at), batch.column(1)], ["step", "quality"])

    curve = (known.select("x", F.col("quality").cast("double")).mapInArrow(steps, "step long, quality double")
             .groupBy("step").agg(F.avg("quality").alias("share"), F.count("*").alias("n"))
             .toPandas().sort_values("step"))
    at, share = curve["step"].to_numpy() / STEPS, isotonic(curve["share"].to_numpy(), curve["n"].to_numpy())
    return lambda x: np.interp(raw(x), at, share)


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (doc_id, score) for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, quality 0 or 1) are what is learned; null labels are
    ignored.  The score, 0 to 1, is the probability of label 1.  Null and empty
    texts are scored by their statistics, which are all zero.  Repeated rows
    score alike, other columns are ignored and an empty table gives no rows.
    """
    stats = store(document_features(docs), "features")
    known = stats.join(labels.filter("quality IS NOT NULL").select("doc_id", "quality"), "doc_id")
    model = fit(store(known.select("x", "quality"), "labelled"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = model(_matrix(batch.column(1), 1 + len(RATIOS)))
                yield pa.record_batch([batch.column(0), pa.array(found)], ["doc_id", "score"])
    return (stats.select(F.col("doc_id").cast("long").alias("doc_id"), "x")
            .mapInArrow(run, "doc_id long, score double"))
