"""Finding windows of text that occur more than once in a corpus.

A document is a sequence of units (words or bytes) and a window is a fixed number
of them.  Comparing all windows would move many times the corpus, so each window
is represented by its anchor: the short run of units in it whose hash is
smallest.  Equal windows have equal anchors at equal places.  Neighbouring
windows mostly share theirs; the stretch of text that the windows of one anchor
cover is a *piece*.

Only pieces whose anchor occurs again are followed up.  Equal pieces are folded
into the first of them, which settles all their windows at once, however many
copies there are.  What is left are the *contested* pieces, which share their
anchor with a different piece: the edges of copied passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelime.llm.tables import store

_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 28) - 1)


class Units(NamedTuple):
    """Text as units: unit i is ``data[starts[i]:ends[i]]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray


class Scheme(NamedTuple):
    """How to cut texts into units, and the units of a window and of an anchor."""

    cut: Callable[[bytes], Units]
    window: int
    anchor: int


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]))


class Hashes:
    """Hashes of any stretches of a text from running sums, modulo 2^64."""

    def __init__(self, data: bytes):
        size = 1 << max(16, len(data).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1))
                  * _powers(_BASE, size)[:len(data)], out=self.sums[1:])
        self.back = _powers(pow(_BASE, -1, 1 << 64), size)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.back[start]
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return x ^ (x >> np.uint64(31))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, in linear time."""
    blocks = -(-len(values) // width)
    padded = np.full((blocks + 1) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def pieces(text: bytes, scheme: Scheme, whole: bool = True) -> tuple[np.ndarray, ...] | None:
    """(anchor hash, first window, number of windows, piece hash) of each piece of a text; the last only if ``whole``.

    Anchors only bring pieces together, so running sums do for them.  Equal piece
    hashes count as equal text, which takes a hash without known collisions.
    """
    units = scheme.cut(text)
    n = len(units.starts)
    if n < scheme.window:
        return None
    hashes = Hashes(units.data)
    anchors = hashes(units.starts[:n - scheme.anchor + 1], units.ends[scheme.anchor - 1:])
    # The low bits hold the place, so that the first of equal hashes counts.
    placed = (anchors & ~_PLACE) | np.arange(len(anchors), dtype=np.uint64)
    chosen = (_window_minima(placed, scheme.window - scheme.anchor + 1) & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    count = np.diff(np.append(first, len(chosen)))
    found = anchors[chosen[first]].view(np.int64), first, count
    if not whole:
        return found
    spans = zip(units.starts[first].tolist(), units.ends[first + count + scheme.window - 2].tolist(), strict=True)
    return *found, np.array([xxhash.xxh3_64_intdigest(units.data[a:b]) for a, b in spans], np.uint64).view(np.int64)


class Recurrence(NamedTuple):
    """What a corpus repeats.

    ``occurrences`` (h, g, doc_id, start, windows) are the pieces whose anchor h
    occurs again.  ``folded`` (h, g, n, first) has each different piece once,
    with the number of its occurrences and the first of them.  ``contested``
    (h, pieces, n, doc_id, start, piece) are the first occurrences of different
    pieces with one anchor, with the number of those pieces and their text.
    """

    occurrences: DataFrame
    folded: DataFrame
    contested: DataFrame


def find(docs: DataFrame, scheme: Scheme) -> Recurrence:
    """Find the repeated windows of ``docs`` (doc_id, text)."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")
                        ).filter("doc_id IS NOT NULL AND text IS NOT NULL")

    def scan(narrow: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(d.as_py(), p) for d, t in zip(*batch.columns, strict=True)
                         if (p := pieces(t.as_py(), scheme, not narrow)) is not None]
                if found and narrow:
                    h, n = np.unique(np.concatenate([p[0] for _, p in found]), return_counts=True)
                    yield pa.record_batch([pa.array(h), pa.array(n)], ["h", "n"])
                elif found:
                    ids = np.repeat([d for d, _ in found], [len(p[0]) for _, p in found])
                    h, start, count, g = (np.concatenate(c) for c in zip(*(p for _, p in found), strict=True))
                    yield pa.record_batch([pa.array(c) for c in (h, g, ids, start, count.astype(np.int32))],
                                          ["h", "g", "doc_id", "start", "windows"])
        return run

    again = store(texts.mapInArrow(scan(True), "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
                  .filter("n > 1").select("h"), "anchors")
    occurrences = store(texts.mapInArrow(scan(False), "h long, g long, doc_id long, start long, windows int")
                        .join(again, "h"), "occurrences")
    folded = store(occurrences.groupBy("h", "g").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "windows")).alias("first")), "folded")
    several = store(folded.groupBy("h").agg(F.count("*").alias("pieces")).filter("pieces > 1"), "several")
    places = (folded.join(several, "h").select("h", "pieces", "n", "first.*").groupBy("doc_id")
              .agg(F.collect_list(F.struct("h", "pieces", "n", "start", "windows")).alias("places")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, wanted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                units = scheme.cut(text)
                rows += [(p["h"], p["pieces"], p["n"], doc, p["start"], units.data[
                    units.starts[p["start"]]:units.ends[p["start"] + p["windows"] + scheme.window - 2]]) for p in wanted]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), (*[pa.int64()] * 5, pa.binary()), strict=True)],
                    ["h", "pieces", "n", "doc_id", "start", "piece"])

    contested = store(texts.join(store(places, "places"), "doc_id").select("doc_id", "text", "places")
                      .mapInArrow(cut, "h long, pieces long, n long, doc_id long, start long, piece binary"), "contested")
    return Recurrence(occurrences, folded, contested)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching (start, end) spans joined into maximal ones."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``spans``, the (start, end) pairs found for each document, to every row of ``docs``; null if none."""
    found = store(spans.groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")), "spans")
    return docs.join(found, docs.doc_id == F.col("_doc"), "left").drop("_doc")
