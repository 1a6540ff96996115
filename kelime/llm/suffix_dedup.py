"""Removing byte strings that a corpus repeats, with the Burrows-Wheeler transform.

Every string of 400 bytes that also starts anywhere else is removed.  Copies of
whole pieces are recognised by their folded hashes (``recurrence``).  The edges
of copied passages are put together in shards; for each, the common prefixes of
neighbouring suffixes are derived from the transform breadth first, by
increasing length: a boundary between suffixes is carried one symbol backwards
to the boundaries one symbol longer.  The expansion stops at 400 bytes, and
what it has not separated by then is repeated.

An anchor that very many texts surround differently would make one shard too
large.  Its pieces are cut down to single windows, which fold like whole copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelime.llm.recurrence import Hashes, Scheme, Units, find, merged, with_spans

WINDOW = 400
ANCHOR = 100
#: Bytes that one symbol of the transform stands for.
SYMBOL = 25
#: Bytes that a shard gathers before its transform is built; pieces of one anchor stay together.
SHARD_BYTES = 1 << 16
#: Different pieces of one anchor, at most 700 bytes each, that may share a shard.
SHARD_PIECES = 256


def raw_bytes(text: bytes) -> Units:
    """Every byte is a unit."""
    places = np.arange(len(text) + 1)
    return Units(text, places[:-1], places[1:])


SCHEME = Scheme(raw_bytes, WINDOW, ANCHOR)


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` symbols, by doubling the sorted length."""
    n, length = len(symbols), 1
    rank, base = symbols, max(n, int(symbols.max()) + 1) + 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:max(0, n - length)] = rank[length:] + 1
        key = rank * base + ahead
        order = np.argsort(key)
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = new
        length *= 2
        if length >= depth or new[-1] == n - 1:
            return order


def shared_prefixes(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix order, and whether each suffix shares ``depth`` symbols with the one before it."""
    order = suffix_order(symbols, depth)
    transform = symbols[order - 1]
    # Row k of the sorted symbols stands at row back[k] of the transform.
    back = np.argsort(transform, kind="stable")
    ordered = transform[back]
    same = np.concatenate([[False], ordered[1:] == ordered[:-1]])
    low = np.concatenate([[0], back[:-1]])
    frontier = np.flatnonzero(~same)[1:]
    for _ in range(1, depth):
        if not len(frontier):
            break
        # A boundary of this length between the places of two rows makes one that is a symbol longer.
        held = np.flatnonzero(same)
        passed = np.zeros(len(symbols), np.int64)
        passed[frontier] = 1
        np.cumsum(passed, out=passed)
        frontier = held[passed[back[held]] > passed[low[held]]]
        same[frontier] = False
    return order, same


def repeated_starts(pieces: list[bytes], window: int = WINDOW, symbol: int = SYMBOL) -> list[np.ndarray]:
    """For each piece, the places at which a string starts that also starts elsewhere in the pieces.

    ``window`` must be a multiple of ``symbol``.  The symbol of a place stands for
    the ``symbol`` bytes from there on, and the next one of its string is as many
    bytes away.  The text is therefore read column by column, ``symbol`` columns wide.
    """
    text = b"".join(piece + b"\0" for piece in pieces)
    ends = np.cumsum([len(piece) + 1 for piece in pieces])
    height = -(-len(text) // symbol)
    at = np.arange(len(text) - symbol + 1)
    grams, ranks = np.unique(Hashes(text)(at, at + symbol), return_inverse=True)
    symbols = len(grams) + np.arange(height * symbol)
    symbols[:len(ranks)] = ranks
    # A different mark ends each piece in every column.
    marks = (ends[:, None] - np.arange(1, symbol + 1)).ravel()
    symbols[marks] = len(grams) + marks
    order, same = shared_prefixes(symbols.reshape(height, symbol).T.ravel(), window // symbol)
    twice = np.zeros(len(symbols), bool)
    twice[order[same]] = True
    twice[order[np.flatnonzero(same) - 1]] = True
    twice = twice.reshape(symbol, height).T.ravel()
    return [np.flatnonzero(twice[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated runs of the pieces of sorted anchors, shard by shard."""
    def shard(rows: list[tuple]) -> pa.RecordBatch:
        spans = [(doc, start + a, start + b) for (_, n, doc, start, _), found in zip(
            rows, repeated_starts([r[4] for r in rows]), strict=True) if n == 1
            for a, b in merged([(int(i), int(i) + WINDOW) for i in found])]
        return pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*spans, strict=True) if spans else ((), (), ()))],
                               ["doc_id", "start", "end"])
    held, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size >= SHARD_BYTES and row[0] != held[-1][0]:
                yield shard(held)
                held, size = [], 0
            held.append(row)
            size += len(row[4])
    if held:
        yield shard(held)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every window of every piece, with its place in the document."""
    for batch in batches:
        docs, starts, pieces = (c.to_pylist() for c in batch.columns)
        places = [np.arange(len(p) - WINDOW + 1) for p in pieces]
        if pieces:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in (
                [Hashes(p)(at, at + WINDOW).view(np.int64) for p, at in zip(pieces, places, strict=True)],
                [np.full(len(at), doc) for doc, at in zip(docs, places, strict=True)],
                [start + at for start, at in zip(starts, places, strict=True)])], ["window", "doc_id", "start"])


def crowded_spans(crowded: DataFrame) -> DataFrame:
    """(doc_id, start, end) of the windows that occur more than once in ``crowded`` (doc_id, start, piece)."""
    windows = crowded.select("doc_id", "start", "piece").mapInArrow(_windows, "window long, doc_id long, start long")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).filter("n > 1").select("window")
    return windows.join(again, "window").select("doc_id", "start", (F.col("start") + WINDOW).alias("end"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end): runs of bytes covered by strings that start elsewhere, too."""
    found = find(docs, SCHEME)
    crowded = F.col("pieces") > SHARD_PIECES
    copies = (found.occurrences.join(found.folded.filter("n > 1").select("h", "g"), ["h", "g"])
              .select("doc_id", "start", (F.col("start") + F.col("windows") + WINDOW - 1).alias("end")))
    edges = (found.contested.filter(~crowded).select("h", "n", "doc_id", "start", "piece").repartition("h").sortWithinPartitions("h")
             .mapInArrow(_edges, "doc_id long, start long, end long"))
    return copies.union(edges).union(crowded_spans(found.contested.filter(crowded)))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Return (doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256) for every row of ``docs`` (doc_id, text).

    A byte of the UTF-8 text goes if a string of 400 bytes that covers it also
    starts anywhere else, in the same document or another.  Strings are judged
    on the input and never cross documents.  ``kept`` has the bytes left, which
    may cut characters.  Null and empty texts have no bytes.  Rows that repeat a
    doc_id are copies of each other, and rows without one are kept whole.
    Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text, kept, at = text or b"", [], 0
                runs = merged([(s["start"], s["end"]) for s in spans or ()])
                for start, end in runs:
                    kept.append(text[at:start])
                    at = end
                left = b"".join([*kept, text[at:]])
                rows.append((doc, len(text), len(text) - len(left), len(runs), left, hashlib.sha256(left).hexdigest()))
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                    pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()), strict=True)],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return with_spans(texts, repeated_spans(docs)).select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
