"""Removing repeated passages with phrase automata.

Every window of 20 words that also starts earlier in the corpus is removed.
Copies of whole pieces are recognised by their folded hashes (``recurrence``).
At the edges of copied passages the recurring phrases are confirmed word for
word, compiled into Aho-Corasick automata, one for each shard, and all pieces that can
hold a phrase of the shard stream through its automaton, which locates every
occurrence.  The phrases around one anchor are dealt to several shards if there
are many, so neither a shard nor the work for a piece grows with the corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kelime.llm.recurrence import Scheme, Units, find, merged, with_spans
from kelime.llm.tables import store

WINDOW = 20
ANCHOR = 7
#: Different pieces around one anchor for each shard of its phrases; a piece has 14 phrases at most.
SHARD_PIECES = 16
_WORD = re.compile(rb"[^ \t-\r]+[ \t-\r]*")


def words(text: bytes) -> Units:
    """The words of a text, joined by single spaces."""
    parts = text.split()
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    return Units(b" ".join(parts), np.concatenate([[0], ends[:-1] + 1]) if parts else ends, ends)


SCHEME = Scheme(words, WINDOW, ANCHOR)


def _windows(piece: str, pieces: int) -> list[tuple[int, str]]:
    """The (shard, phrase) of each window of a piece whose anchor has so many ``pieces``."""
    parts, shards = piece.split(" "), -(-pieces // SHARD_PIECES)
    phrases = [" ".join(parts[i:i + WINDOW]) for i in range(len(parts) - WINDOW + 1)]
    return [(xxhash.xxh32_intdigest(p) % shards if shards > 1 else 0, p) for p in phrases]


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every piece, with its shard and place."""
    for batch in batches:
        rows = [(h, shard, phrase, doc, start + i)
                for h, pieces, doc, start, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                for i, (shard, phrase) in enumerate(_windows(piece, pieces))]
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)],
                                  ["h", "shard", "phrase", "doc_id", "start"])


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every piece once for each shard that its windows belong to."""
    for batch in batches:
        rows = [(h, shard, doc, start, piece)
                for h, pieces, doc, start, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                for shard in ({s for s, _ in _windows(piece, pieces)} if pieces > SHARD_PIECES else {0})]
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)],
                                  ["h", "shard", "doc_id", "start", "piece"])


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of a shard's phrases, but for the first of each."""
    for batch in batches:
        automaton, rows = ahocorasick.Automaton(), []
        docs, starts, pieces, phrases = (c.to_pylist() for c in batch.columns)
        # A space on both sides keeps matches on whole words.
        for phrase in {p["phrase"]: p for own in phrases for p in own}.values():
            automaton.add_word(f" {phrase['phrase']} ", (phrase["doc_id"], phrase["start"]))
        automaton.make_automaton()
        for doc, start, piece in zip(docs, starts, pieces, strict=True):
            ends = {end: i for i, end in enumerate(np.cumsum([len(w) + 1 for w in piece.split(" ")]).tolist())}
            for end, first in automaton.iter(f" {piece} "):
                at = start + ends[end] - WINDOW + 1
                if (doc, at) != first:
                    rows.append((doc, at, at + WINDOW))
        if rows:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["doc_id", "start", "end"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end): runs of words whose windows all start earlier in the corpus, too."""
    found = find(docs, SCHEME)
    copies = (found.occurrences.join(found.folded.select("h", "g", "first"), ["h", "g"])
              .filter("doc_id != first.doc_id OR start != first.start")
              .select("doc_id", "start", (F.col("start") + F.col("windows") + WINDOW - 1).alias("end")))
    edges = found.contested.select("h", "pieces", "doc_id", "start", F.col("piece").cast("string").alias("piece"))
    confirmed = (edges.mapInArrow(_phrases, "h long, shard long, phrase string, doc_id long, start long")
                 .groupBy("h", "shard", "phrase").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
                 .filter("n > 1").groupBy("h", "shard").agg(F.collect_list(F.struct("phrase", "first.*")).alias("phrases")))
    located = (edges.mapInArrow(_visits, "h long, shard long, doc_id long, start long, piece string")
               .join(store(confirmed, "phrases"), ["h", "shard"]).select("doc_id", "start", "piece", "phrases")
               .mapInArrow(_locate, "doc_id long, start long, end long"))
    return copies.union(located)


@F.pandas_udf(T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
    T.StructField("text", T.StringType()), T.StructField("kept_sha256", T.StringType())]))
def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Texts without the words of their spans, counts, and the digest of the words left."""
    rows = []
    for text, own in zip(texts, spans, strict=True):
        text, kept, at = text or b"", [], 0
        # Each word with the white space after it, so that lines stay lines.
        parts = _WORD.findall(text)
        for start, end in merged([(s["start"], s["end"]) for s in own] if own is not None else []):
            kept += parts[at:start]
            at = end
        kept += parts[at:]
        left = b"".join(kept) if len(kept) < len(parts) else text
        rows.append((len(parts), len(parts) - len(kept), left.decode(),
                     hashlib.sha256(b" ".join(left.split())).hexdigest()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "text", "kept_sha256"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Return (row, kept) for every row of ``docs``, which has doc_id and text.

    ``row`` is the row as it was and ``kept`` has n_words, n_removed, the text
    that is left, and kept_sha256, the digest of its words joined by one space.

    A word goes if a window of 20 words that covers it also starts earlier: in a
    document with a smaller doc_id, or before it in the same one.  Windows are
    judged on the input.  Null and empty texts have no words and become empty.
    Rows that repeat a doc_id count as one document, and rows without one are
    kept whole.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    return with_spans(rows, repeated_spans(docs)).select(
        "row", _without(F.col("row.text").cast("binary"), "spans").alias("kept"))
