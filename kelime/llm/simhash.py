"""Near-duplicate documents by SimHash fingerprints and a covering code.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles.  Fingerprints that differ in at most two bits are linked, and
links are found with anchor points instead of comparing all pairs.

The anchors are the words of a covering code of length 64: the perfect Hamming
code on bits 1 to 63, with bit 0 free.  Every point lies within its covering
radius, 1, of an anchor.  Two linked fingerprints have a midpoint within one
bit of both, so both lie within covering radius plus one bit (half of the
threshold, measured from the midpoint) of the midpoint's anchor.  Copying each
fingerprint to all anchors within two bits (33 at most) thus brings every
linked pair together, and no anchor can have more than 2,081 fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelime.llm.components import connected_components
from kelime.llm.tables import store

SEED = 42
MAX_BITS = 2
#: Hashes summed at a time, which bounds the memory that a very long text takes.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text; a text without words gives 0."""
    words = (text or b"").lower().split()  # on bytes: A-Z and ASCII white space only
    n = max(len(words) - shingle + 1, min(len(words), 1))
    if not n:
        return 0
    counts = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        part = words[at:at + BLOCK + shingle - 1]
        grams = (map(b" ".join, zip(*(part[i:] for i in range(shingle)), strict=False))
                 if len(words) >= shingle else [b" ".join(words)])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fp) for every row of ``docs`` (doc_id, text), from the whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(fps, pa.int64())], ["doc_id", "fp"])
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary"))
            .mapInArrow(run, "doc_id long, fp long"))


def at_anchors(fps: DataFrame) -> DataFrame:
    """(anchor, fp): every ``fp`` copied to the code words within two bits of it."""
    # The syndrome: exclusive or of the positions of the bits that are set.
    masks = [sum(1 << i for i in range(64) if i >> b & 1) for b in range(6)]
    syndrome = sum((F.bit_count(F.col("fp").bitwiseAND(F.lit(m - (m >> 63 << 64)))) % 2 * (1 << b)
                    for b, m in enumerate(masks)), F.lit(0))
    return fps.select("fp", syndrome.cast("int").alias("s")).selectExpr("fp", """explode(
        CASE WHEN s = 0 THEN array(fp, fp ^ 1L)
        ELSE array_append(transform(filter(sequence(0, 63), i -> i < (i ^ s)),
                                    i -> fp ^ shiftleft(1L, i) ^ shiftleft(1L, i ^ s)),
                          fp ^ shiftleft(1L, s)) END) AS anchor""")


def linked(points: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same points as all links of up to two bits among ``points``."""
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= MAX_BITS
    left, found = np.ones(len(points), bool), []
    for start in range(len(points)):
        queue = [start] if left[start] else []
        left[start] = False
        while queue:
            at = queue.pop()
            new = np.flatnonzero(near[at] & left)
            left[new] = False
            queue += new.tolist()
            found += [(int(points[at]), int(points[i])) for i in new]
    return found


def links(fps: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the distinct fingerprints ``fp`` just as all links do."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = {e for row in batch.column(0) for e in linked(np.array(row.as_py(), np.int64))}
            a, b = zip(*edges, strict=True) if edges else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return (at_anchors(fps).groupBy("anchor").agg(F.collect_list("fp").alias("fps"))
            .filter(F.size("fps") > 1).select("fps")
            .mapInArrow(run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Return (doc_id, fp, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links of at
    most two differing bits.  Null and empty texts have fingerprint zero and
    are linked like any other.  Repeated rows give repeated results; rows with
    a null doc_id are kept and never name a component unless alone.  Other
    columns are ignored and an empty table gives an empty result.  Equal
    fingerprints are folded before any comparison, so the size of a group of
    copies does not matter.
    """
    marked = store(fingerprints(docs, shingle), "fingerprints")
    fps = store(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct")
    groups = connected_components(links(fps))
    grouped = store(fps.join(groups, fps.fp == groups.node), "grouped")
    smallest = store(grouped.groupBy("label").agg(F.min("first").alias("component_id")), "smallest")
    joined = grouped.join(smallest, "label").select("fp", "component_id")
    classes = store(fps.join(joined, "fp", "left")
                    .select("fp", F.coalesce("component_id", "first").alias("component_id")), "classes")
    return marked.join(classes, "fp").select("doc_id", "fp", "component_id")
