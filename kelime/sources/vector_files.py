"""Word-vector exchange files, as text and as raw float32 records.

Both layouts start with an ASCII header ``V D`` and list one word per record in
rank order, so ``word_id`` is a record's position.  Text is written as
rank-ordered shards with the header in the first: joined in name order they are
one standard file.  A binary model is one standard file.  Parquet remains the
storage format inside the library; these files are for exchanging models with
other tools.

Binary values may hold newline and space bytes, so where a record begins is only
known from the one before.  One task therefore steps through the file once, from
word to word, and notes where ranges of whole records begin; the records
themselves are read by many tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelime.session import freeze
from kelime.sources.lines import read_lines_in_order, write_ordered_text
from kelime.sources.storage import resolve

#: Bytes of a binary file that a task reads at a time.
RANGE = 16 << 20


# --------------------------------------------------------------- text layout

def write_vectors_text(vectors: DataFrame, path: str) -> None:
    """Header ``V D``, then ``word v1 .. vD`` with six decimals, in word_id order."""
    header = vectors.agg(
        F.lit(-1).cast("long").alias("word_id"),
        F.concat_ws(" ", F.count(F.lit(1)).cast("string"),
                    F.max(F.size("vector")).cast("string")).alias("_line"))
    body = vectors.select("word_id", F.concat_ws(" ", F.col("word"), F.array_join(
        F.transform("vector", lambda x: F.format_string("%.6f", x.cast("double"))), " ")).alias("_line"))
    write_ordered_text(header.unionByName(body), F.col("_line"), [F.asc("word_id")], path)


def read_vectors_text(spark: SparkSession, path: str, keep_last: bool = True) -> DataFrame:
    """``(word, word_id, vector)`` from a text vector file (or its shards).

    The header is skipped, each line is split on whitespace, and the line
    position gives word_id.  A repeated word keeps its last line.
    """
    lines = read_lines_in_order(spark, path).filter(F.col("line_no") > 1)
    parts = F.filter(F.split(F.trim("value"), "[ \\t]+", -1), lambda s: s != "")
    rows = lines.select(
        (F.col("line_no") - 2).alias("word_id"),
        F.element_at(parts, 1).alias("word"),
        F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))),
                    lambda s: s.cast("float")).alias("vector"))
    if not keep_last:
        return rows.select("word", "word_id", "vector")
    best = F.max_by(F.struct("word_id", "vector"), "word_id")
    return rows.groupBy("word").agg(best.alias("_b")).select("word", "_b.word_id", "_b.vector")


# --------------------------------------------------------------- binary layout

def write_vectors_binary(vectors: DataFrame, path: str) -> None:
    """Write ``(word_id, word, vector)`` to one binary file, which replaces an earlier one when it is complete."""
    n, dim, least = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.min(F.size("vector"))).first()
    system, name = resolve(path)
    if not n:
        with system.open_output_stream(name) as out:
            out.write(b"0 0\n")
        return
    if dim != least:
        raise ValueError(f"vectors have from {least} to {dim} values")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, name = resolve(path)
        system.create_dir(name.rsplit("/", 1)[0])
        # A task that is run again writes a file of its own.
        part = f"{name}.{uuid.uuid4().hex}.part"
        with system.open_output_stream(part) as out:
            out.write(f"{n} {dim}\n".encode("ascii"))
            for batch in batches:
                values = np.asarray(batch.column(1).flatten(), "<f4").reshape(-1, dim)
                for word, row in zip(batch.column(0).to_pylist(), values, strict=True):
                    if " " in word or "\n" in word:
                        raise ValueError(f"a word of a binary file can't hold a space or a line break: {word!r}")
                    out.write(word.encode() + b" " + row.tobytes() + b"\n")
        yield pa.record_batch([pa.array([part])], ["part"])

    # One file has one writer; its rows are sorted on disk and pass through as a stream.
    rows = vectors.select("word_id", "word", "vector").repartition(1).sortWithinPartitions("word_id").select("word", "vector")
    system.move(rows.mapInArrow(write, "part string").first()[0], name)


def record_ranges(file: BinaryIO, size: int) -> Iterator[tuple[int, int, int, int]]:
    """(first word_id, records, start, end) of ranges of whole records, about ``size`` bytes each.

    Raises an error if the file ends before its last record.
    """
    header = b""
    while not header.endswith(b"\n"):
        if not (byte := file.read(1)):
            raise ValueError("the vector file ends inside its header")
        header += byte
    n, dim = map(int, header.split())
    # ``data`` holds the file from byte ``base`` on, and the next record begins at ``at``.
    data, base, at, first, start = b"", len(header), len(header), 0, len(header)
    for word_id in range(n):
        if at - start >= size:
            yield first, word_id - first, start, at
            first, start = word_id, at
        while (blank := data.find(b" ", at - base)) < 0 or blank + 1 + 4 * dim > len(data):
            more = file.read(RANGE)
            if not more:
                raise ValueError(f"the vector file ends in record {word_id} of {n}")
            data, base = data[at - base:] + more, at
        at = base + blank + 1 + 4 * dim
        # The newline after a record belongs to it; some writers leave it out.
        if at - base == len(data):
            data, base = file.read(RANGE), at
        at += data[at - base:at - base + 1] == b"\n"
    if n:
        yield first, n - first, start, at


def read_vectors_binary(spark: SparkSession, path: str) -> DataFrame:
    """``(word_id, word, vector)`` of every record of a binary vector file; word_id is its position."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, name = resolve(path)
        for batch in batches:
            for _ in range(batch.num_rows):
                with system.open_input_stream(name) as file:
                    found = list(record_ranges(file, RANGE))
                if found:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found, strict=True)],
                                          ["first", "records", "start", "end"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, name = resolve(path)
        with system.open_input_file(name) as file:
            dim = int(file.read(64).split(b"\n", 1)[0].split()[1])
            for batch in batches:
                for first, records, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    data = file.read_at(end - start, start)
                    words, values, at = [], np.empty((records, dim), "<f4"), 0
                    for row in range(records):
                        blank = data.index(b" ", at)
                        words.append(data[at:blank].decode())
                        values[row] = np.frombuffer(data, "<f4", dim, blank + 1)
                        at = blank + 1 + 4 * dim
                        at += data[at:at + 1] == b"\n"
                    vectors = pa.ListArray.from_arrays(np.arange(0, records * dim + 1, dim or 1, np.int32)[:records + 1], values.ravel())
                    yield pa.record_batch([pa.array(np.arange(first, first + records)), pa.array(words), vectors],
                                          ["word_id", "word", "vector"])

    ranges = freeze(spark.range(1, numPartitions=1).mapInArrow(locate, "first long, records long, start long, end long"))
    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, "word_id long, word string, vector array<float>")
