"""Articles as text files in a folder for each category."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelime.functions.text import strip_cr_and_final_newline
from kelime.session import freeze
from kelime.sources.storage import resolve

#: Bytes of text that a task hands over at a time.
BATCH_BYTES = 16 << 20


def read_article_folder(spark: SparkSession, root: str, top: str = "news") -> DataFrame:
    """``(path, folder, file_name, text, size_bytes)`` of the files directly inside a folder of ``<root>/<top>``.

    ``path`` begins with ``top``, ``text`` has no CR and no final newline, and
    ``size_bytes`` is the stored length.  Manifests (``file_list.txt``) are left
    out.  Tasks list the folders and open the files themselves, because Spark's
    own file sources pass over empty files and names that begin with a dot or an
    underscore.  Bytes that are not UTF-8 become replacement characters.
    """
    system, base = resolve(root)
    folders = [f.base_name for f in system.get_file_info(fs.FileSelector(f"{base}/{top}", allow_not_found=True))
               if f.type == fs.FileType.Directory]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = resolve(root)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                files = [f for f in system.get_file_info(fs.FileSelector(f"{base}/{top}/{folder}"))
                         if f.type == fs.FileType.File and "file_list.txt" not in f.base_name]
                yield pa.record_batch([pa.array([folder] * len(files), pa.string()), pa.array([f.base_name for f in files], pa.string()),
                                       pa.array([f.size for f in files], pa.int64())], ["folder", "file_name", "size_bytes"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = resolve(root)
        for batch in batches:
            begin, texts, size = 0, [], 0
            for at, (folder, name) in enumerate(zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True), 1):
                with system.open_input_stream(f"{base}/{top}/{folder}/{name}") as file:
                    texts.append(file.read().decode("utf-8", "replace"))
                size += len(texts[-1])
                if size > BATCH_BYTES or at == batch.num_rows:
                    part = batch.slice(begin, at - begin)
                    yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "content"])
                    begin, texts, size = at, [], 0

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = spark.createDataFrame([(f,) for f in folders], "folder string").repartition(max(1, min(tasks, len(folders))))
    files = freeze(names.mapInArrow(listed, "folder string, file_name string, size_bytes long"))
    # Dealt out by number, so that a folder with most of the files is read by all tasks.
    found = files.repartition(tasks).mapInArrow(read, "folder string, file_name string, size_bytes long, content string")
    return found.select(F.concat_ws("/", F.lit(top), "folder", "file_name").alias("path"), "folder", "file_name",
                        strip_cr_and_final_newline("content").alias("text"), "size_bytes")
