"""Files that tasks open themselves: parts of large files, and formats that Spark has no source for."""

from __future__ import annotations

import io
import os
import re

from pyarrow import fs


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path``, and its path there.

    ``path`` is a URI (file, hdfs, s3, gs or abfs) or a plain path on a folder
    that all machines mount.  HDFS needs the Hadoop client on every executor.
    """
    if ":" not in path.split("/", 1)[0]:
        return fs.LocalFileSystem(), os.path.abspath(path)
    # Hadoop writes local paths with one slash, and calls some stores by names of its own.
    for hadoop, name in (("file:/+", "file:///"), ("s3[an]:", "s3:")):
        path = re.sub(f"^{hadoop}", name, path)
    return fs.FileSystem.from_uri(path)


class ByteRange(io.RawIOBase):
    """The bytes from ``start`` to ``end`` of an open file, as a stream."""

    def __init__(self, file, start: int, end: int):
        self.file, self.left = file, end - start
        file.seek(start)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.file.read(min(len(buffer), self.left))
        buffer[:len(data)] = data
        self.left -= len(data)
        return len(data)
