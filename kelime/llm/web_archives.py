"""Web pages as WARC records in ZIP packages, which are read in place by byte ranges.

Every task that writes keeps a package of its own: the records, each compressed
by itself, and an index of where they stand, both stored in the ZIP file without
further compression.  A reader therefore finds the members in the file's central
directory, the records in the index, and any task can start at any record
without unpacking the file.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelime.llm.tables import store
from kelime.sources.storage import ByteRange, resolve

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Records of one package; its index is kept in memory while the package is written.
PACKAGE_RECORDS = 100_000
#: Compressed bytes that a reading task takes at a time.
RANGE = 16 << 20
#: Payloads from this size on are stored once, and copies refer to them.
REVISIT_BYTES = 100
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
                 "payload_bytes long, payload binary")


# ------------------------------------------------------------------- writing

def mark_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, digest, refers_to) of ``pages`` (page_id, url, html).

    ``refers_to`` is the smallest page_id with an equal payload, or null for
    that page itself and for small payloads.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = (rows.filter(F.octet_length("payload") >= REVISIT_BYTES).groupBy(F.col("digest").alias("_digest"))
             .agg(F.min("page_id").alias("_first"), F.count("*").alias("_copies")).filter("_copies > 1"))
    return rows.join(first, rows["digest"] == first["_digest"], "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first")).alias("refers_to"))


def _urn(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"


def _head(first: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first, *lines, "", ""]).encode()


def to_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the payload's HTTP header but not the payload."""
    block = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = refers_to is not None
    block += b"" if revisit else payload
    return _head("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _urn(page_id), "WARC-Date": date,
        "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": REVISIT if revisit else None, "WARC-Refers-To": _urn(refers_to) if revisit else None,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}) + block + b"\r\n\r\n"


def url_key(url: str) -> str:
    """The host's labels from the last to the first, then the path: pages of a site sort together."""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:  # no valid address
        return url
    return f"{','.join(reversed(host.split('.')))}){parts.path}{'?' * bool(parts.query)}{parts.query}".lower()


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``mark_revisits`` as packages below ``folder``; returns their ``path`` and ``records``.

    A task that is run again writes a package of its own; only those that the
    result names are complete.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        system, root = resolve(folder)
        system.create_dir(root)
        now = datetime.now(UTC)
        row = next(rows, None)
        while row is not None:
            name = f"pages-{uuid.uuid4().hex}.wacz"
            lines, at = [], 0
            with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while row is not None and len(lines) < PACKAGE_RECORDS:
                        page_id, url, payload, digest, refers_to = row
                        # Characters that would end the header line or the index entry.
                        url = None if url is None else re.sub(r"[\s\x00-\x20\x7f]", lambda c: quote(c[0]), url)
                        data = gzip.compress(to_record(page_id, url, payload, digest, refers_to, f"{now:%Y-%m-%dT%H:%M:%SZ}"), 6, mtime=0)
                        archive.write(data)
                        entry = {"url": url, "digest": f"sha256:{digest}", "filename": ARCHIVE.split("/")[1],
                                 "offset": at, "length": len(data)}
                        lines.append(f"{url_key(url or '')} {now:%Y%m%d%H%M%S} {json.dumps(entry)}\n")
                        at += len(data)
                        row = next(rows, None)
                with package.open(INDEX, "w", force_zip64=True) as index:
                    index.writelines(line.encode() for line in sorted(lines))
            yield pa.record_batch([pa.array([f"{folder.rstrip('/')}/{name}"]), pa.array([len(lines)], pa.int64())], ["path", "records"])

    return store(pages.select("page_id", "url", "payload", "digest", "refers_to")
                 .mapInArrow(run, "path string, records long"), "packages")


# ------------------------------------------------------------------- reading

class Member(NamedTuple):
    """Where a member's bytes stand in its ZIP file."""

    start: int
    end: int


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """``values`` with those that did not fit into 32 bits taken from the ZIP64 field."""
    while len(extra) >= 4:
        kind, size = struct.unpack_from("<HH", extra)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        extra = extra[4 + size:]
    return values


def stored_members(file: BinaryIO, size: int) -> dict[str, Member]:
    """The members of a ZIP file by name, from its central directory; compressed members are left out."""
    tail_at = max(0, size - 22 - 0xFFFF - 20)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file, or cut off: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if tail[max(end - 20, 0):end][:4] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        length, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    while at < len(directory):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode()
        plain, packed, header = _wide(directory[at + 46 + n_name:at + 46 + n_name + n_extra], [plain, packed, header])
        if method == 0:
            file.seek(header)
            begin = header + 30 + sum(struct.unpack_from("<HH", file.read(30), 26))
            found[name] = Member(begin, begin + packed)
        at += 46 + n_name + n_extra + n_comment
    return found


def record_ranges(file: BinaryIO, size: int) -> Iterator[Member]:
    """Ranges of whole records that cover all archives in a package, each about ``RANGE`` bytes at most.

    The index tells where records begin; an archive that it does not name is one range.
    """
    members = stored_members(file, size)
    starts: dict[str, list[int]] = {}
    for name, index in members.items():
        if name.startswith("indexes/") and name.endswith((".cdx", ".cdxj")):
            for line in io.BufferedReader(ByteRange(file, *index)):
                entry = json.loads(line[line.index(b"{"):])
                starts.setdefault(entry["filename"], []).append(int(entry["offset"]))
    for name, archive in members.items():
        if name.startswith("archive/"):
            begin = archive.start
            for offset in sorted(starts.get(name.removeprefix("archive/"), [])):
                if archive.start + offset - begin >= RANGE:
                    yield Member(begin, archive.start + offset)
                    begin = archive.start + offset
            if begin < archive.end:
                yield Member(begin, archive.end)


def _fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def records(stream: BinaryIO) -> Iterator[tuple]:
    """The rows of ``RECORD_SCHEMA`` in a stream of WARC records, plain or compressed."""
    buffered = io.BufferedReader(stream, 1 << 20)
    text = gzip.GzipFile(fileobj=buffered) if buffered.peek(2)[:2] == b"\x1f\x8b" else buffered
    number = lambda urn: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")) else None
    while first := text.readline():
        if not first.strip():  # between records
            continue
        fields = _fields(text)
        block = text.read(size := int(fields["content-length"]))
        if len(block) < size:
            raise ValueError("the archive ends inside a record")
        kind = fields["warc-type"]
        if kind not in ("response", "revisit"):
            continue
        inner = io.BytesIO(block)
        inner.readline()
        length, payload = int(_fields(inner)["content-length"]), inner.read()
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        if kind == "response" and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
        yield (number(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, number(fields.get("warc-refers-to")),
               digest, length, payload if kind == "response" else None)


def read_packages(packages: DataFrame) -> DataFrame:
    """The records of all ``packages`` (path), with the columns of ``RECORD_SCHEMA``.

    ``payload`` is null for revisits, whose page ``refers_to`` has it.  A cut-off
    package or a payload that does not match its digest raises an error.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = resolve(path)
                with system.open_input_file(name) as file:
                    found = [(path, *r) for r in record_ranges(file, file.size())]
                if found:
                    yield pa.record_batch([pa.array(c) for c in zip(*found, strict=True)], ["path", "start", "end"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, name = resolve(path)
                with system.open_input_file(name) as file:
                    rows, size = [], 0
                    for row in records(ByteRange(file, start, end)):
                        rows.append(row)
                        size += len(row[-1] or b"")
                        if size > RANGE or len(rows) == 10_000:
                            yield batch_of(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch_of(rows)

    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = store(packages.select("path").repartition(tasks).mapInArrow(locate, "path string, start long, end long"), "ranges")
    # A row stands for megabytes, so rows are dealt out by number: about one to a task, up to many tasks.
    return ranges.repartition(max(1, min(ranges.count(), 64 * tasks))).mapInArrow(read, RECORD_SCHEMA)
