"""Archive packages: exact round trips, and ZIP files of other writers."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
import zipfile

import pytest

from kelime.llm import web_archives

PAGES = "page_id long, url string, html string, payload string, digest int"


def _archived(spark, rows, folder):
    pages = spark.createDataFrame([(*r, "clash", 1) for r in rows], PAGES).repartition(3)
    packages = web_archives.write_packages(web_archives.mark_revisits(pages), f"file://{folder}")
    return packages, web_archives.read_packages(packages).collect()


def test_pages_survive_the_round_trip(spark, tmp_path, monkeypatch):
    # Made-up pages with copies, small copies, odd addresses and no text at all.
    monkeypatch.setattr(web_archives, "PACKAGE_RECORDS", 7)
    monkeypatch.setattr(web_archives, "RANGE", 300)
    rng = random.Random(1)
    long = [f"<p>çğ {rng.random()} — {i}\r\n\r\n</p>" * 9 for i in range(20)]
    rows = [(i, f"https://Host{i % 3}.example/a b?q={i}", t) for i, t in enumerate(long)]
    rows += [(30 + i, "not an [address\r\nX: y", long[i % 4]) for i in range(12)]
    rows += [(50, None, None), (51, "", ""), (52, "u", "small"), (53, "u", "small"), (-5, "u", long[0]), (None, "u", long[1]),
             (54, "u", "x" * 2_000_000), (55, "u", "ü" * 50), (56, "u", "ü" * 50), (57, "u", "y" * 99), (58, "u", "y" * 99)]
    packages, got = _archived(spark, rows, tmp_path / "out")
    assert packages.count() > 5
    first = {}
    for page, _, html in rows:
        if page is not None and len((html or "").encode()) >= 100:
            first[html] = min(page, first.get(html, page))
    assert len(got) == len(rows)
    texts = {page: html or "" for page, _, html in rows}
    for r in got:
        data = texts[r.page_id].encode()
        refers_to = first.get(texts[r.page_id])
        if refers_to == r.page_id:
            refers_to = None
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == ("response" if refers_to is None else "revisit", refers_to)
        assert r.payload == (data if refers_to is None else None)
    assert {r.url for r in got if r.page_id in (0, 50)} == {"https://Host0.example/a%20b?q=0", None}


def test_no_pages_give_no_records(spark, tmp_path):
    assert _archived(spark, [], tmp_path / "out")[1] == []


def test_packages_can_be_read_by_other_programs(spark, tmp_path):
    _archived(spark, [(1, "http://a.example/x", "<p>One</p>")], tmp_path / "out")
    package = zipfile.ZipFile(next((tmp_path / "out").glob("*.wacz")))
    assert package.testzip() is None
    assert gzip.decompress(package.read(web_archives.ARCHIVE)).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert package.read(web_archives.INDEX).startswith(b"example,a)/x ")


@pytest.mark.parametrize("wide", [False, True])
def test_members_of_plain_and_wide_files(monkeypatch, wide):
    if wide:  # everything above five bytes, and more than one member, then takes the 64-bit fields
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as out:
        out.writestr("archive/a.warc", b"first member")
        out.writestr("packed.txt", b"x" * 100, zipfile.ZIP_DEFLATED)
        out.writestr("archive/ğ.warc", b"second")
        out.comment = b"a comment"
    raw = data.getvalue()
    assert (b"PK\x06\x06" in raw) == wide
    found = web_archives.stored_members(data, len(raw))
    assert {name: raw[m.start:m.end] for name, m in found.items()} == {
        "archive/a.warc": b"first member", "archive/ğ.warc": b"second"}


def test_packages_without_an_index_and_damaged_ones(spark, tmp_path):
    def package(name, *made):
        with zipfile.ZipFile(tmp_path / name, "w") as out:
            out.writestr("archive/plain.warc", b"".join(made))
        return str(tmp_path / name)

    def read(path):
        return web_archives.read_packages(spark.createDataFrame([(path,)], "path string")).collect()

    one, two = (web_archives.to_record(i, "u", t, hashlib.sha256(t).hexdigest(), None, "2024-01-01T00:00:00Z")
                for i, t in enumerate((b"one\r\n\r\n", b"two")))
    assert [(r.page_id, bytes(r.payload)) for r in read(package("plain.zip", one, two))] == [(0, b"one\r\n\r\n"), (1, b"two")]
    for name, made in (("damaged.zip", one.replace(b"one", b"off")), ("short.zip", one[:-9])):
        with pytest.raises(Exception, match="damaged payload|ends inside"):
            read(package(name, made))
    cut = tmp_path / "cut.zip"
    cut.write_bytes((tmp_path / "plain.zip").read_bytes()[:-30])
    with pytest.raises(Exception, match="no end record"):
        read(str(cut))
