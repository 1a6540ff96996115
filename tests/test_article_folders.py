"""Reading a folder tree of made-up article files."""

from __future__ import annotations

from kelime.sources import article_folders


def test_every_file_directly_inside_a_folder_is_one_row(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(article_folders, "BATCH_BYTES", 50)
    made = {
        "news/spor/spor001.txt": "Başlık\r\n\r\n  Gövde ğı\r\n\n".encode(), "news/spor/empty.txt": b"",
        "news/spor/_first.txt": b"under\r", "news/spor/.dot.txt": b"dot", "news/spor/a b#%20.txt": b"odd name",
        "news/saglik/long.txt": b"line\n" * 200_000, "news/saglik/bad.txt": b"a\xffb",
        "news/saglik/file_list.txt": b"no", "news/spor/test/spor002.txt": b"no", "news/notes.txt": b"no", "other/x/y.txt": b"no",
    }
    for name, data in made.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(data)
    got = {r.path: r for r in article_folders.read_article_folder(spark, f"file://{tmp_path}").collect()}
    assert set(got) == {name for name, data in made.items() if data != b"no"}
    assert all(r.size_bytes == len(made[p]) and p == f"news/{r.folder}/{r.file_name}" for p, r in got.items())
    texts = {p.rsplit("/", 1)[1]: r.text for p, r in got.items()}
    assert texts["spor001.txt"] == "Başlık\n\n  Gövde ğı\n" and texts["empty.txt"] == ""
    assert (texts["_first.txt"], texts["bad.txt"]) == ("under", "a�b")
    assert texts["long.txt"] == ("line\n" * 200_000)[:-1]
    assert article_folders.read_article_folder(spark, str(tmp_path / "none")).collect() == []
