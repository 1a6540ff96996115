"""Vector exchange files: bit-exact binary files, text round trip keeping the last copy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kelime.sources import vector_files as VF


def _table(spark):
    # Made-up words: repeated, non-ASCII, and values whose bytes are newline or space.
    words = ["</s>", "ağaç", "ağaç", "İstanbul", "x"]
    vals = np.array([[1.0, -2.5, 0.1], [np.frombuffer(b"\n\n\n\n", "<f4")[0], 3.0, 4.0],
                     [np.frombuffer(b"    ", "<f4")[0], 0.0, -0.0], [1e-30, 1e30, 7.0], [0.5, 0.25, 0.125]],
                    dtype=np.float32)
    rows = [(i, w, [float(x) for x in vals[i]]) for i, w in enumerate(words)]
    return spark.createDataFrame(rows, "word_id long, word string, vector array<float>"), words, vals


@pytest.mark.parametrize("size", [1, 40, 1 << 24])
def test_binary_file_is_read_alike_however_it_is_divided(spark, tmp_path, monkeypatch, size):
    monkeypatch.setattr(VF, "RANGE", size)
    df, words, vals = _table(spark)
    path = str(tmp_path / "model.bin")
    VF.write_vectors_binary(df.limit(1), path)
    VF.write_vectors_binary(df.repartition(3), path)
    assert [f.name for f in tmp_path.glob("model*")] == ["model.bin"]
    assert (tmp_path / "model.bin").read_bytes() == b"5 3\n" + b"".join(
        w.encode() + b" " + v.tobytes() + b"\n" for w, v in zip(words, vals, strict=True))
    back = VF.read_vectors_binary(spark, path).orderBy("word_id").collect()
    assert [(r["word_id"], r["word"]) for r in back] == list(enumerate(words))
    assert np.array([r["vector"] for r in back], dtype=np.float32).tobytes() == vals.tobytes()


def test_cut_off_binary_files_are_rejected(spark, tmp_path):
    df, _, _ = _table(spark)
    path = tmp_path / "model.bin"
    VF.write_vectors_binary(df, str(path))
    whole = path.read_bytes()
    # Cut inside the last values, before the last record, inside a word and inside the header.
    for cut in (2, 15, 18, len(whole) - 2):
        path.write_bytes(whole[:-cut])
        with pytest.raises(Exception, match="the vector file ends"):
            VF.read_vectors_binary(spark, str(path)).collect()
    path.write_bytes(whole[:-1])  # only the last newline is missing
    assert VF.read_vectors_binary(spark, str(path)).count() == 5


def test_binary_files_of_no_words_and_of_words_that_do_not_fit(spark, tmp_path):
    df, _, _ = _table(spark)
    path = str(tmp_path / "model.bin")
    VF.write_vectors_binary(df.limit(0), path)
    assert VF.read_vectors_binary(spark, path).collect() == []
    with pytest.raises(Exception, match="can't hold a space"):
        VF.write_vectors_binary(df.withColumn("word", F.lit("a b")), path)


def test_text_round_trip_keeps_last_copy(spark, tmp_path):
    df, words, vals = _table(spark)
    path = str(tmp_path / "txt")
    VF.write_vectors_text(df, path)
    back = {r["word"]: r for r in VF.read_vectors_text(spark, path).collect()}
    assert set(back) == set(words)
    assert back["ağaç"]["word_id"] == 2
    assert np.allclose(back["x"]["vector"], vals[4], atol=1e-6)
