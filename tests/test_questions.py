"""Analogy questions above the first section header count for coverage, and for no section."""

from __future__ import annotations

from kelime.plans import vectors


def test_questions_above_the_first_header(spark, tmp_path):
    # Made-up question file and model; "x" is unknown.
    lines = ["a b c d", ": first", "A b c d\r", "a b c x", "a b c"]
    spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string").write.parquet(f"{tmp_path}/analogy_questions.parquet")
    spark.createDataFrame([(i, w, [1.0, float(i)]) for i, w in enumerate("abcd")], "word_id long, word string, vector array<float>"
                          ).write.parquet(f"{tmp_path}/word_vectors.parquet")
    assert [r.question_id for r in vectors.questions_scan(spark, str(tmp_path)).collect()] == [3, 4]
    assert tuple(vectors.analogy_coverage(spark, str(tmp_path)).first())[:2] == (2, 3)
