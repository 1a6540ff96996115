"""Column functions for tokenising and cleaning, against plain Python versions."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from kelime.functions import text as T

# Made-up article snippets with awkward whitespace, Turkish capitals and punctuation.
TEXTS = [
    "Merhaba  Dünya\r\nİstanbul\tIĞDIR ",
    "",
    "  tek",
    "a\n\nb c\x0cd",
    "Kısa, uzunca; ÇOK-uzun-kelime 12345 abcd",
]


def _frame(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")


def test_tokens_regex_matches_whitespace_split(spark):
    got = {r["id"]: r["w"] for r in _frame(spark).select("id", T.tokens_regex("text").alias("w")).collect()}
    for i, t in enumerate(TEXTS):
        assert got[i] == [w for w in re.split(r"[ \t\n\r\f]+", t.lower()) if w]


def test_tokens_prefix_cuts_then_lowercases(spark):
    got = {r["id"]: r["w"] for r in _frame(spark).select("id", T.tokens_prefix("text").alias("w")).collect()}
    for i, t in enumerate(TEXTS):
        want = [w[:5].lower() for w in re.split(r"[ \r\n]", t) if w]
        assert got[i] == want


def test_words_space_tab_ignores_cr(spark):
    got = {r["id"]: r["w"] for r in _frame(spark).select("id", T.words_space_tab("text").alias("w")).collect()}
    for i, t in enumerate(TEXTS):
        assert got[i] == [w for w in re.split(r"[ \t]+", t.replace("\r", "")) if w]


def test_strip_cr_and_final_newline(spark):
    df = spark.createDataFrame([("a\r\nb\r\n",), ("x\n\n",), ("",)], "t string")
    got = [r[0] for r in df.select(T.strip_cr_and_final_newline("t")).collect()]
    assert got == ["a\nb", "x\n", ""]


def test_tokens_alpha_keeps_long_letter_words(spark):
    got = {r["id"]: r["w"] for r in _frame(spark).select("id", T.tokens_alpha("text").alias("w")).collect()}
    for w in got[4]:
        assert len(w) >= 4 and w.isalpha()
    assert "12345" not in got[4]
