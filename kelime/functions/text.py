"""Column expressions for cleaning and tokenising text.

Every function takes and returns a ``Column`` built from Spark built-ins
(``lower``, ``translate``, ``regexp_replace``, ``split``, higher-order array
functions), so the work stays inside whole-stage codegen on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters that separate tokens: space, tab, LF, CR, form feed.
# The no-break space is deliberately not among them.
WS_CLASS = "[ \\t\\n\\r\\f]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_replace(c: Column, search: str, repl: str) -> Column:
    return F.replace(c, F.lit(search), F.lit(repl))


def strip_cr_and_final_newline(c) -> Column:
    """Drop every CR, then one trailing LF (how article files are read)."""
    return F.regexp_replace(F.regexp_replace(_col(c), "\r", ""), "\n\\z", "")


def lower_tr(c) -> Column:
    """Turkish-aware lowercase: İ becomes i and I becomes ı first."""
    return F.lower(F.translate(_col(c), "İI", "iı"))


def lower_dotted_i(c) -> Column:
    """Unicode lowercase in which İ becomes a plain i (I still becomes i)."""
    return F.lower(F.translate(_col(c), "İ", "i"))


def normalize_corpus_text(c) -> Column:
    """Embedding-corpus normalisation, applied in this exact order.

    lowercase; ’ and ′ to '; '' to a space; pad '; “ and ” to "; pad " and .;
    '<br />' to a space; ', ' to ' , '; pad ( ) ! ?; ; and : to spaces; pad -;
    = * | « to spaces; every digit to one space.  Spaces are never collapsed.
    """
    s = F.lower(_col(c))
    s = F.translate(s, "’′", "''")
    s = _lit_replace(s, "''", " ")
    s = _lit_replace(s, "'", " ' ")
    s = F.translate(s, "“”", '""')
    s = _lit_replace(s, '"', ' " ')
    s = _lit_replace(s, ".", " . ")
    s = _lit_replace(s, "<br />", " ")
    s = _lit_replace(s, ", ", " , ")
    s = F.regexp_replace(s, "([()!?])", " $1 ")
    s = F.translate(s, ";:", "  ")
    s = _lit_replace(s, "-", " - ")
    s = F.translate(s, "=*|«", "    ")
    s = F.translate(s, "0123456789", " " * 10)
    return s


def normalize_for_phrases_text(c) -> Column:
    """Phrase-mining normalisation: keep ASCII letters, ', _ , space and LF.

    ’ and ′ become ', '' becomes one space, and every other character becomes
    one space.  Case is kept and spaces are not collapsed.
    """
    s = F.translate(_col(c), "’′", "''")
    s = _lit_replace(s, "''", " ")
    return F.regexp_replace(s, "[^A-Za-z'_ \\n]", " ")


def strip_wiki_markup_text(c) -> Column:
    """Remove wiki markup from lowercased page text, keeping visible words.

    Steps, in order: XML tags; decode &amp; &lt; &gt;; <ref>…</ref>; other tags;
    external link targets; image options; image prefixes; category links to
    their name; interlanguage links; piped-link targets; templates {{…}} then
    {…}; square brackets; leftover entities become a space.
    """
    s = _col(c)
    s = F.regexp_replace(s, "<[^>]*>", "")
    s = _lit_replace(s, "&amp;", "&")
    s = _lit_replace(s, "&lt;", "<")
    s = _lit_replace(s, "&gt;", ">")
    s = F.regexp_replace(s, "<ref[^<]*</ref>", "")
    s = F.regexp_replace(s, "<[^>]*>", "")
    s = F.regexp_replace(s, "\\[http:[^\\] ]*", "[")
    s = _lit_replace(s, "|thumb", "")
    s = _lit_replace(s, "|left", "")
    s = _lit_replace(s, "|right", "")
    s = F.regexp_replace(s, "\\|[0-9]+px", "")
    s = F.regexp_replace(s, "\\[\\[image:[^\\[\\]|]*\\|", "")
    s = F.regexp_replace(s, "\\[\\[category:([^|\\]]*)[^\\]]*\\]\\]", "[[$1]]")
    s = F.regexp_replace(s, "\\[\\[[a-z\\-]*:[^\\]]*\\]\\]", "")
    s = F.regexp_replace(s, "\\[\\[[^|\\]]*\\|", "[[")
    s = F.regexp_replace(s, "\\{\\{[^}]*\\}\\}", "")
    s = F.regexp_replace(s, "\\{[^}]*\\}", "")
    s = F.regexp_replace(s, "[\\[\\]]", "")
    s = F.regexp_replace(s, "&[^;]*;", " ")
    return s


# ---------------------------------------------------------------- tokenisers


def tokens_regex(c) -> Column:
    """Lowercase, split on runs of whitespace; never yields empty tokens."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit("[^ \\t\\n\\r\\f]+"), 0)


def tokens_simple(c) -> Column:
    """Lowercase, split on every single whitespace character.

    Adjacent separators give empty tokens, a leading separator gives a
    leading empty token, and trailing empty tokens are removed.
    """
    trimmed = F.regexp_replace(F.lower(_col(c)), WS_CLASS + "+\\z", "")
    parts = F.split(trimmed, WS_CLASS, -1)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(parts)


def _java_trim(w: Column) -> Column:
    # Java's String.trim strips every character up to U+0020 at both ends.
    return F.regexp_replace(w, "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")


def tokens_space(c, glue_lines: bool = False) -> Column:
    """Split on the space character, keep case, trim tokens, drop empties.

    Line breaks are token boundaries unless ``glue_lines`` joins lines with
    nothing between them.
    """
    s = _col(c)
    if glue_lines:
        parts = F.split(F.regexp_replace(s, "\n", ""), " ", -1)
    else:
        parts = F.split(s, "[ \\n]", -1)
    trimmed = F.transform(parts, _java_trim)
    return F.filter(trimmed, lambda w: w != "")


def tokens_alpha(c, locale: str | None = "tr", min_len: int = 4) -> Column:
    """Lowercase, split on whitespace runs, keep all-letter tokens only.

    A token with any non-letter character is dropped whole.  ``locale='tr'``
    maps İ to i and I to ı before lowercasing.
    """
    low = lower_tr(c) if locale == "tr" else F.lower(_col(c))
    toks = F.regexp_extract_all(low, F.lit("[^ \\t\\n\\r\\f]+"), 0)
    return F.filter(toks, lambda w: w.rlike("^\\p{L}{%d,}\\z" % min_len))


def tokens_prefix(c, n: int = 5) -> Column:
    """Prefix stemmer: split on spaces and line breaks, cut to n, lowercase."""
    parts = F.filter(F.split(_col(c), "[ \\r\\n]", -1), lambda w: w != "")
    return F.transform(parts, lambda w: F.lower(F.substring(w, 1, n)))


def words_space_tab(c) -> Column:
    """Words of one sentence: maximal runs of characters other than space/tab."""
    return F.regexp_extract_all(F.regexp_replace(_col(c), "\r", ""), F.lit("[^ \\t]+"), 0)


def split_sentences(c) -> Column:
    """The LF-separated pieces of a text (each is one sentence)."""
    return F.split(_col(c), "\n", -1)


def question_words(c) -> Column:
    """Words of an analogy question line: CR and outer spaces removed, split on spaces."""
    s = F.trim(F.regexp_replace(_col(c), "\r", ""))
    return F.filter(F.split(s, " +", -1), lambda w: w != "")


def query_words(c) -> Column:
    """Words of a logged lookup: split on spaces, empty pieces dropped."""
    return F.filter(F.split(_col(c), " ", -1), lambda w: w != "")
