"""Article files: listing rows of a category-foldered corpus.

A corpus root holds ``<folder>/<name>``, ``<folder>/train/<name>`` and
``<folder>/test/<name>``.  The listing table has one row per delivered file
(``file_id, path, content, size_bytes, modified_at, landed_at``); a path can
be delivered more than once, and the latest delivery wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelime.functions.text import strip_cr_and_final_newline

# Closed set of article categories and their numeric labels; any other name
# is invalid and takes INVALID_LABEL.
CATEGORY_LABELS = {"ekonomi": 0.0, "magazin": 1.0, "saglik": 2.0, "siyasi": 3.0, "spor": 4.0}
INVALID_LABEL = 5.0
INVALID_CATEGORY = "InvalidCategory"

# A well-formed article name: lowercase ASCII letters, digits, ".txt".
ARTICLE_NAME = "^([a-z]+)([0-9]+)\\.txt$"

# Path shapes under the corpus root.
TOP_PATH = "^news/([^/]+)/([^/]+)$"
SPLIT_PATH = "^news/([^/]+)/(train|test)/([^/]+)$"


def read_article_files(spark: SparkSession, path: str) -> DataFrame:
    """Read an article listing table (Parquet)."""
    return spark.read.parquet(path)


def latest_per_path(files: DataFrame) -> DataFrame:
    """Keep the latest delivery of every path (latest landed_at, then larger file_id).

    A grouped ``max`` over a struct ordered by (landed_at, file_id) runs with
    partial aggregation, so a path delivered many times is reduced map-side
    before the shuffle instead of landing whole on one task.
    """
    cols = [c for c in files.columns if c not in ("landed_at", "file_id", "path")]
    best = F.max(F.struct("landed_at", "file_id", *cols)).alias("_best")
    return (files.groupBy("path").agg(best)
            .select("path", "_best.landed_at", "_best.file_id", *[f"_best.{c}" for c in cols]))


def category_label(category) -> F.Column:
    """Case-sensitive label of a category name; unknown names get 5.0."""
    c = F.col(category) if isinstance(category, str) else category
    expr = F.lit(INVALID_LABEL)
    for name, label in reversed(list(CATEGORY_LABELS.items())):
        expr = F.when(c == name, F.lit(label)).otherwise(expr)
    return expr


def file_name_of(path_col="path") -> F.Column:
    return F.element_at(F.split(F.col(path_col), "/"), -1)


def corpus_scan(files: DataFrame) -> DataFrame:
    """Top-folder article files as ``(path, file_name, folder, text)``.

    Manifests (names containing ``file_list``) and files in deeper folders
    are skipped; the latest delivery of a path counts; text loses every CR
    and one final newline.
    """
    top = (files.select("path", "file_id", "landed_at", "content")
           .filter(F.col("path").rlike(TOP_PATH))
           .filter(~F.element_at(F.split("path", "/"), -1).contains("file_list")))
    latest = latest_per_path(top)
    return latest.select(
        "path",
        file_name_of().alias("file_name"),
        F.regexp_extract("path", TOP_PATH, 1).alias("folder"),
        strip_cr_and_final_newline("content").alias("text"))


def label_from_filename(scanned: DataFrame) -> DataFrame:
    """``(path, id, category, label, text)`` from ``<category><digits>.txt`` names.

    Names that do not match in full give id 0, ``InvalidCategory`` and the
    text ``'invalid'``.
    """
    name = F.col("file_name") if "file_name" in scanned.columns else file_name_of()
    ok = name.rlike(ARTICLE_NAME)
    category = F.when(ok, F.regexp_extract(name, ARTICLE_NAME, 1)).otherwise(F.lit(INVALID_CATEGORY))
    return scanned.select(
        "path",
        F.when(ok, F.regexp_extract(name, ARTICLE_NAME, 2).cast("long")).otherwise(F.lit(0).cast("long")).alias("id"),
        category.alias("category"),
        category_label(category).alias("label"),
        F.when(ok, F.col("text")).otherwise(F.lit("invalid")).alias("text"))


def split_scan(files: DataFrame, categories=tuple(CATEGORY_LABELS), mode: str = "all") -> DataFrame:
    """Train and test copies of the listed category folders, marked with their split.

    ``mode`` is ``train``, ``test`` or ``all``; ``all`` also returns the
    top-folder files as split ``'all'``.  Names must be longer than 10
    characters and must not contain ``file``.
    """
    cats = list(categories)
    folder_in_split = F.regexp_extract("path", SPLIT_PATH, 1)
    split_of = F.regexp_extract("path", SPLIT_PATH, 2)
    conds = []
    if mode in ("train", "all"):
        conds.append(F.col("path").rlike(SPLIT_PATH) & (split_of == "train") & folder_in_split.isin(cats))
    if mode in ("test", "all"):
        conds.append(F.col("path").rlike(SPLIT_PATH) & (split_of == "test") & folder_in_split.isin(cats))
    if mode == "all":
        conds.append(F.col("path").rlike(TOP_PATH) & F.regexp_extract("path", TOP_PATH, 1).isin(cats))
    if not conds:
        raise ValueError(f"unknown split mode {mode!r}")
    keep = conds[0]
    for cnd in conds[1:]:
        keep = keep | cnd
    name = file_name_of()
    picked = (files.select("path", "file_id", "landed_at", "content")
              .filter(keep)
              .filter((F.length(name) > 10) & ~name.contains("file")))
    latest = latest_per_path(picked)
    is_split = F.col("path").rlike(SPLIT_PATH)
    return latest.select(
        "path",
        file_name_of().alias("file_name"),
        F.when(is_split, F.regexp_extract("path", SPLIT_PATH, 1))
         .otherwise(F.regexp_extract("path", TOP_PATH, 1)).alias("category"),
        F.when(is_split, F.regexp_extract("path", SPLIT_PATH, 2)).otherwise(F.lit("all")).alias("split"),
        strip_cr_and_final_newline("content").alias("text"))


def labelled_split_articles(files: DataFrame) -> DataFrame:
    """Train/test copies with valid names and categories, as used by the classifiers.

    ``(path, doc_key, split, category, label, text, content)``: latest delivery
    per path, ``content`` being the file as it was; names of lowercase letters, digits and ``.txt``; categories 0-4.
    """
    name = file_name_of()
    picked = (files.select("path", "file_id", "landed_at", "content")
              .filter(F.col("path").rlike(SPLIT_PATH))
              .filter(name.rlike(ARTICLE_NAME)))
    latest = latest_per_path(picked)
    category = F.regexp_extract(file_name_of(), ARTICLE_NAME, 1)
    out = latest.select(
        "path",
        file_name_of().alias("doc_key"),
        F.regexp_extract("path", SPLIT_PATH, 2).alias("split"),
        category.alias("category"),
        category_label(category).alias("label"),
        strip_cr_and_final_newline("content").alias("text"),
        "content")
    return out.filter(F.col("label") < INVALID_LABEL)


def valid_top_articles(files: DataFrame) -> DataFrame:
    """Top-folder articles of the five categories: ``(path, doc_key, category, label, text, content)``.

    The latest delivery of a path counts; ``content`` is the file as it was.
    """
    name = file_name_of()
    latest = latest_per_path(files.select("path", "file_id", "landed_at", "content")
                             .filter(F.col("path").rlike(TOP_PATH) & name.rlike(ARTICLE_NAME)))
    category = F.regexp_extract(name, ARTICLE_NAME, 1)
    return latest.select(
        "path", name.alias("doc_key"), category.alias("category"), category_label(category).alias("label"),
        strip_cr_and_final_newline("content").alias("text"), "content").filter(F.col("label") < INVALID_LABEL)
