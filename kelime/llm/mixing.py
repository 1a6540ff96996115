"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words.  A document's expected number of
copies is its source's target over its source's size; running sums of these
within the source, shifted by one random offset, emit a document once for each
whole number they pass.  Documents are lined up by size, so that long and short
ones are taken in proportion and the words taken come close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelime.llm.tables import WORD_GAP, store

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3


def size_in_words(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_GAP.replace("[", "[^"))), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Target words of each source of ``sizes`` (source, source_size).

    The sources, by code point and null last, take the weights in turn and
    share all words in proportion.  No target exceeds ``max_copies`` times its
    source's size; the excess goes to the others by weight.  Filling up the
    sources in order of size per weight finds the common level in one pass.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    ranked = sizes.withColumn("w", F.element_at(
        F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1))
    full = F.col("source_size") * max_copies
    fill = Window.orderBy(full / F.col("w"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    level = ((F.sum("source_size").over(total) - F.coalesce(F.sum(full).over(before), F.lit(0)))
             / (F.sum("w").over(total) - F.coalesce(F.sum("w").over(before), F.lit(0))))
    # A source at the common level stays there: every later one has more room per weight.
    levels = ranked.withColumn("level", level).withColumn("fits", F.col("level") <= full / F.col("w"))
    common = F.first(F.when(F.col("fits"), F.col("level")), ignorenulls=True).over(total)
    return levels.withColumn("common", common).select(
        "source", "source_size",
        F.least(full.cast("double"), F.coalesce(F.col("w") * F.col("common"), full)).alias("target"))


def running_sum(rows: DataFrame, group: str, order: list[str], value: str, out: str) -> DataFrame:
    """Sum ``value`` within ``group`` over the rows before each row, in ``order``.

    Rows are range-partitioned, so a large group is spread over many tasks; the
    sums of earlier ranges come from a table with a row per group and range.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = store(rows.repartitionByRange(parts, group, *order).withColumn("_part", F.spark_partition_id()), "ranged")
    offsets = ranged.groupBy(F.col(group).alias("_g"), F.col("_part").alias("_p")).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.select("_g", "_p", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (summed.join(offsets, (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g")))
            .withColumn(out, F.col("_before") + F.col("_inside"))
            .drop("_part", "_p", "_g", "_inside", "_before"))


def copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
           seed: int = 0) -> DataFrame:
    """Return doc_id, source, size, source_size, target and ``copies`` for each row of ``docs``.

    ``docs`` has doc_id, text and source; other columns are ignored.  Null text
    has size 0, and a null source is a source of its own.  Repeated rows count
    each for itself.  A source without words has target 0 and is not taken.
    An empty table gives an empty result.  Equal seeds give equal results.
    """
    sized = store(docs.select("doc_id", "source", size_in_words(F.col("text")).alias("size")), "sizes")
    goals = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies)
    # Millionths of a copy, as whole numbers: sums are exact in any order.
    expected = F.floor(F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0)) * 1_000_000)
    goals = store(goals.withColumn("expected", expected), "targets")
    rows = (sized.alias("d").join(F.broadcast(goals.withColumnRenamed("source", "_s")),
                                  F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
            .withColumn("_tie", F.xxhash64("doc_id", F.lit(seed))))
    summed = running_sum(rows, "source", ["size", "_tie"], "expected", "_sum")
    start = F.col("_sum") + F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1_000_000))
    passed = F.floor((start + F.col("expected")) / 1_000_000) - F.floor(start / 1_000_000)
    return summed.select("doc_id", "source", "size", "source_size", "target", passed.cast("long").alias("copies"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
        seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as it was taken, with the columns of ``docs``.

    Rows that repeat a doc_id are taken as often as the first of them.
    """
    taken = (copies(docs, weights, max_copies, seed).groupBy("doc_id").agg(F.min("copies").alias("_copies"))
             .filter("_copies > 0").withColumnRenamed("doc_id", "_doc"))
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(store(taken, "taken"), F.col("row.doc_id").eqNullSafe(F.col("_doc")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("row.*")
