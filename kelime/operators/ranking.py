"""Global ranks, top-k and running totals without single-task windows.

An unpartitioned ``Window.orderBy`` moves every row into one task.  For
corpus-sized tables the rank is instead computed in three distributed steps:
range-partition on the sort key, number rows inside each partition, and add
the row counts of all earlier partitions (a table with one row per
partition, so its size is bounded by the partition count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelime.session import freeze

_LOCAL_MASK = (1 << 33) - 1


def global_index(df: DataFrame, order: list[Column], name: str = "idx",
                 num_partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based index following ``order`` (which must be total).

    The range-partitioned, locally numbered rows are checkpointed before the
    offsets are computed, so every later read sees the same partition
    boundaries even if an executor is lost and stages are recomputed.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK))))
    ranged = freeze(ranged)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running sum runs in one task over a table
    # whose size is the number of partitions, never the data size.
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    offsets = offsets.select("_pid", F.coalesce("_off", F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_off"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the k first rows of each group by ``order``, numbered from 1.

    ``row_number() <= k`` on a window is planned as a ``WindowGroupLimit`` on
    both sides of the shuffle, so each map task forwards at most k rows per
    group instead of the whole group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k))


def running_totals(df: DataFrame, order: str, totals: dict[str, str]) -> DataFrame:
    """Add running sums up to and including each row in ``order`` (distinct values), named by ``totals``.

    Sums run inside each range partition; what came before a partition is
    read from a table with one row per partition.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = freeze(df.repartitionByRange(n, order).withColumn("_pid", F.spark_partition_id()))
    inside = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_pid").agg(*[F.sum(c).alias(c) for c in totals])
    before = parts.select("_pid", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in totals])
    local = ranged.withColumns({name: F.sum(c).over(inside) for c, name in totals.items()})
    return (local.join(F.broadcast(before), "_pid")
            .withColumns({name: F.col(name) + F.col(f"_before_{c}") for c, name in totals.items()})
            .drop("_pid", *[f"_before_{c}" for c in totals]))


def fill_forward(df: DataFrame, order: str, mark: Column, name: str) -> DataFrame:
    """Carry the last non-null ``mark`` at or before each row in ``order``.

    The running ``last(ignorenulls)`` runs inside each range partition; the
    value carried into a partition comes from a table with one row per
    partition, so no task ever holds more than its own range.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.withColumn("_mark", mark)
              .repartitionByRange(n, order)
              .withColumn("_pid", F.spark_partition_id()))
    ranged = freeze(ranged)
    w = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.last("_mark", ignorenulls=True).over(w))
    tails = (ranged.filter(F.col("_mark").isNotNull())
             .groupBy("_pid").agg(F.max_by("_mark", order).alias("_tail")))
    parts = ranged.select("_pid").distinct()
    # Partitions without a mark still need the value carried from before them.
    carried = (parts.join(tails, "_pid", "left")
               .select("_pid", F.last("_tail", ignorenulls=True).over(
                   Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev")))
    return (local.join(F.broadcast(carried), "_pid", "left")
            .withColumn(name, F.coalesce("_local", "_prev"))
            .drop("_mark", "_pid", "_local", "_prev"))
