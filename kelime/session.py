"""Session helpers: building a session and cutting lineage safely.

Long iterative jobs (phrase passes, k-means rounds, embedding epochs) must
cut their lineage so that a lost executor does not replay every earlier
round.  They do that with reliable checkpoints written to the shared folder
named by ``spark.checkpoint.dir``; the folder is read from the session and
never invented here.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "kelime", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if spark.sparkContext.getCheckpointDir() is None:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running iterative jobs")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and cut its lineage.

    Used where later steps must see exactly the same rows as earlier ones
    (range-partition boundaries, iteration state), and where replaying the
    whole history after an executor loss would be too expensive.
    """
    checkpoint_root(df.sparkSession)
    # Without a cached copy, writing the checkpoint would compute df twice.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    frozen = cached.checkpoint(eager=True)
    cached.unpersist()
    return frozen


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made and run in this context delete their shuffle files when they end.

    For loops that read each result once: the files would otherwise stay until
    the session happens to collect garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system that it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for written tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/kelime-{name}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, name: str) -> str:
    """Where a job writes its files: ``kelime.output.dir`` if set, else scratch."""
    base = spark.conf.get("kelime.output.dir", None)
    if base:
        return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    return scratch_path(spark, name)
