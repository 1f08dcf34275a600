"""Where jobs write, and size-checked helpers shared by every job.

Jobs that materialise tables write below a lake root. The root is taken from the
session's ``spark.checkpoint.dir`` (the shared folder a cluster names for this purpose);
only when that is unset, as on a laptop or in tests, a fresh local folder is created and
registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a small side (a word list, a file catalog) may have before a join
# falls back from broadcasting to a shuffle join.
BROADCAST_ROW_LIMIT = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, created locally only when unset."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        if not root:
            root = tempfile.mkdtemp(prefix="quayside-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_lake(spark: SparkSession, name: str = "lake") -> str:
    """A fresh, empty lake folder below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# For jobs on rows with very many columns, which take many times their stored or exchanged size when a task sorts them.
WIDE_ROWS = {
    # Exchanged rows are dealt to many small tasks, whatever the session's number of partitions, so that each sort fits in memory.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Rows that are stored folder by folder already go to a few open files without a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # The JVM only interprets generated methods that are longer.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Run the jobs within with these settings of the session."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def small_reads(spark: SparkSession, size: str = "16m"):
    """Let tasks read stored files in pieces of at most ``size`` for the jobs run within. Well-compressed wide rows take
    many times their stored size when a task sorts them, so with larger pieces the sort doesn't fit in memory."""
    return settings(spark, {"spark.sql.files.maxPartitionBytes": size})


def wide_rows(spark: SparkSession):
    """Run the jobs within with settings that suit rows with very many columns."""
    return settings(spark, WIDE_ROWS)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its row count is
    proven to be at most ``limit``; otherwise a shuffle join is planned. The small side
    is cached so that counting it and joining it compute it once."""
    small = small.cache()
    n = small.count()
    side = F.broadcast(small) if n <= limit else small
    return big.join(side, on, how)
