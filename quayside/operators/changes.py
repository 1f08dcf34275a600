"""Keyed updates over a commit history.

The current-submissions table is stored as a history of commits: Parquet partitioned by
``commit_number``, each commit holding only the rows it wrote, one per key, with lineage.
A snapshot is the latest version of every key, so upserts, as-of reads and change reads
are all one aggregation over the history; partition pruning on ``commit_number`` keeps
change reads proportional to the commits they cover.

"Latest per key" is a ``row_number() == 1`` filter. Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so a hot key is reduced to one row per map task
before it is exchanged and cannot overload a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import utc_format
from quayside.schemas import LINEAGE_NAMES
from quayside.workspace import wide_rows

POSITION = ("_stored_file", "_row_index")
BITMAP_ROWS = 32_768  # the bits of one bitmap that bitmap_construct_agg builds


def row_hash(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """A 64-bit hash of a row's values, used to break ties the same way on every run. Which values are null is
    hashed too: the hash function by itself skips nulls."""
    values = [F.col(c) for c in df.columns if c not in exclude]
    return F.xxhash64(*values, *[v.isNull() for v in values])


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column],
                   tiebreak: Column | None = None) -> DataFrame:
    """Keep one row per key: the first by ``order_by`` (give descending columns for latest).

    Ties are broken by ``tiebreak`` (default: a hash of the row), so the choice is the same
    on every run and for any partitioning.
    """
    tb = tiebreak if tiebreak is not None else row_hash(df)
    w = Window.partitionBy(*keys).orderBy(*order_by, tb.desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def commit_catalog(feed: DataFrame, file_col: str = "source_file",
                   arrived_col: str = "file_arrived_at", first_number: int = 1, after: int = 0) -> DataFrame:
    """Number the landed files from ``first_number`` in order of arrival, then name; their ingest times
    are later than ``after``, the last one stored.

    One row per file: ``commit_number``, ``arrived_at``, ``timestamp`` (the batch's ingest
    time in epoch seconds, never before its arrival and strictly rising with the commit)
    and ``_commit_time``, a text identifier that sorts like the commit order. The table has
    one row per file, not per record, so the ordering window runs over a small input.
    """
    files = feed.groupBy(file_col).agg(F.min(arrived_col).alias("arrived_at"))
    order = Window.orderBy("arrived_at", file_col)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = files.withColumn("commit_number", (F.row_number().over(order) + first_number - 1).cast("int"))
    slack = F.unix_seconds(F.col("arrived_at")) - F.col("commit_number")
    slack = F.greatest(F.max(slack).over(running), F.lit(after - first_number + 1))
    numbered = numbered.withColumn("timestamp", (slack + F.col("commit_number")).cast("bigint"))
    commit_time = F.concat(utc_format(F.timestamp_seconds("timestamp"), "yyyyMMddHHmmss"),
                           F.lpad(F.col("commit_number").cast("string"), 9, "0"))
    return numbered.withColumn("_commit_time", commit_time)


def with_lineage(df: DataFrame, key: str = "submission_id", partition_col: str = "submitted_on") -> DataFrame:
    """Add commit lineage to rows that already carry ``_commit_time``.

    ``_record_key`` is the key as text, ``_partition_path`` the row's partition value and
    ``_commit_seqno`` identifies the row within its commit. ``_file_name`` is taken from
    the stored file when the history is read (:func:`read_history`).
    """
    return (df.withColumn("_commit_seqno", F.concat_ws("_", F.col("_commit_time"), F.col(key).cast("string")))
              .withColumn("_record_key", F.col(key).cast("string"))
              .withColumn("_partition_path", F.col(partition_col)))


def write_commits(rows: DataFrame, path: str, sort_col: str = "submitted_on", clustered: bool = False) -> None:
    """Write rows as commits, replacing only the ``commit_number`` partitions present.

    A retried commit therefore replaces its own partition and nothing else. Rows are
    clustered by commit with a rebalance, which adaptive execution splits when one
    commit is far larger than the rest, and sorted by submission day inside each file. Rows that are
    ``clustered`` by commit already are written from where they are.
    """
    with wide_rows(rows.sparkSession):
        ((rows if clustered else rows.hint("rebalance", "commit_number")).sortWithinPartitions("commit_number", sort_col)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("commit_number").parquet(path, compression="zstd"))


def read_history(spark, path: str) -> DataFrame:
    """The stored history with ``_file_name`` lineage from the file each row is read from."""
    return spark.read.parquet(path).withColumn("_file_name", F.col("_metadata.file_name"))


def snapshot(history: DataFrame, keys: Sequence[str] = ("submission_id",), as_of: int | None = None,
             only: DataFrame | None = None) -> DataFrame:
    """The current version of every key, as of commit ``as_of`` (default: the latest); with ``only``, of the keys in it.

    Stored rows that carry their position (:func:`quayside.sources.landing.with_file_position`) stay where they are: only keys,
    commit numbers and positions are exchanged to find the latest versions.
    """
    h = history if as_of is None else history.filter(F.col("commit_number") <= as_of)
    placed = set(POSITION) <= set(h.columns)
    ranked = h.select(*dict.fromkeys([*keys, "commit_number", *POSITION])) if placed else h
    if only is not None:
        ranked = ranked.join(only.select(*keys), list(keys), "left_semi")
    latest = latest_per_key(ranked, list(keys), [F.col("commit_number").desc()], tiebreak=F.lit(0))
    return rows_at(h, latest) if placed else latest


def rows_at(stored: DataFrame, positions: DataFrame) -> DataFrame:
    """The rows of ``stored`` at ``positions``, told to every task as one bit per stored row."""
    block, bit = F.expr(f"_row_index div {BITMAP_ROWS}"), F.col("_row_index") % BITMAP_ROWS
    marks = positions.groupBy("_stored_file", block.alias("_block")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    eight = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (stored.withColumn("_block", block).join(F.broadcast(marks), ["_stored_file", "_block"])
            .filter(F.getbit(eight, (bit % 8).cast("int")) == 1).select(*[c for c in stored.columns if c not in POSITION]))


def changes_between(history: DataFrame, begin: int, end: int | None = None,
                    keys: Sequence[str] = ("submission_id",)) -> DataFrame:
    """The latest version of each key written by a commit ``c`` with begin < c <= end.

    The commit range filter is applied before ranking, so it prunes partitions and versions
    written after ``end`` are ignored even when newer. There is no before-image.
    """
    cond = F.col("commit_number") > begin
    if end is not None:
        cond = cond & (F.col("commit_number") <= end)
    return snapshot(history.filter(cond), keys)


def change_audit(changes: DataFrame) -> DataFrame:
    """Distinct commit, record key, partition, file, id and status of change rows."""
    return changes.select("_commit_time", "_record_key", "_partition_path", "_file_name",
                          "submission_id", "submission_status").distinct()


def list_commits(history: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` commits in ascending order with the rows each wrote."""
    per_commit = history.groupBy("commit_number").agg(F.first("_commit_time").alias("_commit_time"),
                                                      F.count(F.lit(1)).alias("rows"))
    return per_commit.orderBy("commit_number").limit(n)


def upsert(current: DataFrame, batch: DataFrame, keys: Sequence[str] = ("submission_id",),
           order_by: Sequence[Column] = ()) -> DataFrame:
    """Replace matched rows whole, insert new keys, keep the rest; nothing is deleted.

    The batch is first reduced to one row per key (:func:`latest_per_key`).
    """
    b = latest_per_key(batch, list(keys), list(order_by))
    return current.join(b.select(*keys), list(keys), "left_anti").unionByName(b)


def patch(current: DataFrame, updates: DataFrame, columns: Sequence[str], key: str = "submission_id",
          ignore_nulls: bool = False, keep_together: Sequence[Sequence[str]] = (),
          present_flag: dict[str, str] | None = None) -> DataFrame:
    """Overwrite ``columns`` of existing keys from one update per key.

    ``updates`` must hold at most one row per key. Unknown keys add nothing. With
    ``ignore_nulls`` a null in the update keeps the stored value; column groups in
    ``keep_together`` change together, guarded by the update column named in
    ``present_flag[group[0]]`` being non-null. Returns the changed rows only.
    """
    u = updates.select(key, *[F.col(c).alias(f"_u_{c}") for c in columns],
                       *[F.col(v).alias(f"_flag_{k}") for k, v in (present_flag or {}).items()])
    joined = current.join(u, key, "inner")
    grouped = {c: g for g in keep_together for c in g}
    out = []
    for c in current.columns:
        if c not in columns:
            out.append(F.col(c))
        elif not ignore_nulls:
            out.append(F.col(f"_u_{c}").alias(c))
        elif c in grouped:
            flag = F.col(f"_flag_{grouped[c][0]}")
            out.append(F.when(flag.isNotNull(), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.coalesce(F.col(f"_u_{c}"), F.col(c)).alias(c))
    return joined.select(*out)


def drop_lineage(df: DataFrame) -> DataFrame:
    """The data columns of a history or snapshot, without lineage or commit number."""
    return df.drop(*LINEAGE_NAMES, "commit_number")
