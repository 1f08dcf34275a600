"""A downstream copy of the current submissions, kept in step by exporting only what changed since its last commit.

```
<copy>/exports/through=<commit>/     the changes that brought the copy to a commit, as headed CSV with lineage
<copy>/versions/commit_number=<n>/   the copy's rows, as last exported
<copy>/syncs/                        one row per sync; the last one holds the copy's position
```
A sync that stopped half-way is simply run again: it writes the same folders, and its row comes last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import changes
from quayside.plans import submission_queries as Q
from quayside.plans import submissions as S
from quayside.plans.lake import Lake, read_parquet_or_none
from quayside.schemas import CURRENT_NAMES, LINEAGE_NAMES
from quayside.sources.csv_files import read_csv, write_csv
from quayside.sources.landing import with_file_position
from quayside.workspace import small_reads

SYNC_SCHEMA = "synced_at timestamp, begin_commit int, end_commit int, exported long, inserted long, copy_rows long"


def export_changes(spark: SparkSession, lake: Lake, begin: int, end: int, folder: str) -> DataFrame:
    """Write the latest version of every submission that commits after ``begin`` and up to ``end`` wrote to ``folder`` as headed,
    compressed CSV with lineage, replacing an earlier try, and read it back."""
    changed = changes.changes_between(with_file_position(S.history(spark, lake)), begin, end).select(*LINEAGE_NAMES, "commit_number", *CURRENT_NAMES)
    with small_reads(spark):  # each piece becomes a file, which one task sorts when it is read back
        write_csv(changed, folder, mode="overwrite", compressed=True)
    return read_csv(spark, folder, changed.schema)


def current_copy(spark: SparkSession, copy: str) -> DataFrame:
    """The copy's rows: the last exported version of each submission."""
    return changes.snapshot(spark.read.parquet(f"{copy}/versions"))


def sync_copy(spark: SparkSession, lake: Lake, copy: str, synced_at: dt.datetime, end: int) -> None:
    """Bring the copy to commit ``end``. A sync that was recorded before, or an ``end`` that the copy has reached, exports nothing."""
    syncs = read_parquet_or_none(spark, f"{copy}/syncs")
    last = syncs.orderBy(F.desc("end_commit"), F.desc("synced_at")).first() if syncs is not None else None
    if last is not None and not syncs.where(F.col("synced_at") == F.lit(synced_at)).isEmpty():
        return
    begin, size = (last["end_commit"], last["copy_rows"]) if last is not None else (0, 0)
    exported = inserted = 0
    if end > begin:
        changed = export_changes(spark, lake, begin, end, f"{copy}/exports/through={end}")
        known = spark.read.parquet(f"{copy}/versions").where(F.col("commit_number") <= begin) if begin else None
        new = changed if known is None else changed.join(known.select("submission_id").distinct(), "submission_id", "left_anti")
        exported, inserted = changed.count(), new.count()
        changes.write_commits(changed, f"{copy}/versions", clustered=True)
    row = (synced_at, begin, max(begin, end), exported, inserted, size + inserted)
    spark.createDataFrame([row], SYNC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{copy}/syncs")


def mondays(spark: SparkSession, lake: Lake) -> list[tuple[dt.datetime, int]]:
    """Every Monday, 00:00 UTC, from the first after the first file's arrival to the first after the last one's, with the last commit before it."""
    files = spark.read.parquet(lake.batches).select("batch_id", F.unix_micros("file_arrived_at").alias("at"))
    day = F.floor(F.col("at") / 86_400_000_000)
    monday = day + 7 - F.pmod(day + 3, F.lit(7))  # day 0 was a Thursday
    weeks = (files.agg(F.min(monday).alias("first"), F.max(monday).alias("last")).where("first IS NOT NULL")
             .select(F.explode(F.sequence("first", "last", F.lit(7).cast("long"))).alias("day")))
    before = files.groupBy(monday.alias("reached")).agg(F.max("batch_id").alias("commit"))
    ends = weeks.join(before, F.col("reached") <= F.col("day")).groupBy("day").agg(F.max("commit").alias("commit"))
    return [(dt.datetime.fromtimestamp(r["day"] * 86_400, dt.timezone.utc), r["commit"]) for r in ends.orderBy("day").collect()]


def weekly_syncs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync a copy on every Monday of the overnight feed; returns what each sync did."""
    lake = Q.build_overnight(spark, tables_dir)
    copy = f"{lake.root}/downstream"
    for monday, commit in mondays(spark, lake):
        sync_copy(spark, lake, copy, monday, commit)
    return spark.read.schema(SYNC_SCHEMA).parquet(f"{copy}/syncs")
