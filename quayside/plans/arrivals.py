"""Overnight files and intraday messages applied in the order of their arrival, so that no early update is lost.

An update for a submission that has not landed yet is held. When a file first brings the submission, its latest held
update patches the new row at once. Instead of replaying arrivals one by one, each update is compared with the first and
the last file that brought its submission: updates after the last file patch it, updates before the first one were
held, and those between were overwritten by a file. So any cut of the arrivals into runs gives the same table.

```
<lake>/arrivals/held/run=<n>/        the latest update of every submission that hasn't landed, as of run n
<lake>/arrivals/replayed/run=<n>/    submissions that a held update patched, with its message
<lake>/arrivals/messages/run=<n>/    messages applied, written last: a run that stopped before is repeated in full
```
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import changes
from quayside.plans import submission_queries as Q
from quayside.plans import submissions as S
from quayside.plans.lake import Lake, read_parquet_or_none
from quayside.schemas import PATCH_COLUMNS, SNAPSHOT_NAMES
from quayside.workspace import new_lake

ARRIVAL = ["arrived_at", "source_file", "element_index"]
UPDATE = ["submission_id", "message_id", *ARRIVAL, *PATCH_COLUMNS]


def _place(arrived_at: str, is_message: int) -> Column:
    """What arrivals are ordered by: time, files before messages, then the file's name."""
    return F.struct(F.col(arrived_at).alias("at"), F.lit(is_message).alias("kind"), F.col("source_file").alias("file"))


def _new_files(feed: DataFrame, lake: Lake) -> DataFrame:
    known = read_parquet_or_none(feed.sparkSession, lake.batches)
    if known is None:
        return feed
    files = feed.groupBy("source_file").agg(F.min("file_arrived_at").alias("file_arrived_at"))
    fresh = files.join(known, ["source_file", "file_arrived_at"], "left_anti").select("source_file")
    return feed.join(fresh, "source_file", "left_semi")


def landings(spark: SparkSession, lake: Lake) -> DataFrame:
    """The places of the ``first`` and the ``last`` file that brought each submission."""
    files = spark.read.parquet(lake.batches).select(F.col("batch_id").alias("commit_number"), _place("file_arrived_at", 0).alias("landed"))
    return (S.history(spark, lake).select("submission_id", "commit_number").join(files, "commit_number")
            .groupBy("submission_id").agg(F.min("landed").alias("first"), F.max("landed").alias("last")))


def _latest(updates: DataFrame) -> DataFrame:
    return changes.latest_per_key(updates, ["submission_id"], [F.col(c).desc() for c in ARRIVAL], tiebreak=F.lit(0))


def apply_arrivals(spark: SparkSession, feed: DataFrame, messages: DataFrame, lake: Lake) -> None:
    """Apply the files of ``feed`` and the ``messages`` that the lake doesn't have yet. Runs follow each other in time;
    within one, arrivals may be mixed as they like."""
    root = f"{lake.root}/arrivals"
    fresh = _new_files(feed, lake)
    if not fresh.isEmpty():
        S.ingest_overnight(spark, fresh, lake)
    applied = read_parquet_or_none(spark, f"{root}/messages")
    if applied is not None:
        messages = messages.join(applied, "message_id", "left_anti")
    held = read_parquet_or_none(spark, f"{root}/held")
    run = S.next_batch_number(spark, lake)
    updates = S.tokenize_intraday(spark, messages, lake, run).select(*UPDATE)
    if held is not None:
        last_run = held.agg(F.max("run")).first()[0]
        updates = updates.unionByName(held.where(F.col("run") == last_run).select(*UPDATE))
    updates = updates.where("submission_id IS NOT NULL")
    if read_parquet_or_none(spark, lake.history) is None:  # nothing has landed at all
        _latest(updates).write.mode("overwrite").parquet(f"{root}/held/run={run}")
        messages.select("message_id").write.mode("overwrite").parquet(f"{root}/messages/run={run}")
        return

    place = _place("arrived_at", 1)
    judged = updates.join(landings(spark, lake), "submission_id", "left").withColumn("early", place < F.col("first")).persist()
    counts = (place > F.col("last")) | (F.col("early") & (F.col("first") == F.col("last")))
    updates = _latest(judged.where(counts))
    patched = S.patch_current(S.current_snapshot(spark, lake, only=updates), updates, run, S.next_commit_time(spark, lake, run))
    changes.write_commits(patched, lake.history, clustered=True)
    _latest(judged.where("early")).select("submission_id", "message_id").write.mode("overwrite").parquet(f"{root}/replayed/run={run}")
    _latest(judged.where("first IS NULL")).select(*UPDATE).write.mode("overwrite").parquet(f"{root}/held/run={run}")
    messages.select("message_id").write.mode("overwrite").parquet(f"{root}/messages/run={run}")
    judged.unpersist()


def current_with_replays(spark: SparkSession, lake: Lake) -> DataFrame:
    """The current submissions with ``replayed_message_id``, the message whose held update was applied when the submission landed."""
    replayed = spark.read.parquet(f"{lake.root}/arrivals/replayed")
    first = changes.latest_per_key(replayed, ["submission_id"], [F.col("run")], tiebreak=F.lit(0))
    return S.current_snapshot(spark, lake).select(*SNAPSHOT_NAMES).join(
        first.select("submission_id", F.col("message_id").alias("replayed_message_id")), "submission_id", "left")


def replayed_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both submission feeds applied in order of arrival, early updates included."""
    lake = Lake(new_lake(spark))
    apply_arrivals(spark, Q.overnight_feed(spark, tables_dir), Q.intraday_feed(spark, tables_dir), lake)
    return current_with_replays(spark, lake)
