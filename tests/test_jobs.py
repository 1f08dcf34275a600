"""Submission jobs on the small landing tables: retries, empty input and token integrity."""

from pyspark.sql import functions as F

from quayside.plans import submission_queries as Q
from quayside.plans import submissions as S
from quayside.plans.lake import Lake
from quayside.schemas import SNAPSHOT_NAMES
from quayside.sources.landing import read_table
from quayside.workspace import new_lake


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerunning_the_overnight_job_changes_nothing(spark, small_dir):
    lake = Lake(new_lake(spark))
    feed = read_table(spark, small_dir, "overnight_submissions")
    S.ingest_overnight(spark, feed, lake)
    first = _rows(S.snapshot_columns(S.current_snapshot(spark, lake)))
    tokens = _rows(S.read_token_map(spark, lake))
    S.ingest_overnight(spark, feed, lake)
    assert _rows(S.snapshot_columns(S.current_snapshot(spark, lake))) == first
    assert _rows(S.read_token_map(spark, lake)) == tokens


def test_snapshot_has_one_row_per_id_and_tokens_resolve(spark, small_dir):
    lake = Q.build_overnight(spark, small_dir)
    snap = S.current_snapshot(spark, lake)
    ids = read_table(spark, small_dir, "overnight_submissions").select("submission_id").distinct().count()
    assert snap.count() == ids == snap.select("submission_id").distinct().count()
    restored = snap.join(S.read_token_map(spark, lake), "zip_token", "left")
    assert restored.filter(F.col("feed").isNull()).count() == 0


def test_empty_intraday_input_changes_nothing(spark, small_dir):
    lake = Q.build_overnight(spark, small_dir)
    before = _rows(S.snapshot_columns(S.current_snapshot(spark, lake)))
    empty = read_table(spark, small_dir, "intraday_messages").limit(0)
    orphans = S.ingest_intraday(spark, empty, lake)
    assert orphans.count() == 0
    assert _rows(S.snapshot_columns(S.current_snapshot(spark, lake))) == before


def test_patch_keeps_other_columns_and_timestamp(spark, small_dir):
    lake, orphans = Q.build_intraday(spark, small_dir)
    after = S.current_snapshot(spark, lake)
    before = S.snapshot_columns(S.current_snapshot(spark, lake, as_of=S.last_commit(spark, lake) - 1))
    joined = after.select("submission_id", "claim_amount", "timestamp").join(
        before.select("submission_id", F.col("claim_amount").alias("c0"), F.col("timestamp").alias("t0")), "submission_id")
    assert joined.filter((F.col("claim_amount") != F.col("c0")) | (F.col("timestamp") != F.col("t0"))).count() == 0
    assert set(after.columns) >= set(SNAPSHOT_NAMES)
    assert orphans.filter(F.col("submission_id").isNotNull()).join(after, "submission_id", "left_semi").count() == 0


def test_compacted_snapshots_equal_full_history_reads(spark, small_dir):
    from quayside.operators import changes
    lake = Q.build_overnight(spark, small_dir)
    full = _rows(changes.snapshot(S.history(spark, lake)).drop("_file_name"))
    S.refresh_reports(spark, lake)
    assert S.compacted_through(spark, lake) == S.last_commit(spark, lake)
    assert _rows(S.current_snapshot(spark, lake).drop("_file_name")) == full
    S.ingest_intraday(spark, read_table(spark, small_dir, "intraday_messages"), lake)
    after = _rows(changes.snapshot(S.history(spark, lake)).drop("_file_name"))
    assert _rows(S.current_snapshot(spark, lake).drop("_file_name")) == after
    mid = S.last_commit(spark, lake) // 2
    assert _rows(S.current_snapshot(spark, lake, as_of=mid).drop("_file_name")) == \
        _rows(changes.snapshot(S.history(spark, lake), as_of=mid).drop("_file_name"))
