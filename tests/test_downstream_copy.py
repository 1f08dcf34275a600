"""A copy that is synced now and then ends up equal to the current table."""

from quayside.plans import downstream_copy as D
from quayside.plans import submission_queries as Q
from quayside.plans import submissions as S
from quayside.schemas import CURRENT_NAMES


def test_weekly_syncs(spark, small_dir):
    lake = Q.build_overnight(spark, small_dir)
    copy = f"{lake.root}/downstream"
    weeks = D.mondays(spark, lake)
    for monday, commit in weeks:
        D.sync_copy(spark, lake, copy, monday, commit)
    D.sync_copy(spark, lake, copy, *weeks[-1])  # again: must not add a row
    syncs = spark.read.parquet(f"{copy}/syncs").orderBy("synced_at").collect()
    assert [s.end_commit for s in syncs] == [commit for _, commit in weeks]
    assert all(a.end_commit == b.begin_commit and b.copy_rows == a.copy_rows + b.inserted for a, b in zip(syncs, syncs[1:]))
    for s in syncs:
        written = S.history(spark, lake).where(f"commit_number > {s.begin_commit} AND commit_number <= {s.end_commit}")
        assert s.exported == written.select("submission_id").distinct().count()
    mine, current = D.current_copy(spark, copy).select(*CURRENT_NAMES), S.current_snapshot(spark, lake).select(*CURRENT_NAMES)
    assert mine.exceptAll(current).isEmpty() and current.exceptAll(mine).isEmpty()
    assert syncs[-1].copy_rows == current.count()
    header = spark.read.text(f"{copy}/exports/through={syncs[0].end_commit}").first()[0]
    assert header.startswith("_commit_time,")
