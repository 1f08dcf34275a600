"""Keyed updates and change reads on small made-up submissions."""

from pyspark.sql import functions as F

from quayside.operators import changes
from quayside.sources.landing import with_file_position
from quayside.workspace import small_reads, wide_rows


def _history(spark):
    # made up for the test: id 1 written by commits 1, 2 and 3; id 2 only by commit 1
    rows = [(1, 1, "open"), (2, 1, "open"), (1, 2, "wip"), (1, 3, "bound")]
    return spark.createDataFrame(rows, "submission_id long, commit_number int, submission_status string")


def test_changes_between_keeps_latest_version_in_range(spark):
    h = _history(spark)
    since_1 = {r.submission_id: r.submission_status for r in changes.changes_between(h, 1).collect()}
    assert since_1 == {1: "bound"}
    between = {r.submission_id: r.submission_status for r in changes.changes_between(h, 1, 2).collect()}
    assert between == {1: "wip"}
    assert changes.changes_between(h, 3).count() == 0


def test_snapshot_as_of(spark):
    h = _history(spark)
    snap = {r.submission_id: r.submission_status for r in changes.snapshot(h, as_of=2).collect()}
    assert snap == {1: "wip", 2: "open"}


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    current = spark.createDataFrame([(i, "open", "x") for i in range(10)], "submission_id long, s string, o string")
    batch = spark.createDataFrame([(3, "wip", "y"), (42, "open", "z")], "submission_id long, s string, o string")
    once = changes.upsert(current, batch)
    assert once.count() == 11
    assert once.filter("submission_id = 3").first()["o"] == "y"
    twice = changes.upsert(once, batch)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_upsert_by_id_and_day_keeps_both_days(spark):
    current = spark.createDataFrame([(1, "2026/01/01", "open")], "submission_id long, d string, s string")
    batch = spark.createDataFrame([(1, "2026/01/02", "wip")], "submission_id long, d string, s string")
    assert changes.upsert(current, batch).count() == 1
    assert changes.upsert(current, batch, keys=("submission_id", "d")).count() == 2


def test_patch_overwrites_listed_columns_and_ignores_unknown_ids(spark):
    current = spark.createDataFrame([(1, "open", 1990, "keep")], "submission_id long, s string, y int, other string")
    updates = spark.createDataFrame([(1, "wip", None), (9, "bound", 2000)], "submission_id long, s string, y int")
    patched = changes.patch(current, updates, ["s", "y"]).collect()
    assert [(r.submission_id, r.s, r.y, r.other) for r in patched] == [(1, "wip", None, "keep")]
    kept = changes.patch(current, updates, ["s", "y"], ignore_nulls=True).collect()
    assert [(r.s, r.y) for r in kept] == [("wip", 1990)]


def test_latest_per_key_is_stable_across_partitionings(spark):
    # made up for the test: differing rows for one key within one batch
    rows = [(1, "a"), (1, "b"), (1, "c"), (2, "d")]
    df = spark.createDataFrame(rows, "k long, v string")
    picks = set()
    for n in (1, 3, 7):
        got = changes.latest_per_key(df.repartition(n), ["k"], [])
        picks.add(tuple(sorted((r.k, r.v) for r in got.collect())))
    assert len(picks) == 1


def test_latest_per_key_plan_limits_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    plan = changes.latest_per_key(df, ["k"], [F.col("v").desc()])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def _stored_history(spark, folder):
    # made up for the test: three commits over 50,000 ids in few files, so that a file fills more than one bitmap
    for commit, step in ((1, 1), (2, 3), (3, 7)):
        ids = spark.range(0, 50_000, step, 1).select(F.col("id").alias("submission_id"), F.lit(commit).alias("commit_number"),
                                                     F.concat(F.lit(f"text {commit} of "), "id").alias("remark"))
        ids.write.mode("append").parquet(str(folder))
    return spark.read.parquet(str(folder))


def test_snapshot_of_stored_rows_equals_the_plain_one(spark, tmp_path):
    h = _stored_history(spark, tmp_path / "h")
    placed = with_file_position(h)
    for as_of in (None, 2):
        mine, plain = changes.snapshot(placed, as_of=as_of), changes.snapshot(h, as_of=as_of)
        assert mine.columns == h.columns and sorted(mine.collect()) == sorted(plain.collect())
    some = spark.createDataFrame([(0,), (3,), (4,), (4,), (49_999,), (70_000,)], "submission_id long")
    only = {r.submission_id: r.commit_number for r in changes.snapshot(placed, only=some).collect()}
    assert only == {0: 3, 3: 2, 4: 1, 49_999: 1}


def test_snapshot_of_stored_rows_exchanges_no_other_columns(spark, tmp_path, capsys):
    changes.snapshot(with_file_position(_stored_history(spark, tmp_path / "h"))).explain("formatted")
    plan = capsys.readouterr().out
    exchanges = [part for part in plan.split("\n\n") if ") Exchange\n" in part]
    assert exchanges and not any("remark" in part for part in exchanges)


def test_small_reads_cut_stored_files_and_restore_the_setting(spark, tmp_path):
    h, setting = _stored_history(spark, tmp_path / "h"), "spark.sql.files.maxPartitionBytes"
    before, parts = spark.conf.get(setting), h.rdd.getNumPartitions()
    with small_reads(spark, "20k"):
        assert spark.read.parquet(str(tmp_path / "h")).rdd.getNumPartitions() > parts
    assert spark.conf.get(setting) == before


def test_wide_rows_are_dealt_to_many_tasks_and_the_settings_restored(spark):
    def plan():
        return spark.range(9).repartitionByRange("id")._jdf.queryExecution().executedPlan().toString()

    before = plan()
    with wide_rows(spark):
        assert ", 1000)" in plan()
    assert ", 1000)" not in before and ", 8)" in plan()
