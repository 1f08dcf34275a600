"""Ingesting again: further files, corrected files, and messages after a batch that changed nothing."""

import datetime as dt

from pyspark.sql import functions as F

from quayside.functions.dates import utc_format
from quayside.plans import submissions as S
from quayside.plans.lake import Lake
from quayside.sources.call_documents import read_call_metadata
from quayside.sources.xml_messages import quarantined_messages, read_submission_elements


def _feed(spark, small_dir, ids, status, name, day):
    """Rows made up for the test from one stored row: new ids, status and file."""
    row = spark.read.parquet(f"{small_dir}/overnight_submissions.parquet").limit(1).drop("submission_id")
    return (row.crossJoin(spark.createDataFrame([(i,) for i in ids], "submission_id long"))
            .withColumn("submission_status", F.lit(status)).withColumn("source_file", F.lit(name))
            .withColumn("file_arrived_at", F.lit(dt.datetime(2024, 1, day))))


def _message(spark, number, submission_id, status):
    body = f"<Submission><SubmissionID>{submission_id}</SubmissionID><SubmissionStatus>{status}</SubmissionStatus></Submission>"
    return spark.createDataFrame([(number, f"intraday/submissions/{number}_{status}.xml", dt.datetime(2024, 2, number), body)],
                                 "message_id long, source_file string, arrived_at timestamp, body string")


def _statuses(spark, lake):
    return {r[0]: r[1] for r in S.current_snapshot(spark, lake).select("submission_id", "submission_status").collect()}


def test_later_runs_load_in_full(spark, small_dir, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    first = _feed(spark, small_dir, [1, 2], "open", "a.csv", 1)
    S.ingest_overnight(spark, first, lake)
    S.refresh_reports(spark, lake)
    S.ingest_overnight(spark, _feed(spark, small_dir, [2, 3, 4], "wip", "b.csv", 2), lake)
    assert _statuses(spark, lake) == {1: "open", 2: "wip", 3: "wip", 4: "wip"}
    S.ingest_overnight(spark, _feed(spark, small_dir, [1, 5], "bound", "a.csv", 3), lake)  # corrected and sent again
    assert _statuses(spark, lake) == {1: "bound", 2: "wip", 3: "wip", 4: "wip", 5: "bound"}
    commits = S.last_commit(spark, lake)
    S.ingest_overnight(spark, first, lake)  # a retry
    assert S.last_commit(spark, lake) == commits and _statuses(spark, lake)[1] == "bound"

    S.ingest_intraday(spark, _message(spark, 1, 99, "quoted"), lake)  # unknown: changes nothing
    S.ingest_intraday(spark, _message(spark, 2, 3, "quoted"), lake)
    assert _statuses(spark, lake)[3] == "quoted"


def test_text_after_a_document_is_malformed(spark):
    good = '{"CustomerId": 1, "ClaimId": 2}'
    bodies = [good, good + " x", good + good, good.replace('"', "'"), good + "\n"]  # damaged for the test
    files = spark.createDataFrame([(f"{i}.json", b) for i, b in enumerate(bodies)], "file_name string, body string")
    assert {r["session_id"] for r in read_call_metadata(files).collect()} == {"0", "4"}
    messages = _message(spark, 1, 7, "wip")
    damaged = messages.withColumn("body", F.concat("body", F.lit(" x")))
    assert read_submission_elements(messages).count() == 1 and quarantined_messages(damaged).count() == 1


def test_utc_text_around_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        at = spark.range(1).select(utc_format(F.timestamp_seconds(F.lit(1583634600)), "MM_dd_yyyy__HH_mm_ss")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert at == "03_08_2020__02_30_00"


def test_staged_rows_become_commits_without_another_shuffle(spark, small_dir, tmp_path):
    lake = Lake(str(tmp_path))
    feed = _feed(spark, small_dir, [1, 2, 3], "open", "a.csv", 1).unionByName(_feed(spark, small_dir, [2, 3], "wip", "a.csv", 1))
    S.ingest_overnight(spark, feed.unionByName(_feed(spark, small_dir, [1], "wip", "b.csv", 2)), lake)
    staged = spark.read.parquet(lake.staged(S.OVERNIGHT)).drop("staging")
    assert (staged.count(), S.history(spark, lake).count()) == (6, 4)
    commits = S.overnight_commits(staged)
    assert commits.count() == 4
    assert "Exchange" not in commits._jdf.queryExecution().executedPlan().toString()
    again = S.overnight_commits(staged.drop(S.KEPT)).select("submission_id", "commit_number", "submission_status")
    assert again.exceptAll(S.history(spark, lake).select(again.columns)).isEmpty()
