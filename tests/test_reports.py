"""Stored reports, lineage, upserts and call results, against plain-Python counts of the same rows."""

import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.operators.changes import change_audit, changes_between
from quayside.operators.reports import LOCATION_KEYS, sort_report, submissions_by_location
from quayside.plans import calls as C
from quayside.plans import submission_queries as Q
from quayside.plans import submissions as S
from quayside.schemas import CURRENT_NAMES, SNAPSHOT_NAMES

FIXED = [c for c in SNAPSHOT_NAMES if c not in ("zip_token", "timestamp")]


def _rows(df):
    return sorted(map(str, df.collect()))


def _location_counts(rows):
    """The report as a list: rows with a state, counted per exact location, nulls first."""
    counts = Counter(tuple(r[k] for k in LOCATION_KEYS) for r in rows if r["state"] is not None)
    return sorted(((*k, n) for k, n in counts.items()), key=lambda r: [(v is not None, v or "") for v in r[:4]])


@pytest.fixture(scope="module")
def lake(spark, small_dir):
    """Both feeds ingested and the reports refreshed."""
    return Q.build_intraday(spark, small_dir, refresh=True)[0]


def test_location_report_keeps_exact_groups_in_order(spark):
    rows = [(1, "NJ", "Camden", "*8104", "***04"), (2, "NJ", "Camden", "*8104", "***04"), (3, "NJ", "camden", "*8104", "***04"),
            (4, "NJ", None, "*8104", "***04"), (5, "", "Camden", "", ""), (6, None, "Camden", "*8104", "***04"), (7, "AL", "B ", "", "")]
    current = spark.createDataFrame(rows, ["submission_id", *LOCATION_KEYS])
    report = [tuple(r) for r in sort_report(submissions_by_location(current)).collect()]
    assert report == _location_counts(current.collect())
    assert len(report) == 5 and report[0][0] == "" and ("NJ", "Camden", "*8104", "***04", 2) in report


def test_refreshed_reports_hold_the_current_table(spark, lake):
    current = S.current_snapshot(spark, lake)
    assert [tuple(r) for r in S.read_location_report(spark, lake).collect()] == _location_counts(current.collect())
    stored = spark.read.parquet(lake.submissions_all)
    assert set(stored.columns) == set(CURRENT_NAMES)
    assert _rows(stored.select(*CURRENT_NAMES)) == _rows(current.select(*CURRENT_NAMES))


def test_lineage_names_commit_key_day_and_file(spark, lake):
    history = S.history(spark, lake)
    rows = history.collect()
    for r in rows:
        assert r["_commit_time"].endswith(str(r["commit_number"]).rjust(9, "0"))
        assert (r["_record_key"], r["_partition_path"]) == (str(r["submission_id"]), r["submitted_on"])
        assert r["_commit_seqno"] == f"{r['_commit_time']}_{r['submission_id']}" and r["_file_name"].endswith(".parquet")
    begin = S.last_commit(spark, lake) // 2
    last = {}
    for r in sorted(rows, key=lambda r: r["commit_number"]):
        if r["commit_number"] > begin:
            last[r["submission_id"]] = r
    names = ["_commit_time", "_record_key", "_partition_path", "_file_name", "submission_id", "submission_status"]
    audit = change_audit(changes_between(history, begin))
    assert audit.columns == names
    assert sorted(tuple(r) for r in audit.collect()) == sorted(tuple(r[n] for n in names) for r in last.values())


def test_one_large_upsert_equals_file_by_file(spark, small_dir, lake):
    files_only = S.current_snapshot(spark, lake, as_of=S.last_commit(spark, lake) - 1)
    assert _rows(Q.upsert_after_march(spark, small_dir).select(*FIXED)) == _rows(files_only.select(*FIXED))


def test_call_results_are_written_per_kind_and_published(spark, small_dir):
    lake, sentiment = C._analysed_lake(spark, small_dir)
    key = ["customer_id", "claim_id", "session_id"]
    documents = C.read_channel_documents(spark, lake).collect()
    channels = sorted((d["session_id"], c["SpeakerLabel"]) for d in documents for c in d["channels"])
    assert channels and sorted(tuple(r) for r in sentiment.select("session_id", "speaker_label").collect()) == channels
    calls = {tuple(d[k] for k in key) for d in documents}
    by_channel = {
        "Sentiment": C.channel_sentiment(spark, small_dir), "KeyPhrases": C.channel_key_phrases(spark, small_dir),
        "Entities": C.channel_entities(spark, small_dir)}
    C.publish_results(spark, lake)
    for kind, expected in by_channel.items():
        published = spark.read.parquet(f"{lake.root}/reports/call_{kind}")
        assert published.schema == C.RESULT_SCHEMAS[kind]
        assert {tuple(r) for r in published.select(*key).distinct().collect()} <= calls
        same_calls = expected.where(F.col("session_id").isin([d["session_id"] for d in documents]))
        assert _rows(published.select(*same_calls.columns)) == _rows(same_calls)


def test_distinct_submissions_are_exact_in_small_groups_and_near_in_large_ones(spark, tmp_path):
    ids = spark.range(60_000).select(F.col("id").alias("submission_id"), F.lit("NJ").alias("state"))
    few = spark.createDataFrame([(i, None) for i in range(100)] + [(None, "ny"), (7, ""), (7, "")], "submission_id long, state string")
    ids.union(ids).union(few).write.parquet(str(tmp_path / "overnight_submissions.parquet"))
    got = {r[0]: r[1] for r in Q.distinct_submissions_by_state(spark, str(tmp_path)).collect()}
    assert got.pop("NJ") == pytest.approx(60_000, rel=0.05)
    assert got == {None: 100, "ny": 0, "": 1}
