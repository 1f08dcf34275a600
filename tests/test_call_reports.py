"""Call progress on made-up calls, and the claim report's totals."""
import datetime as dt

from pyspark.sql import functions as F

from quayside.plans import call_reports as R
from quayside.plans.calls import analysable_calls
from quayside.sources.landing import read_table


def at(hour, minute=0):
    return dt.datetime(2026, 2, 1, hour, minute, tzinfo=dt.timezone.utc)


def test_progress_by_a_moment(spark):
    # made-up metadata: supported, unsupported and cut-off documents
    body = '{"CustomerId": 1, "ClaimId": 2, "RecordPath": "r/%s"}'
    calls = [("a.json", at(1), body % "a.wav"), ("b.json", at(1), body % "b.ogg"), ("c.json", at(1), '{"Cust'), ("d.json", at(2), body % "d.mp3"),
             ("e.json", at(3), body % "e.mp3"), ("e.json", at(3), body % "e.mp3"), ("late.json", at(9), body % "f.wav")]
    metadata = spark.createDataFrame(calls, "file_name string, arrived_at timestamp, body string")
    transcripts = spark.createDataFrame([("a", "COMPLETED", at(1, 30), "text"), ("d", "FAILED", at(4), None), ("x", "COMPLETED", at(4), "text")],
                                        "session_id string, job_status string, completed_at timestamp, results string")
    found = {r.session_id: (r.stage, r.seconds) for r in R.progress(metadata, transcripts, at(3, 30)).collect()}
    assert found == {"a": ("transcribed", 1800), "b": ("unsupported", None), "c": ("malformed", None), "d": ("waiting", 5400), "e": ("waiting", 1800)}
    later = {r.session_id: r.stage for r in R.progress(metadata, transcripts, at(10)).collect()}
    assert later == {"a": "transcribed", "b": "unsupported", "c": "malformed", "d": "failed", "e": "waiting", "late": "waiting"}


def test_claim_report_counts_every_call(spark, small_dir):
    metadata, transcripts, lexicon = (read_table(spark, small_dir, t) for t in ("call_metadata", "transcripts", "sentiment_words"))
    claims = [r[0] for r in analysable_calls(metadata, transcripts).select("claim_id").distinct().collect()]
    current = spark.createDataFrame([(claims[0], "open", "", "Some Company")], "submission_id long, submission_status string, underwriter string, organization string")
    report = R.claim_report(metadata, transcripts, lexicon, current)
    rows = report.collect()
    assert sorted(r.claim_id for r in rows) == sorted(claims)
    assert sum(r.calls for r in rows) == analysable_calls(metadata, transcripts).count()
    assert all(r.calls == r.positive_calls + r.negative_calls + r.neutral_calls + r.mixed_calls for r in rows)
    assert [r.organization for r in report.where(F.col("has_submission")).collect()] == ["Some Company"]
