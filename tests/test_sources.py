"""File readers on small made-up files."""

import json
import os

from pyspark.sql import functions as F

from quayside.functions.dates import stamp_ingest
from quayside.schemas import OVERNIGHT_FEED_SCHEMA
from quayside.sources.call_documents import read_call_metadata, read_call_metadata_files, read_transcript_files
from quayside.sources.csv_files import load_schema
from quayside.sources.xml_messages import ensure_columns, quarantined_messages, read_submission_elements, read_xml_files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_xml_files_keep_text_and_mark_broken_bodies(spark, tmp_path):
    # made-up messages; the second is cut off on purpose
    _write(str(tmp_path / "x" / "1_open.xml"), "<Submission><SubmissionID> 17 </SubmissionID><Zip>07302</Zip>"
                                               "<Company>A &amp; B</Company><Underwriter/></Submission>")
    _write(str(tmp_path / "x" / "2_open.xml"), "<Submission><SubmissionID>18</Submiss")
    df = read_xml_files(spark, str(tmp_path / "x"))
    good = df.filter(F.col("_corrupt_record").isNull()).collect()
    assert [(r.SubmissionID, r.Zip, r.Company, r.Underwriter, r.YearBuilt) for r in good] == \
        [("17", "07302", "A & B", "", None)]
    typed = ensure_columns(df.drop("YearBuilt"), {"YearBuilt": "int", "SubmissionID": "bigint"})
    assert dict(typed.dtypes)["YearBuilt"] == "int" and dict(typed.dtypes)["SubmissionID"] == "bigint"


def test_message_bodies_with_two_submissions(spark):
    body = ("<Submissions><Submission><SubmissionID>1</SubmissionID></Submission>"
            "<Submission><SubmissionID>2</SubmissionID><YearBuilt>1990</YearBuilt></Submission></Submissions>")
    msgs = spark.createDataFrame([(5, "intraday/submissions/5_x.xml", body)], "message_id long, source_file string, body string")
    rows = read_submission_elements(msgs, keep=("message_id",)).orderBy("element_index").collect()
    assert [(r.element_index, r.SubmissionID, r.YearBuilt) for r in rows] == [(0, "1", None), (1, "2", "1990")]


def test_one_root_element_with_comments_anywhere(spark):
    one = "<Submission><SubmissionID>1</SubmissionID></Submission>"  # made-up bodies
    good = [one, f"<?xml version='1.0'?>\n<!-- <a> -->{one}<!-- b -->\n", one.replace("1<", "1<!-- </Submission> --><"), f"<Submissions>{one}</Submissions >",
            "<Submission><SubmissionID><![CDATA[1]]></SubmissionID></Submission>"]
    empty = ["<Submissions/>", "<Submissions></Submissions>"]
    bad = [one + one, one + "x", "x" + one, one + "</File>", one + "</File><File>", one + "<Note/>", "<Note/>", "", None, one[:-3], f"{one}<Submissions>{one}</Submissions>"]
    messages = spark.createDataFrame(list(enumerate(good + empty + bad)), "message_id int, body string")
    rows = read_submission_elements(messages, keep=("message_id",)).collect()
    assert [(r.message_id, r.SubmissionID) for r in sorted(rows)] == [(i, "1") for i in range(len(good))]
    aside = {r.message_id for r in quarantined_messages(messages, keep=("message_id",)).collect()}
    assert aside == {*range(len(good) + len(empty), len(good + empty + bad))}


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_each_body_is_parsed_once(spark):
    messages = spark.range(1).select(F.col("id").alias("message_id"), F.concat(F.lit("<Submission/>"), F.col("id").cast("string")).alias("body"))
    for read in (read_submission_elements, quarantined_messages):
        assert _plan(read(messages, keep=("message_id",))).count("from_xml(") == 1


def test_only_messages_that_a_join_keeps_are_parsed(spark):
    messages = spark.range(9).select(F.col("id").alias("message_id"), F.col("id").cast("string").alias("body"))
    some = messages.join(spark.range(2).select(F.col("id").alias("message_id")), "message_id")
    plan = _plan(quarantined_messages(some, keep=("message_id",)))
    assert "Join" in plan and plan.index("from_xml(") < plan.index("Join") and "from_xml(" not in plan[plan.index("Join"):]


def test_call_metadata_files(spark, tmp_path):
    # made-up metadata documents: pretty-printed, quoted id, cut off
    _write(str(tmp_path / "m" / "s1.json"), '{\n  "CustomerId": 10,\n  "ClaimId": "20",\n  "RecordPath": "r/s1.wav"\n}\n')
    _write(str(tmp_path / "m" / "s2.json"), '{\n  "CustomerId": 11,\n  "Cl')
    calls = read_call_metadata(read_call_metadata_files(spark, str(tmp_path / "m"))).collect()
    assert [(c.session_id, c.customer_id, c.claim_id, c.record_path) for c in calls] == [("s1", 10, 20, "r/s1.wav")]


def test_transcript_files(spark, tmp_path):
    # made-up speech-to-text result
    doc = {"jobName": "s1", "status": "COMPLETED", "results": {
        "transcripts": [{"transcript": "Hi."}],
        "speaker_labels": {"speakers": 1, "segments": [{"items": [
            {"start_time": "0.1", "end_time": "0.2", "speaker_label": "spk_0"}]}]},
        "items": [{"type": "pronunciation", "start_time": "0.1", "end_time": "0.2", "alternatives": [{"content": "Hi"}]},
                  {"type": "punctuation", "alternatives": [{"content": "."}]}]}}
    _write(str(tmp_path / "t" / "s1.json"), json.dumps(doc, indent=2))
    t = read_transcript_files(spark, str(tmp_path / "t")).collect()
    assert t[0].session_id == "s1" and t[0].job_status == "COMPLETED"
    assert t[0].results.items[0].alternatives[0].content == "Hi"


def test_schema_from_json_and_ingest_stamp(spark):
    assert load_schema(OVERNIGHT_FEED_SCHEMA.json()) == OVERNIGHT_FEED_SCHEMA
    df = stamp_ingest(spark.range(3), at=1_700_000_000)
    assert {r.timestamp for r in df.collect()} == {1_700_000_000}
