"""Queries without expected SQL, checked against laws and a brute-force model on small tables."""

import datetime as dt
import os
import re
import xml.etree.ElementTree as ET
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.operators import changes
from quayside.plans import calls as C
from quayside.plans import submission_queries as Q
from quayside.plans import submissions as S
from quayside.sources.landing import read_table

DATA = ["submission_id", "submitted_on", "submission_status", "underwriter", "organization", "street", "city",
        "state", "year_built", "building_value", "claim_amount", "masked_zip_4_chars", "masked_zip_2_chars"]


def _pad(z):
    return z.rjust(5, "0") if z is not None and re.fullmatch(r"[0-9]{1,4}", z) else z


def _mask(z, keep):
    if z is None or re.fullmatch(r"[\x00-\x20]*", z):
        return ""
    return "*" * (5 - keep) + z[-keep:]


def _us_day(v):
    if v is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", v):
        return None
    m, d, y = (int(x) for x in v.split("/"))
    try:
        return dt.date(y, m, d).strftime("%Y/%m/%d")
    except ValueError:
        return None


def _int(v):
    return int(v) if v is not None and re.fullmatch(r"[+-]?[0-9]+", v.strip()) else None


def _updates(messages):
    """Plain-Python parse of every Submission element of well-formed bodies."""
    out = []
    for m in messages:
        try:
            root = ET.fromstring(m.body.encode("utf-8"))
        except ET.ParseError:
            continue
        elements = [root] if root.tag == "Submission" else root.findall("Submission")
        for i, el in enumerate(elements):
            def text(tag):
                node = el.find(tag)
                return None if node is None else (node.text or "").strip()
            zip_code = _pad(text("Zip"))
            out.append({"zip": zip_code,
                "key": (m.arrived_at, m.source_file, i), "submission_id": _int(text("SubmissionID")),
                "submitted_on": _us_day(text("SubmissionDate")), "submission_status": text("SubmissionStatus"),
                "underwriter": text("Underwriter"), "organization": text("Company"), "street": text("Street"),
                "city": text("City"), "state": text("State"), "year_built": _int(text("YearBuilt")),
                "building_value": _int(text("BuildingValue")), "masked_zip_4_chars": _mask(zip_code, 4),
                "masked_zip_2_chars": _mask(zip_code, 2)})
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_intraday_ingest_matches_a_sequential_model(spark, data_root, folder):
    small_dir = os.path.join(data_root, folder)
    base = {r.submission_id: r.asDict() for r in Q.overnight_current(spark, small_dir).select(*DATA).collect()}
    latest = {}
    for u in sorted(_updates(read_table(spark, small_dir, "intraday_messages").collect()), key=lambda u: u["key"]):
        if u["submission_id"] is not None:
            latest[u["submission_id"]] = u
    expected = dict(base)
    for sid, u in latest.items():
        if sid in expected:
            row = dict(expected[sid])
            row.update({k: u[k] for k in DATA if k not in ("submission_id", "claim_amount")})
            expected[sid] = row
    got = {r.submission_id: r.asDict() for r in Q.intraday_current(spark, small_dir).select(*DATA).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_intraday_ignore_nulls_matches_a_sequential_model(spark, data_root, folder):
    small_dir = os.path.join(data_root, folder)
    base = {r.submission_id: r.asDict() for r in Q.overnight_current(spark, small_dir).select(*DATA).collect()}
    latest = {}
    for u in sorted(_updates(read_table(spark, small_dir, "intraday_messages").collect()), key=lambda u: u["key"]):
        if u["submission_id"] is not None:
            latest[u["submission_id"]] = u
    expected = dict(base)
    masks = ("masked_zip_4_chars", "masked_zip_2_chars")
    for sid, u in latest.items():
        if sid in expected:
            row = dict(expected[sid])
            for k in DATA:
                if k in ("submission_id", "claim_amount"):
                    continue
                if k in masks:
                    if u["zip"] is not None:
                        row[k] = u[k]
                elif u[k] is not None:
                    row[k] = u[k]
            expected[sid] = row
    got = {r.submission_id: r.asDict() for r in
           Q.intraday_current_ignoring_nulls(spark, small_dir).select(*DATA).collect()}
    assert got == expected


def test_incremental_export_upserted_on_the_old_snapshot_gives_the_new_one(spark, small_dir):
    lake = Q.build_overnight(spark, small_dir)
    h = S.history(spark, lake)
    last = S.last_commit(spark, lake)
    begin = last // 2
    old = changes.snapshot(h, as_of=begin).select(*DATA)
    since = changes.changes_between(h, begin).select(*DATA)
    rebuilt = changes.upsert(old, since, order_by=[])
    assert sorted(rebuilt.collect()) == sorted(changes.snapshot(h).select(*DATA).collect())
    assert changes.changes_between(h, last).count() == 0


def test_initial_load_keeps_every_row_of_the_first_file(spark, small_dir):
    feed = read_table(spark, small_dir, "overnight_submissions")
    first = feed.groupBy("source_file").agg(F.min("file_arrived_at").alias("t")).orderBy("t", "source_file").first()[0]
    assert Q.initial_load(spark, small_dir).count() == feed.filter(F.col("source_file") == first).count()


def test_detokenized_zip_masks_back_to_the_stored_mask(spark, small_dir):
    rows = Q.detokenized_current(spark, small_dir).collect()
    assert rows and all(_mask(r.zip, 4) == r.masked_zip_4_chars for r in rows)


def test_token_map_holds_every_raw_zip(spark, small_dir):
    got = Counter((r.feed, r.zip) for r in Q.token_map_rows(spark, small_dir).collect())
    overnight = Counter(("overnight", _pad(r.zip)) for r in read_table(spark, small_dir, "overnight_submissions").collect())
    intraday = Counter(("intraday", _pad(e.Zip)) for e in Q.intraday_elements(spark, small_dir).collect())
    assert got == overnight + intraday


def test_keyed_tokens_repeat_and_differ(spark, small_dir):
    a = {(r.source_file, r.line): r.zip_token for r in Q.keyed_zip_tokens(spark, small_dir, secret="s1").collect()}
    b = {(r.source_file, r.line): r.zip_token for r in Q.keyed_zip_tokens(spark, small_dir, secret="s1").collect()}
    c = {(r.source_file, r.line): r.zip_token for r in Q.keyed_zip_tokens(spark, small_dir, secret="s2").collect()}
    assert a == b and len(set(a.values())) == len(a)
    assert not set(a.values()) & set(c.values())


def test_key_phrases_and_entities_slice_back_to_channel_text(spark, small_dir):
    texts = {(r.session_id, r.speaker_label): r.text for r in
             C._channels(spark, small_dir).select("session_id", "speaker_label", "text").collect()}
    phrases = C.channel_key_phrases(spark, small_dir).collect()
    assert phrases
    for p in phrases:
        assert texts[(p.session_id, p.speaker_label)][p.begin_offset:p.end_offset] == p.text
        assert 0 < p.score <= 1
    for e in C.channel_entities(spark, small_dir).collect():
        assert texts[(e.session_id, e.speaker_label)][e.begin_offset:e.end_offset] == e.text


def test_load_test_report_counts_every_generated_submission(spark, small_dir):
    from quayside.plans import synthetic as G
    n = round(G.scale_of(spark, small_dir) * G.SUBMISSIONS_PER_SCALE)
    report = G.load_test_report(spark, small_dir)
    assert report.agg(F.sum("submissions_count")).first()[0] == n


def _iso_day(v):
    text = re.sub(r"\.[0-9]{1,9}$", "", v) if v is not None else None
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").strftime("%Y/%m/%d")
    except ValueError:
        return None


def test_status_timeline_ends_at_the_current_status(spark, small_dir):
    from pyspark.sql import Window
    timeline = Q.status_timeline(spark, small_dir)
    last = timeline.withColumn("_r", F.row_number().over(
        Window.partitionBy("submission_id").orderBy(F.col("commit_number").desc()))).filter("_r = 1")
    current = Q.intraday_current(spark, small_dir).select("submission_id", F.col("submission_status").alias("now"))
    joined = last.join(current, "submission_id", "full")
    assert joined.filter(~F.col("submission_status").eqNullSafe(F.col("now"))).count() == 0
    assert timeline.filter(F.col("submission_status").eqNullSafe(F.col("previous_status"))).count() == 0
