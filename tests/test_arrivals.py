"""Files and messages applied in order of arrival, against a plain replay of one arrival after another."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.plans import submissions as S
from quayside.plans.arrivals import apply_arrivals, current_with_replays
from quayside.plans.lake import Lake
from quayside.sources.landing import read_table
from quayside.sources.xml_messages import read_submission_elements

COLUMNS = ["submission_id", "submission_status", "underwriter", "organization", "claim_amount", "replayed_message_id"]
MIDDLE = dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc)


def replay(feed, messages):
    """Every arrival in turn: files replace rows, messages patch known ones and are held for the rest."""
    events = [((r.file_arrived_at, 0, r.source_file, 0), r) for r in feed.collect()]
    events += [((r.arrived_at, 1, r.source_file, r.element_index), r) for r in S.conform_intraday(read_submission_elements(messages)).collect()]
    table, held, replayed = {}, {}, {}
    for (_, is_message, _, _), r in sorted(events, key=lambda e: e[0]):
        key = r.submission_id
        if is_message and key in table:
            table[key] |= {c: r[c] for c in COLUMNS[1:4]}
        elif is_message:
            held[key] = r
        else:
            new = key not in table
            table[key] = {"submission_status": r.submission_status, "underwriter": r.underwriter or "", "organization": r.organization, "claim_amount": r.claim_amount}
            if new and key in held:
                table[key] |= {c: held[key][c] for c in COLUMNS[1:4]}
                replayed[key] = held[key].message_id
    return {(k, *row.values(), replayed.get(k)) for k, row in table.items()}


@pytest.mark.parametrize("cut", [None, MIDDLE])
def test_equals_a_replay_in_any_number_of_runs(spark, small_dir, tmp_path, cut):
    feed = read_table(spark, small_dir, "overnight_submissions").dropDuplicates(["source_file", "submission_id"]).cache()
    messages = read_table(spark, small_dir, "intraday_messages")
    lake = Lake(str(tmp_path / "lake"))
    if cut:
        apply_arrivals(spark, feed.where(F.col("file_arrived_at") < F.lit(cut)), messages.where(F.col("arrived_at") < F.lit(cut)), lake)
    apply_arrivals(spark, feed, messages, lake)
    expected = replay(feed, messages)
    assert {tuple(r) for r in current_with_replays(spark, lake).select(*COLUMNS).collect()} == expected
    assert any(row[-1] for row in expected)
    apply_arrivals(spark, feed, messages, lake)  # a repeated run finds nothing new
    assert {tuple(r) for r in current_with_replays(spark, lake).select(*COLUMNS).collect()} == expected
