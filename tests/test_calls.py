"""Transcript assembly and text analysis on made-up calls."""
from quayside.operators import transcripts as TR
from quayside.schemas import TRANSCRIPT_RESULTS


def _item(kind, content, start=None, end=None):
    return {"type": kind, "start_time": start, "end_time": end, "alternatives": [{"content": content}]}


def _transcripts(spark, items, segments, speakers, text="Hi! there"):
    results = {"transcripts": [{"transcript": text}],
               "speaker_labels": {"speakers": speakers, "segments": [{"items": s} for s in segments]},
               "items": items}
    return spark.createDataFrame([("call-1", "COMPLETED", results)],
                                 f"session_id string, job_status string, results {TRANSCRIPT_RESULTS.simpleString()}")


def test_words_take_the_next_mark_only(spark):
    # made-up transcript items: Hi ! ? there
    items = [_item("pronunciation", "Hi", "0.10", "0.20"), _item("punctuation", "!"), _item("punctuation", "?"),
             _item("pronunciation", "there", "0.30", "0.40")]
    t = _transcripts(spark, items, [], 1)
    words = [(r.item_index, r.word) for r in TR.transcript_words(t).orderBy("item_index").collect()]
    assert words == [(0, "Hi!"), (3, "there")]


def test_first_matching_segment_wins_and_unmatched_words_drop(spark):
    items = [_item("pronunciation", "a", "1.00", "1.10"), _item("pronunciation", "b", "2.00", "2.10")]
    segs = [[{"start_time": "1.00", "end_time": "1.10", "speaker_label": "spk_1"}],
            [{"start_time": "1.00", "end_time": "1.10", "speaker_label": "spk_0"}]]
    t = _transcripts(spark, items, segs, 2)
    got = [(r.word, r.speaker_label) for r in TR.word_speakers(t).collect()]
    assert got == [("a", "spk_1")]


def test_silent_speaker_gets_empty_text_and_channels_are_ordered(spark):
    items = [_item("pronunciation", "hello", "1.0", "1.1"), _item("pronunciation", "bye", "2.0", "2.1")]
    segs = [[{"start_time": "1.0", "end_time": "1.1", "speaker_label": "spk_0"},
             {"start_time": "2.0", "end_time": "2.1", "speaker_label": "spk_2"}]]
    t = _transcripts(spark, items, segs, 3, text='he said "hi"\nthen left')
    doc = TR.build_channels(t).first()["channels"]
    assert [(c.SpeakerLabel, c.Text) for c in doc] == [("All", 'he said "hi"\nthen left'), ("Speaker_0", "hello"),
                                                      ("Speaker_1", ""), ("Speaker_2", "bye")]


def test_zero_speakers_gives_only_the_whole_channel(spark):
    t = _transcripts(spark, [_item("pronunciation", "x", "1", "2")], [], 0)
    doc = TR.build_channels(t).first()["channels"]
    assert [c.SpeakerLabel for c in doc] == ["All"]
