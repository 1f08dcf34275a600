"""Speech-to-text results to words, speakers and channels.

Word assembly works inside each transcript's item array with higher-order functions, so
no shuffle is needed; only the speaker lookup (an equi-join on call and exact times) and
the per-call channel assembly exchange data, both keyed by call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.sources.call_documents import completed_transcripts


def transcript_summary(transcripts: DataFrame) -> DataFrame:
    """One row per completed call: declared speakers, item, word and segment counts, full text."""
    r = F.col("results")
    items = F.coalesce(r["items"], F.array())
    return completed_transcripts(transcripts).select(
        "session_id",
        r["speaker_labels"]["speakers"].alias("speakers"),
        F.size(items).cast("int").alias("item_count"),
        F.size(F.filter(items, lambda x: x["type"] == "pronunciation")).cast("int").alias("word_count"),
        F.size(F.coalesce(r["speaker_labels"]["segments"], F.array())).cast("int").alias("segment_count"),
        F.get(r["transcripts"], 0)["transcript"].alias("transcript"),
    )


def transcript_words(transcripts: DataFrame) -> DataFrame:
    """One row per pronunciation item: the first alternative, plus the next item's content
    when that item is punctuation. Marks before a word or a second mark in a row are lost.

    Columns: session_id, item_index (position in items), word, start_time, end_time.
    """
    items = F.coalesce(F.col("results.items"), F.array())
    paired = F.transform(items, lambda x, i: F.struct(i.alias("i"), x.alias("x"),
                                                      F.get(items, i + 1).alias("nx")))
    rows = completed_transcripts(transcripts).select("session_id", F.explode(paired).alias("p"))
    words = rows.filter(F.col("p.x.type") == "pronunciation")
    mark = F.when(F.col("p.nx.type") == "punctuation", F.get(F.col("p.nx.alternatives"), 0)["content"])
    word = F.concat(F.get(F.col("p.x.alternatives"), 0)["content"], F.coalesce(mark, F.lit("")))
    return words.select("session_id", F.col("p.i").cast("int").alias("item_index"), word.alias("word"),
                        F.col("p.x.start_time").alias("start_time"), F.col("p.x.end_time").alias("end_time"))


def segment_labels(transcripts: DataFrame) -> DataFrame:
    """The speaker of each (call, start, end) time pair: the first segment item, in segment
    then item order, with exactly those times. Reduced map-side per time pair."""
    segs = completed_transcripts(transcripts).select(
        "session_id", F.posexplode(F.coalesce(F.col("results.speaker_labels.segments"), F.array())).alias("sp", "s"))
    its = segs.select("session_id", "sp", F.posexplode(F.coalesce(F.col("s.items"), F.array())).alias("ip", "it"))
    flat = its.select("session_id", F.col("it.start_time").alias("start_time"), F.col("it.end_time").alias("end_time"),
                      F.struct("sp", "ip").alias("_o"), F.col("it.speaker_label").alias("speaker_label"))
    return flat.groupBy("session_id", "start_time", "end_time").agg(
        F.min_by("speaker_label", "_o").alias("speaker_label"))


def word_speakers(transcripts: DataFrame) -> DataFrame:
    """Words labelled by exact (text-equal) time match with a segment item; others dropped."""
    words = transcript_words(transcripts)
    labels = segment_labels(transcripts)
    return words.join(labels, ["session_id", "start_time", "end_time"], "inner").select(
        "session_id", "item_index", "word", "speaker_label")


def speaker_text(transcripts: DataFrame) -> DataFrame:
    """One row per call and declared speaker i: ``Speaker_i`` and the words labelled
    ``spk_i`` in item order, joined by single spaces and trimmed ("" when silent)."""
    labelled = word_speakers(transcripts).withColumn(
        "spk", F.regexp_extract("speaker_label", r"^spk_([0-9]+)$", 1))
    labelled = labelled.filter(F.col("spk") != "").withColumn("spk", F.col("spk").cast("int"))
    texts = labelled.groupBy("session_id", "spk").agg(
        F.array_sort(F.collect_list(F.struct("item_index", "word"))).alias("_w"))
    texts = texts.select("session_id", "spk", F.trim(F.array_join(F.transform("_w", lambda x: x["word"]), " ")).alias("text"))
    declared = completed_transcripts(transcripts).select(
        "session_id", F.coalesce(F.col("results.speaker_labels.speakers"), F.lit(0)).alias("n"))
    slots = declared.filter(F.col("n") > 0).select("session_id", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("spk"))
    joined = slots.join(texts, ["session_id", "spk"], "left")
    return joined.select("session_id", "spk", F.concat(F.lit("Speaker_"), F.col("spk")).alias("speaker_label"),
                         F.coalesce(F.col("text"), F.lit("")).alias("text"))


def channel_rows(transcripts: DataFrame) -> DataFrame:
    """One row per call and channel: channel_index 0 is ``All`` (the first full transcript,
    as given), then ``Speaker_i`` at index i + 1."""
    whole = completed_transcripts(transcripts).select(
        "session_id", F.lit(0).alias("channel_index"), F.lit("All").alias("speaker_label"),
        F.coalesce(F.get(F.col("results.transcripts"), 0)["transcript"], F.lit("")).alias("text"))
    speakers = speaker_text(transcripts).select("session_id", (F.col("spk") + 1).alias("channel_index"),
                                                "speaker_label", "text")
    return whole.unionByName(speakers).withColumn("channel_index", F.col("channel_index").cast("int"))


def build_channels(transcripts: DataFrame) -> DataFrame:
    """One channels document per call: an array of (SpeakerLabel, Text), All first, then
    speakers by number."""
    rows = channel_rows(transcripts)
    doc = rows.groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.struct("channel_index", "speaker_label", "text"))).alias("_c"))
    return doc.select("session_id", F.transform("_c", lambda c: F.struct(
        c["speaker_label"].alias("SpeakerLabel"), c["text"].alias("Text"))).alias("channels"))


def flatten_channels(documents: DataFrame) -> DataFrame:
    """Channels documents back to one row per call and channel, with its index."""
    return documents.select(*[c for c in documents.columns if c != "channels"],
                            F.posexplode("channels").alias("channel_index", "_c")).select(
        *[c for c in documents.columns if c != "channels"], F.col("channel_index").cast("int"),
        F.col("_c.SpeakerLabel").alias("speaker_label"), F.col("_c.Text").alias("text"))
