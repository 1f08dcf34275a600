"""Call jobs: validate metadata, assemble channels and analyse them, keyed by call.

A call is keyed by (customer_id, claim_id, session_id). Metadata files and transcripts
share the session id (the metadata file's stem), so calls are an equi-join of the two.
Results are written as headed CSV per kind, carrying the call key as columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators import text as TX
from quayside.operators import transcripts as TR
from quayside.operators.recordings import supported_recordings
from quayside.plans.lake import Lake
from quayside.schemas import CALL_KEY, CHANNEL_STRUCT
from quayside.sources.call_documents import (completed_transcripts, quarantined_metadata,
                                             read_call_metadata)
from quayside.sources.csv_files import read_csv, write_csv
from quayside.sources.landing import read_table
from quayside.workspace import new_lake

KINDS = ["Sentiment", "KeyPhrases", "Entities"]

SENTIMENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("customer_id", T.LongType()), ("claim_id", T.LongType()), ("session_id", T.StringType()),
    ("speaker_label", T.StringType()), ("sentiment", T.StringType()), ("positive_score", T.DoubleType()),
    ("negative_score", T.DoubleType()), ("neutral_score", T.DoubleType()), ("mixed_score", T.DoubleType())]])
KEY_PHRASE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("customer_id", T.LongType()), ("claim_id", T.LongType()), ("session_id", T.StringType()),
    ("speaker_label", T.StringType()), ("text", T.StringType()), ("score", T.DoubleType()),
    ("begin_offset", T.IntegerType()), ("end_offset", T.IntegerType())]])
ENTITY_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("customer_id", T.LongType()), ("claim_id", T.LongType()), ("session_id", T.StringType()),
    ("speaker_label", T.StringType()), ("score", T.DoubleType()), ("text", T.StringType()),
    ("type", T.StringType()), ("begin_offset", T.IntegerType()), ("end_offset", T.IntegerType())]])
RESULT_SCHEMAS = {"Sentiment": SENTIMENT_SCHEMA, "KeyPhrases": KEY_PHRASE_SCHEMA, "Entities": ENTITY_SCHEMA}


def analysable_calls(metadata: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Validated calls with a supported recording and a completed transcript."""
    calls = supported_recordings(read_call_metadata(metadata)).select(*CALL_KEY)
    return calls.join(completed_transcripts(transcripts), "session_id", "inner")


def call_channels(calls: DataFrame) -> DataFrame:
    """Channel rows of analysable calls, carrying the call key."""
    keys = calls.select(*CALL_KEY)
    return TR.channel_rows(calls.drop("customer_id", "claim_id")).join(keys, "session_id")


def analyze_calls(spark: SparkSession, metadata: DataFrame, transcripts: DataFrame, lexicon: DataFrame,
                  stopwords: DataFrame, terms: DataFrame, lake: Lake) -> DataFrame:
    """Quarantine bad metadata, build and write channels documents, write sentiment, key
    phrases and entities as CSV per kind. Returns the sentiment rows."""
    quarantined_metadata(metadata).write.mode("overwrite").parquet(lake.quarantine("calls"))
    calls = analysable_calls(metadata, transcripts)
    channels = call_channels(calls)
    docs = channels.groupBy(*CALL_KEY).agg(
        F.array_sort(F.collect_list(F.struct("channel_index", "speaker_label", "text"))).alias("_c"))
    docs = docs.select(*CALL_KEY, F.transform("_c", lambda c: F.struct(
        c["speaker_label"].alias("SpeakerLabel"), c["text"].alias("Text"))).alias("channels"))
    docs.write.mode("overwrite").json(lake.calls("channels"))
    # The three analyses read the stored documents, so channels are assembled only once.
    channels = TR.flatten_channels(read_channel_documents(spark, lake))
    keys = [*CALL_KEY, "speaker_label"]
    write_csv(TX.sentiment(channels, lexicon, keys), lake.calls("Sentiment"), mode="overwrite")
    write_csv(TX.key_phrases(channels, stopwords, keys), lake.calls("KeyPhrases"), mode="overwrite")
    write_csv(TX.entities(channels, terms, keys), lake.calls("Entities"), mode="overwrite")
    return read_results(spark, lake, "Sentiment")


def read_results(spark: SparkSession, lake: Lake, kind: str) -> DataFrame:
    return read_csv(spark, lake.calls(kind), RESULT_SCHEMAS[kind])


def read_channel_documents(spark: SparkSession, lake: Lake) -> DataFrame:
    schema = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("claim_id", T.LongType()),
                           T.StructField("session_id", T.StringType()),
                           T.StructField("channels", T.ArrayType(CHANNEL_STRUCT))])
    return spark.read.schema(schema).json(lake.calls("channels"))


def publish_results(spark: SparkSession, lake: Lake) -> None:
    """Convert the three written result kinds from CSV to typed Parquet in the reporting
    zone, replacing what was published before."""
    for kind in KINDS:
        read_results(spark, lake, kind).write.mode("overwrite").parquet(f"{lake.root}/reports/call_{kind}")


# ---------------------------------------------------------------- queries

def _tables(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "call_metadata"), read_table(spark, tables_dir, "transcripts"))


def call_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One validated row per call metadata file."""
    return read_call_metadata(read_table(spark, tables_dir, "call_metadata"))


def recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls whose recording has a supported media format, with that format."""
    calls = read_call_metadata(read_table(spark, tables_dir, "call_metadata"))
    return supported_recordings(calls).select("session_id", "customer_id", "claim_id", "record_path", "media_format")


def transcript_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per completed transcript."""
    return TR.transcript_summary(read_table(spark, tables_dir, "transcripts"))


def words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcript words with trailing punctuation and times."""
    return TR.transcript_words(read_table(spark, tables_dir, "transcripts"))


def labelled_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcript words labelled with their speaker by exact time match."""
    return TR.word_speakers(read_table(spark, tables_dir, "transcripts"))


def speaker_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each declared speaker's words joined into one text per call."""
    return TR.speaker_text(read_table(spark, tables_dir, "transcripts")).select("session_id", "speaker_label", "text")


def channel_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One channels document per completed call, also written as JSON lines."""
    docs = TR.build_channels(read_table(spark, tables_dir, "transcripts"))
    lake = Lake(new_lake(spark))
    docs.write.mode("overwrite").json(lake.calls("channels"))
    return spark.read.schema(docs.schema).json(lake.calls("channels"))


def _channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.channel_rows(read_table(spark, tables_dir, "transcripts"))


def channel_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon sentiment of every channel of every completed transcript."""
    lex = read_table(spark, tables_dir, "sentiment_words")
    return TX.sentiment(_channels(spark, tables_dir), lex)


def channel_key_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key phrases of every channel of every completed transcript."""
    stops = read_table(spark, tables_dir, "stop_words")
    return TX.key_phrases(_channels(spark, tables_dir), stops).select(
        "session_id", "speaker_label", "text", "score", "begin_offset", "end_offset")


def channel_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities of every channel of every completed transcript."""
    terms = read_table(spark, tables_dir, "entity_terms")
    return TX.entities(_channels(spark, tables_dir), terms)


def _analysed_lake(spark: SparkSession, tables_dir: str) -> tuple[Lake, DataFrame]:
    lake = Lake(new_lake(spark))
    md, tr = _tables(spark, tables_dir)
    sent = analyze_calls(spark, md, tr, read_table(spark, tables_dir, "sentiment_words"),
                         read_table(spark, tables_dir, "stop_words"), read_table(spark, tables_dir, "entity_terms"),
                         lake)
    return lake, sent


def call_text_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels, sentiment, key phrases and entities of every analysable call; returns sentiment."""
    _, sent = _analysed_lake(spark, tables_dir)
    return sent


def written_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows written per kind and call, counted from the written folders."""
    lake, _ = _analysed_lake(spark, tables_dir)
    parts = [read_results(spark, lake, k).groupBy(*CALL_KEY).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(k).alias("kind"), *CALL_KEY, "rows") for k in KINDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def published_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity results converted from CSV to typed Parquet in the reporting zone."""
    lake, _ = _analysed_lake(spark, tables_dir)
    publish_results(spark, lake)
    return spark.read.parquet(f"{lake.root}/reports/call_Entities")


def flattened_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written channels documents read back as one row per call and channel."""
    lake, _ = _analysed_lake(spark, tables_dir)
    return TR.flatten_channels(read_channel_documents(spark, lake))


# ---------------------------------------------------------------- expected-result SQL (DuckDB dialect)

CALL_METADATA_SQL = """
SELECT DISTINCT regexp_replace(file_name, '\\.json$', '') AS session_id,
  TRY_CAST(json_extract_string(body, '$.CustomerId') AS BIGINT) AS customer_id,
  TRY_CAST(json_extract_string(body, '$.ClaimId') AS BIGINT) AS claim_id,
  json_extract_string(body, '$.RecordPath') AS record_path
FROM call_metadata
WHERE json_valid(body) AND customer_id IS NOT NULL AND claim_id IS NOT NULL"""

SUPPORTED_RECORDINGS_SQL = """
WITH m AS (""" + CALL_METADATA_SQL + """),
s AS (SELECT *, regexp_extract(record_path, '[^/]*$') AS seg FROM m)
SELECT session_id, customer_id, claim_id, record_path,
       CASE WHEN contains(seg, '.') THEN regexp_extract(seg, '[^.]*$') END AS media_format
FROM s
WHERE record_path IS NOT NULL AND media_format IN ('mp3', 'mp4', 'wav', 'flac')"""

TRANSCRIPT_SUMMARY_SQL = """
SELECT session_id, results.speaker_labels.speakers AS speakers,
  CAST(len(coalesce(results.items, [])) AS INTEGER) AS item_count,
  CAST(len(list_filter(coalesce(results.items, []), lambda x: x.type = 'pronunciation')) AS INTEGER) AS word_count,
  CAST(len(coalesce(results.speaker_labels.segments, [])) AS INTEGER) AS segment_count,
  results.transcripts[1].transcript AS transcript
FROM transcripts WHERE job_status = 'COMPLETED' AND results IS NOT NULL"""

TRANSCRIPT_WORDS_SQL = """
WITH t AS (
  SELECT session_id, results.items AS items FROM transcripts
  WHERE job_status = 'COMPLETED' AND results IS NOT NULL),
i AS (SELECT session_id, items, generate_subscripts(items, 1) AS k FROM t)
SELECT session_id, CAST(k - 1 AS INTEGER) AS item_index,
  items[k].alternatives[1].content ||
    coalesce(CASE WHEN items[k + 1].type = 'punctuation' THEN items[k + 1].alternatives[1].content END, '') AS word,
  items[k].start_time AS start_time, items[k].end_time AS end_time
FROM i WHERE items[k].type = 'pronunciation'"""

WORD_SPEAKERS_SQL = """
WITH w AS (""" + TRANSCRIPT_WORDS_SQL + """),
t AS (SELECT session_id, results.speaker_labels.segments AS segs FROM transcripts
      WHERE job_status = 'COMPLETED' AND results IS NOT NULL),
s AS (SELECT session_id, segs, generate_subscripts(segs, 1) AS sp FROM t),
i AS (SELECT session_id, sp, segs[sp].items AS its, generate_subscripts(segs[sp].items, 1) AS ip FROM s),
labels AS (
  SELECT session_id, its[ip].start_time AS start_time, its[ip].end_time AS end_time,
         arg_min(its[ip].speaker_label, sp * 1000000 + ip) AS speaker_label
  FROM i GROUP BY 1, 2, 3)
SELECT w.session_id, w.item_index, w.word, labels.speaker_label
FROM w JOIN labels ON w.session_id = labels.session_id AND w.start_time = labels.start_time
                   AND w.end_time = labels.end_time"""

SPEAKER_TEXT_SQL = """
WITH ws AS (""" + WORD_SPEAKERS_SQL + """),
labelled AS (
  SELECT session_id, CAST(regexp_extract(speaker_label, '^spk_([0-9]+)$', 1) AS INTEGER) AS spk, item_index, word
  FROM ws WHERE regexp_matches(speaker_label, '^spk_[0-9]+$')),
texts AS (SELECT session_id, spk, trim(string_agg(word, ' ' ORDER BY item_index)) AS text FROM labelled GROUP BY 1, 2),
slots AS (
  SELECT session_id, unnest(range(coalesce(results.speaker_labels.speakers, 0))) AS spk FROM transcripts
  WHERE job_status = 'COMPLETED' AND results IS NOT NULL)
SELECT slots.session_id, 'Speaker_' || slots.spk AS speaker_label, coalesce(texts.text, '') AS text
FROM slots LEFT JOIN texts ON slots.session_id = texts.session_id AND slots.spk = texts.spk"""

CHANNEL_SENTIMENT_SQL = """
WITH channels AS (
  SELECT session_id, 'All' AS speaker_label, coalesce(results.transcripts[1].transcript, '') AS text FROM transcripts
  WHERE job_status = 'COMPLETED' AND results IS NOT NULL
  UNION ALL
  SELECT session_id, speaker_label, text FROM (""" + SPEAKER_TEXT_SQL + """)),
words AS (SELECT session_id, speaker_label, lower(unnest(regexp_extract_all(text, '[\\p{L}\\p{Nd}'']+'))) AS w FROM channels),
counts AS (
  SELECT session_id, speaker_label, count(*) FILTER (WHERE polarity = 'positive') AS p,
         count(*) FILTER (WHERE polarity = 'negative') AS n
  FROM words JOIN sentiment_words ON words.w = lower(sentiment_words.word) GROUP BY 1, 2),
base AS (
  SELECT c.session_id, c.speaker_label, coalesce(p, 0) AS p, coalesce(n, 0) AS n
  FROM channels c LEFT JOIN counts USING (session_id, speaker_label)),
s AS (SELECT *, p - least(p, n) AS pos, n - least(p, n) AS neg, 2 * least(p, n) AS mix, 1 AS neu,
             p + n + 1 AS d FROM base)
SELECT session_id, speaker_label,
  CASE greatest(pos, neg, mix, neu) WHEN mix THEN 'MIXED' WHEN neg THEN 'NEGATIVE' WHEN pos THEN 'POSITIVE'
       ELSE 'NEUTRAL' END AS sentiment,
  floor((2000 * pos + d) / (2 * d)) / 1000.0 AS positive_score,
  floor((2000 * neg + d) / (2 * d)) / 1000.0 AS negative_score,
  floor((2000 * neu + d) / (2 * d)) / 1000.0 AS neutral_score,
  floor((2000 * mix + d) / (2 * d)) / 1000.0 AS mixed_score
FROM s"""
