"""Reports on recorded calls: how far each has got by a moment, and how the calls about each claim went."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import text as TX
from quayside.operators.recordings import supported_recordings
from quayside.plans import submission_queries as Q
from quayside.plans import submissions as S
from quayside.plans.calls import analysable_calls, call_channels
from quayside.plans.lake import Lake
from quayside.sources.call_documents import read_call_metadata
from quayside.sources.landing import read_table

MOODS = ["POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED"]


def progress(metadata: DataFrame, transcripts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``session_id``, ``stage`` and ``seconds`` of every call whose metadata arrived before ``as_of``.

    A call is ``malformed`` or ``unsupported`` if it can't be transcribed, ``waiting`` until its transcription ends, and then
    ``transcribed`` or ``failed``. Only what happened before ``as_of`` counts, so a later moment never turns a finished
    call into a waiting one. ``seconds`` run from the metadata's arrival to the end of the transcription, or to ``as_of``."""
    arrived = metadata.where(F.col("arrived_at") < F.lit(as_of))
    files = arrived.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    files = files.withColumn("session_id", F.regexp_replace("file_name", r"\.json$", ""))
    valid = read_call_metadata(arrived)
    supported = supported_recordings(valid).select("session_id", F.lit(True).alias("supported"))
    ended = (transcripts.where((F.col("completed_at") < F.lit(as_of)) & F.col("job_status").isin("COMPLETED", "FAILED"))
             .groupBy("session_id").agg(F.max_by(F.struct("completed_at", ((F.col("job_status") == "COMPLETED") & F.col("results").isNotNull()).alias("ok")),
                                                 "completed_at").alias("end")))
    calls = (files.join(valid.select("session_id", F.lit(True).alias("valid")), "session_id", "left").join(supported, "session_id", "left")
             .join(ended, "session_id", "left"))
    stage = (F.when(F.col("valid").isNull(), "malformed").when(F.col("supported").isNull(), "unsupported")
             .when(F.col("end").isNull(), "waiting").when(F.col("end.ok"), "transcribed").otherwise("failed"))
    until = F.unix_micros(F.coalesce("end.completed_at", F.lit(as_of))) - F.unix_micros("arrived_at")
    seconds = F.when(F.col("supported").isNotNull(), F.floor(until / 1_000_000)).cast("long")
    return calls.select("session_id", stage.alias("stage"), seconds.alias("seconds"))


def claim_report(metadata: DataFrame, transcripts: DataFrame, lexicon: DataFrame, current: DataFrame) -> DataFrame:
    """One row per claim with an analysed call: how many calls had which mood, how many customers called and when last,
    beside the row of ``current`` submissions that the claim concerns."""
    calls = analysable_calls(metadata, transcripts)
    whole = call_channels(calls).where("speaker_label = 'All'").select("session_id", "speaker_label", "text")
    moods = TX.sentiment(whole, lexicon).select("session_id", "sentiment")
    arrived = metadata.groupBy(F.regexp_replace("file_name", r"\.json$", "").alias("session_id")).agg(F.max("arrived_at").alias("arrived_at"))
    claims = (calls.select("session_id", "customer_id", "claim_id").join(moods, "session_id").join(arrived, "session_id").groupBy("claim_id").agg(
        F.count("*").alias("calls"), *[F.count_if(F.col("sentiment") == m).alias(f"{m.lower()}_calls") for m in MOODS],
        F.count_distinct("customer_id").alias("customers"), F.max("arrived_at").alias("last_call_at")))
    about = current.select(F.col("submission_id").alias("claim_id"), F.lit(True).alias("found"), "submission_status", "underwriter", "organization")
    return claims.join(about, "claim_id", "left").withColumn("has_submission", F.coalesce("found", F.lit(False))).select(
        *claims.columns, "has_submission", "submission_status", "underwriter", "organization")


def write_claim_report(report: DataFrame, lake: Lake) -> DataFrame:
    """Replace the claim report in the reporting zone and read it back."""
    report.write.mode("overwrite").parquet(lake.claim_calls)
    return report.sparkSession.read.parquet(lake.claim_calls)


# ---------------------------------------------------------------- queries

def call_progress(spark: SparkSession, tables_dir: str, as_of: dt.datetime = Q.FEBRUARY_15) -> DataFrame:
    """How far each recorded call had got by ``as_of``."""
    return progress(read_table(spark, tables_dir, "call_metadata"), read_table(spark, tables_dir, "transcripts"), as_of)


def claim_call_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per claim beside the current submission, after both submission feeds are ingested."""
    lake, _ = Q.build_intraday(spark, tables_dir)
    report = claim_report(*(read_table(spark, tables_dir, t) for t in ("call_metadata", "transcripts", "sentiment_words")),
                          S.current_snapshot(spark, lake))
    return write_claim_report(report, lake)


def underwriter_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current submissions per underwriter and status; an empty name stands for nobody assigned."""
    lake, _ = Q.build_intraday(spark, tables_dir)
    return (S.current_snapshot(spark, lake).groupBy(F.coalesce("underwriter", F.lit("")).alias("underwriter"), "submission_status")
            .agg(F.count("*").alias("submissions")))
