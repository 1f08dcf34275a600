"""Call metadata and speech-to-text documents.

Metadata arrives as one pretty-printed JSON document per call; the stem of its file name
is the call's session id, and the transcript of that session carries the same id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.schemas import CALL_METADATA_JSON

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"}


def _one_document(body) -> Column:
    """Whether a text is a single JSON document. The parser stops at the end of the first one, so the text is
    tried inside an array and inside an object, where anything after it breaks one or the other."""
    return (F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
            & F.try_parse_json(F.concat(F.lit('{"_":'), body, F.lit("}"))).isNotNull())


def _parsed(metadata: DataFrame) -> DataFrame:
    files = metadata.select("file_name", "body").dropDuplicates(["file_name"])
    doc = F.from_json(F.col("body"), CALL_METADATA_JSON, JSON_OPTIONS)
    return files.withColumn("_doc", doc).select(
        "file_name",
        F.regexp_replace("file_name", r"\.json$", "").alias("session_id"),
        (F.col("_doc").isNotNull() & F.col("_doc._corrupt_record").isNull() & _one_document(F.col("body"))).alias("_parsed"),
        F.col("_doc.CustomerId").try_cast("bigint").alias("customer_id"),
        F.col("_doc.ClaimId").try_cast("bigint").alias("claim_id"),
        F.col("_doc.RecordPath").alias("record_path"),
    )


def read_call_metadata(metadata: DataFrame) -> DataFrame:
    """One validated row per call: session_id, customer_id, claim_id, record_path.

    A file listed twice counts once. Numbers may be quoted. A body that does not parse, or
    lacks CustomerId or ClaimId, gives no row (see :func:`quarantined_metadata`).
    """
    p = _parsed(metadata)
    ok = p.filter(F.col("_parsed") & F.col("customer_id").isNotNull() & F.col("claim_id").isNotNull())
    return ok.select("session_id", "customer_id", "claim_id", "record_path")


def quarantined_metadata(metadata: DataFrame) -> DataFrame:
    """Metadata files set aside: unparsable bodies or bodies without both ids."""
    p = _parsed(metadata)
    bad = p.filter(~(F.col("_parsed") & F.col("customer_id").isNotNull() & F.col("claim_id").isNotNull()))
    return bad.select("file_name", F.lit("malformed_metadata").alias("reason"))


def completed_transcripts(transcripts: DataFrame) -> DataFrame:
    """Transcripts of finished jobs with results; failed jobs give no rows."""
    return transcripts.filter((F.col("job_status") == "COMPLETED") & F.col("results").isNotNull())


def read_call_metadata_files(spark, path: str) -> DataFrame:
    """Call metadata files below ``path`` as (file_name, arrived_at, body) rows, one per file."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"), F.col("value").alias("body"))


def read_transcript_files(spark, path: str) -> DataFrame:
    """Speech-to-text result documents below ``path`` (one JSON document per file, named by
    session), with the nested results schema declared."""
    from pyspark.sql import types as T

    from quayside.schemas import TRANSCRIPT_RESULTS
    schema = T.StructType([T.StructField("jobName", T.StringType()), T.StructField("status", T.StringType()),
                           T.StructField("results", TRANSCRIPT_RESULTS)])
    docs = spark.read.option("multiLine", "true").schema(schema).json(path)
    return docs.select(F.regexp_replace(F.col("_metadata.file_name"), r"\.json$", "").alias("session_id"),
                       F.coalesce(F.col("status"), F.when(F.col("results").isNotNull(), F.lit("COMPLETED"))
                                  .otherwise(F.lit("FAILED"))).alias("job_status"), "results")
