"""Intraday XML messages: one row per <Submission> element.

A message body holds one ``<Submission>`` or a ``<Submissions>`` root with several. Bodies
are parsed in place with ``from_xml`` against a declared all-string schema, so ZIP codes
keep their text, an empty element reads as ``""`` and a missing one as null. Comments may stand anywhere. A body that
is not well-formed, or has other root elements or several, is quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.schemas import MESSAGE_XML_SCHEMA, XML_FIELDS

XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
               "ignoreSurroundingSpaces": "true"}


# What may stand around the root element besides white space. A CDATA section is matched first, so that text in it stays.
NO_ELEMENT = r"(?s)(<!\[CDATA\[.*?\]\]>)|<!--.*?-->|<\?.*?\?>|<!DOCTYPE[^>]*>"
ONE_ROOT = r"(?s)^\s*(?:<(Submissions?)(?:\s[^>]*)?>.*</\1\s*>|<Submissions?(?:\s[^>]*)?/>)\s*$"


def parse_messages(messages: DataFrame) -> DataFrame:
    """``messages`` with ``_elements``, the Submission elements of each body, null where it isn't one well-formed document.

    The parser stops where the first root element ends. So the body is parsed inside an outer element, between
    whose ends everything counts, and has to leave exactly one root, no text beside it and the closing mark.

    Each body is parsed once: a generated column keeps later filters on the elements from repeating the parser in their conditions."""
    body = F.regexp_replace("body", NO_ELEMENT, "$1")
    xml = F.from_xml(F.concat(F.lit("<File>"), body, F.lit("<Closed/></File>")), MESSAGE_XML_SCHEMA, XML_OPTIONS)
    once = F.explode_outer(F.array(F.struct(xml.alias("xml"), body.rlike(ONE_ROOT).alias("one_root"))))
    read = messages.select("*", once.alias("_read"))
    found = F.col("_read.xml")
    roots = F.coalesce(F.size(found["Submission"]), F.lit(0)) + F.coalesce(F.size(found["Submissions"]), F.lit(0))
    whole = (found["_corrupt_record"].isNull() & found["_VALUE"].isNull() & found["Closed"].isNotNull()
             & (F.size(found["Closed"]) == 1) & (roots == 1) & F.col("_read.one_root"))
    inside = F.coalesce(found["Submission"], found["Submissions"][0]["Submission"], F.array().cast(MESSAGE_XML_SCHEMA["Submission"].dataType))
    return read.withColumn("_elements", F.when(whole, inside)).drop("_read")


def submission_elements(parsed: DataFrame, keep=("message_id", "source_file", "arrived_at")) -> DataFrame:
    """One row per Submission element of messages that :func:`parse_messages` has read; see :func:`read_submission_elements`."""
    exploded = parsed.select(*keep, F.posexplode("_elements").alias("element_index", "_e"))
    return exploded.select(*keep, F.col("element_index").cast("int").alias("element_index"),
                           *[F.col(f"_e.{f}").alias(f) for f in XML_FIELDS])


def malformed_messages(parsed: DataFrame, keep=("message_id", "source_file")) -> DataFrame:
    """Those messages that :func:`parse_messages` found not to be well-formed, with the reason."""
    return parsed.where(F.col("_elements").isNull()).select(*keep, F.lit("malformed_xml").alias("reason"))


def read_submission_elements(messages: DataFrame, keep=("message_id", "source_file", "arrived_at")) -> DataFrame:
    """One row per Submission element of every well-formed body.

    Returns the ``keep`` columns, ``element_index`` (0-based position in the body) and one
    string column per child element, named as the element.
    """
    return submission_elements(parse_messages(messages), keep)


def quarantined_messages(messages: DataFrame, keep=("message_id", "source_file")) -> DataFrame:
    """Messages whose body is not well-formed XML, with the reason."""
    return malformed_messages(parse_messages(messages), keep)


def read_xml_files(spark, path: str, row_tag: str = "Submission", schema=None) -> DataFrame:
    """One row per ``row_tag`` element of the XML files below ``path``.

    Without a schema every child element is read as text (so ZIP codes keep their leading
    zeros); bodies that are not well-formed land in ``_corrupt_record``.
    """
    from pyspark.sql import types as T

    from quayside.schemas import SUBMISSION_XML_STRUCT
    schema = schema or T.StructType(SUBMISSION_XML_STRUCT.fields + [T.StructField("_corrupt_record", T.StringType())])
    return (spark.read.option("rowTag", row_tag).options(**XML_OPTIONS).schema(schema).xml(path)
            .withColumn("source_file", F.col("_metadata.file_path")))


def ensure_columns(df: DataFrame, fields: dict) -> DataFrame:
    """Make sure every ``name: type`` in ``fields`` exists: cast when present, else a typed
    null. Optional elements (``YearBuilt``, ``BuildingValue``) may be absent from a batch."""
    out = df
    for name, kind in fields.items():
        out = out.withColumn(name, F.col(name).try_cast(kind) if name in df.columns else F.lit(None).cast(kind))
    return out
