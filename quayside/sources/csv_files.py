"""Headed CSV files: raw batches, exports and the overnight feed.

Writer and reader share one set of options so that a round trip is exact: quotes are
doubled (RFC 4180), fields may hold newlines, surrounding spaces are kept, a null is an
empty field and an empty string is a quoted empty field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "encoding": "UTF-8",
}
# Reading: an unquoted empty field is null and a quoted empty field ("") is the empty
# string. The null marker must differ from "" for the reader to keep the two apart, so it
# is NUL, a character the feeds never carry.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def write_csv(df: DataFrame, path: str, folder_col: str | None = None, mode: str = "append",
              clustered: bool = False, compressed: bool = False, small_folders: bool = False) -> None:
    """Write headed CSV, optionally one folder per value of ``folder_col``.

    With ``folder_col`` and ``mode="overwrite"``, only the folders present in ``df`` are
    replaced, so a retried batch replaces its own folder. Rows are clustered by folder, so that each has few files; a very
    large folder is still split across tasks. Rows that are ``clustered`` already are written from where they are. Files in folders are
    compressed, and others with ``compressed``, since wide rows take six times the space as plain text. With ``small_folders``, all
    tasks share the folders: making very many of them takes far longer than writing their few rows.
    """
    if folder_col is None or clustered:
        out = df
    elif small_folders:
        out = df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism, folder_col)
    else:
        out = df.hint("rebalance", folder_col)
    w = out.write.mode(mode).options(**CSV_OPTIONS).option("partitionOverwriteMode", "dynamic")
    if folder_col is not None:
        w = w.partitionBy(folder_col)
    if folder_col is not None or compressed:
        w = w.option("compression", "gzip")
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None, folder_col: str | None = None,
             folder_type: str = "string") -> DataFrame:
    """Read headed CSV written by :func:`write_csv` with declared column types.

    The header must match the declared names in order (a reordered or renamed header is
    rejected). ``folder_col`` is taken from the ``name=value`` folders. With no schema,
    types are inferred from the data, which costs an extra pass and reads ZIP codes as
    numbers; declared schemas are preferred.
    """
    if schema is None:
        return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(path)
    full = schema
    if folder_col is not None:
        full = T.StructType(schema.fields + [T.StructField(folder_col, T.StringType())])
    df = (spark.read.options(**CSV_READ_OPTIONS).option("enforceSchema", "false")
          .option("mode", "FAILFAST").schema(full).csv(path))
    if folder_col is not None and folder_type != "string":
        df = df.withColumn(folder_col, F.col(folder_col).cast(folder_type))
    return df


def string_schema(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def load_schema(json_text: str) -> T.StructType:
    """A schema from its JSON form (as written by ``StructType.json()``)."""
    import json
    return T.StructType.fromJson(json.loads(json_text))
