"""Reading the landing zone's tables.

The landing zone holds one Parquet table per feed (``overnight_submissions``,
``intraday_messages``, ``file_arrivals``, ``call_metadata``, ``transcripts``,
``address_points``) and the word lists the text jobs take as parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The landing table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``_row_index``, the row's position in its stored Parquet file.

    Landing tables keep the lines of each landed file in file order, so this index orders
    the rows of one source file as the file did.
    """
    return df.withColumn("_row_index", F.col("_metadata.row_index")).withColumn(
        "_stored_file", F.col("_metadata.file_path"))
