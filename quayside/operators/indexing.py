"""Dense 0-based indexes over a unique, orderable key, computed without a global sort.

Keys are cut into ranges at approximate quantiles, so a gap or an outlying key doesn't make one range large; each range
counts its rows (map-side partial counts), a running sum over the few range counts gives each range's offset, and a
window inside each range numbers its rows. The index is the key's exact rank wherever the cuts lie, so it is
the same for any partitioning and on recomputation after a lost executor.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 1_000_000


def dense_index(df: DataFrame, key: str, name: str = "idx", rows_per_range: int = ROWS_PER_RANGE) -> tuple[DataFrame, int]:
    """Add ``name``, the 0-based rank of the unique integer ``key``; also return the row count."""
    n = df.count()
    ranges = max(1, math.ceil(n / rows_per_range))
    ranged = df.withColumn("_key", F.col(key).cast("double"))
    cuts = ranged.approxQuantile("_key", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else [0.0]
    bucketed = Bucketizer(splits=[-math.inf, *sorted(set(cuts)), math.inf], inputCol="_key", outputCol="_range").transform(ranged)
    sizes = bucketed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_range").orderBy(key)
    indexed = (bucketed.join(F.broadcast(offsets), "_range")  # one row for each range
               .withColumn(name, (F.col("_offset") + F.row_number().over(inside) - 1).cast("bigint")))
    return indexed.drop("_key", "_range", "_offset"), n


def positions_within(df: DataFrame, group_cols: list[str], order_cols: list[str], index_col: str,
                     name: str = "line", rows_per_bucket: int = ROWS_PER_RANGE) -> DataFrame:
    """Number rows 1, 2, ... within each group, in order of ``order_cols`` then ``index_col``.

    ``index_col`` is an integer (such as a row's position in its stored file). Rows are
    cut into buckets of ``index_col`` ranges; bucket sizes are counted map-side, a running
    sum over the small per-bucket table gives each bucket's offset in its group, and a
    window numbers rows inside a bucket. A group holding a large share of all rows is
    therefore spread over many tasks instead of one.
    """
    bucket = F.floor(F.col(index_col) / F.lit(rows_per_bucket)).cast("bigint")
    keyed = df.withColumn("_bucket", bucket)
    bucket_keys = [*group_cols, *order_cols, "_bucket"]
    sizes = keyed.groupBy(*bucket_keys).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*group_cols).orderBy(*order_cols, "_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*bucket_keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*bucket_keys).orderBy(index_col)
    numbered = keyed.join(offsets, bucket_keys).withColumn(
        name, (F.col("_offset") + F.row_number().over(inside)).cast("int"))
    return numbered.drop("_bucket", "_offset")
