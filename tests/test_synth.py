"""Synthetic submissions and address sampling."""

import datetime as dt

from pyspark.sql import functions as F

from quayside.operators.indexing import dense_index


def test_dense_index_is_a_permutation(spark):
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "k")
    indexed, n = dense_index(df, "k", rows_per_range=100)
    got = indexed.orderBy("k").select("idx").collect()
    assert n == df.count() and [r.idx for r in got] == list(range(n))


def test_an_outlying_key_leaves_ranges_even(spark):
    df = spark.range(1000).select(F.when(F.col("id") == 999, 2**62).otherwise(F.col("id")).alias("k"))
    indexed, n = dense_index(df, "k", rows_per_range=100)
    assert [r.idx for r in indexed.orderBy("k").select("idx").collect()] == list(range(n))
    sizes = indexed.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert sizes < 500


def test_positions_within_groups_match_a_plain_window(spark):
    from pyspark.sql import Window

    from quayside.operators.indexing import positions_within
    # made up for the test: one group far larger than the others, rows in shuffled order
    df = spark.range(0, 3000).select(F.when(F.col("id") % 10 < 8, F.lit("big")).otherwise(
        (F.col("id") % 7).cast("string")).alias("g"), F.lit("f").alias("stored"), ((F.col("id") * 7919) % 3001).alias("ix"))
    got = positions_within(df, ["g"], ["stored"], "ix", rows_per_bucket=97)
    want = df.withColumn("line", F.row_number().over(Window.partitionBy("g").orderBy("stored", "ix")))
    assert sorted(got.select("g", "ix", "line").collect()) == sorted(want.select("g", "ix", "line").collect())
