"""Headed CSV written and read back by the library is exact."""

from pyspark.sql import types as T

from quayside.sources.csv_files import read_csv, write_csv


def test_round_trip_keeps_null_apart_from_empty_and_odd_text(spark, tmp_path):
    # made-up values chosen to break naive CSV handling
    rows = [(1, None, "07302"), (2, "", "0501"), (3, "  trailing  ", None), (4, 'say "hi", then\nleave', "x"),
            (5, "Café �", ""), (6, "x" * 300, " ")]
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("text", T.StringType()),
                           T.StructField("zip", T.StringType())])
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out")
    write_csv(df, path, mode="overwrite")
    back = read_csv(spark, path, schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_folders_per_batch_are_replaced_on_retry(spark, tmp_path):
    schema = "id int, batch string"
    path = str(tmp_path / "batches")
    write_csv(spark.createDataFrame([(1, "a"), (2, "b")], schema), path, folder_col="batch", mode="overwrite")
    write_csv(spark.createDataFrame([(3, "a")], schema), path, folder_col="batch", mode="overwrite")
    back = read_csv(spark, path, T.StructType([T.StructField("id", T.IntegerType())]), folder_col="batch")
    assert sorted((r.id, r.batch) for r in back.collect()) == [(2, "b"), (3, "a")]


def test_small_folders_are_shared_by_all_tasks(spark, tmp_path):
    rows = spark.range(40).selectExpr("id", "cast(id as string) AS name")
    write_csv(rows, str(tmp_path / "out"), folder_col="name", mode="overwrite", small_folders=True)
    files = list((tmp_path / "out").glob("name=*/part-*"))
    assert len(files) == 40 and len({f.name.split("-")[1] for f in files}) > 4
