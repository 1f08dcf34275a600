from pyspark.sql import functions as F

from quayside.functions.dates import iso_day_path, us_day_path
from quayside.functions.zip_codes import mask_suffix, pad_zip


def test_mask_suffix_edge_cases(spark):
    rows = [("54321",), ("4321",), ("501",), ("7",), ("54321-9876",), (None,), ("",), ("   ",), ("\t",)]
    df = spark.createDataFrame(rows, "z string")
    got = df.select("z", mask_suffix(F.col("z"), 4).alias("m4"), mask_suffix(F.col("z"), 2).alias("m2")).collect()
    expected = {"54321": ("*4321", "***21"), "4321": ("*4321", "***21"), "501": ("*501", "***01"),
                "7": ("*7", "***7"), "54321-9876": ("*9876", "***76"), None: ("", ""), "": ("", ""),
                "   ": ("", ""), "\t": ("", "")}
    for r in got:
        assert (r.m4, r.m2) == expected[r.z]


def test_pad_zip_only_pads_short_digit_values(spark):
    df = spark.createDataFrame([("7",), ("8104",), ("07302",), ("07302-1234",), (" ",), (None,), ("123456",)], "z string")
    got = {r.z: r.p for r in df.select("z", pad_zip("z").alias("p")).collect()}
    assert got == {"7": "00007", "8104": "08104", "07302": "07302", "07302-1234": "07302-1234", " ": " ",
                   None: None, "123456": "123456"}


def test_day_formats_never_raise(spark):
    df = spark.createDataFrame([("2020-05-13 17:59:31", "5/13/2020"), ("2026-02-30 10:15:00", "02/30/2026"),
                                ("N/A", "2026-01-05"), ("2020-05-13 17:59:31.000000", "05/03/2020")], "a string, b string")
    got = df.select(iso_day_path("a").alias("a"), us_day_path("b").alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [("2020/05/13", "2020/05/13"), (None, None), (None, None),
                                         ("2020/05/13", "2020/05/03")]
