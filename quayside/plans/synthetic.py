"""Synthetic-feed jobs: prepared addresses, address sampling, generation and a load test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.synth import generate_submissions, prepare_addresses, sample_addresses
from quayside.plans import submissions as S
from quayside.plans.lake import Lake
from quayside.schemas import OVERNIGHT_FEED_SCHEMA
from quayside.sources.csv_files import read_csv, write_csv
from quayside.sources.landing import read_table
from quayside.workspace import new_lake

DEFAULT_SEED = 20260331
LOAD_TEST_AS_OF = dt.date(2026, 3, 31)
# Address points per unit of data scale, and generated submissions per unit of scale.
ADDRESSES_PER_SCALE = 60_000
SUBMISSIONS_PER_SCALE = 100_000


def prepared_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean street, city, state and ZIP rows from the address points."""
    return prepare_addresses(read_table(spark, tables_dir, "address_points"))


def sampled_addresses(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A uniformly random prepared address for every distinct overnight submission id."""
    ids = read_table(spark, tables_dir, "overnight_submissions").select("submission_id").distinct()
    return sample_addresses(ids, prepared_addresses(spark, tables_dir), seed).select("submission_id", "address_id")


def scale_of(spark: SparkSession, tables_dir: str) -> float:
    """The data scale of a landing folder, measured by its address points."""
    return read_table(spark, tables_dir, "address_points").count() / ADDRESSES_PER_SCALE


def generated_submissions(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Synthetic overnight submissions, as many as the scale asks for, placed at prepared addresses."""
    n = round(scale_of(spark, tables_dir) * SUBMISSIONS_PER_SCALE)
    return generate_submissions(spark, n, prepared_addresses(spark, tables_dir), seed, LOAD_TEST_AS_OF)


def load_test_report(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate submissions, write them as one headed overnight CSV file, ingest that file
    as one batch and return the location report."""
    lake = Lake(new_lake(spark))
    feed = generated_submissions(spark, tables_dir, seed)
    landing = f"{lake.root}/landing/overnight/submissions"
    write_csv(feed, landing, mode="overwrite")
    landed = read_csv(spark, landing, OVERNIGHT_FEED_SCHEMA).withColumn(
        "source_file", F.lit("overnight/submissions/generated_load_test.csv")).withColumn(
        "file_arrived_at", F.lit(dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc)))
    S.ingest_overnight(spark, landed, lake)
    return S.refresh_reports(spark, lake)


# Expected-result SQL (DuckDB dialect) for the prepared addresses.
PREPARED_ADDRESSES_SQL = """
WITH a AS (
  SELECT address_id, state,
    coalesce(nullif(post_comm, ''), nullif(nbrhd_comm, ''), nullif(uninc_comm, ''), nullif(inc_muni, ''),
             nullif(county, '')) AS city,
    concat_ws(' ', nullif(addnum_pre, ''), nullif(add_number, ''), nullif(addnum_suf, ''), nullif(stn_premod, ''),
              nullif(stn_predir, ''), nullif(stn_pretyp, ''), nullif(stn_presep, ''), nullif(streetname, ''),
              nullif(stn_postyp, ''), nullif(stn_posdir, ''), nullif(stn_posmod, '')) AS street,
    CASE WHEN regexp_matches(nullif(zip_code, ''), '^[0-9]{1,4}$') THEN lpad(zip_code, 5, '0')
         ELSE nullif(zip_code, '') END AS zip
  FROM address_points)
SELECT address_id, street, city, state, zip FROM a WHERE city IS NOT NULL AND zip IS NOT NULL"""
