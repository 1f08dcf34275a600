"""Queries over the submission feeds. Each takes a session and the folder of landing tables.

Every query builds what it needs in a fresh lake below the session's checkpoint folder,
so it reads the whole landing tables and its work grows with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.dates import iso_day_path
from quayside.functions.tokens import keyed_token
from quayside.functions.zip_codes import mask_suffix, pad_zip
from quayside.operators import changes
from quayside.operators.indexing import positions_within
from quayside.operators.privacy import detokenize
from quayside.plans import submissions as S
from quayside.plans.lake import Lake
from quayside.schemas import (OVERNIGHT_FEED_NAMES, RAW_INTRADAY_NAMES, RAW_OVERNIGHT_NAMES, SNAPSHOT_NAMES,
                              XML_FIELDS)
from quayside.sources.csv_files import read_csv, write_csv
from quayside.sources.landing import read_table, with_file_position
from quayside.sources.xml_messages import read_submission_elements
from quayside.workspace import new_lake

FEED_RETURNED = ["submission_id", "source_file", "submission_status", "submitted_on", "underwriter",
                 "organization", "zip", "year_built", "building_value", "claim_description"]

UTC = dt.timezone.utc
# Cut-off instants used by the change-read queries (all UTC).
FEBRUARY_1 = dt.datetime(2026, 2, 1, tzinfo=UTC)
FEBRUARY_15 = dt.datetime(2026, 2, 15, tzinfo=UTC)
MARCH_1 = dt.datetime(2026, 3, 1, tzinfo=UTC)


def overnight_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "overnight_submissions")


def intraday_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "intraday_messages")


def build_overnight(spark: SparkSession, tables_dir: str, lake: Lake | None = None, refresh: bool = False) -> Lake:
    """Ingest every overnight file into a (fresh) lake; optionally refresh both reports."""
    lake = lake or Lake(new_lake(spark))
    S.ingest_overnight(spark, overnight_feed(spark, tables_dir), lake)
    if refresh:
        S.refresh_reports(spark, lake)
    return lake


def build_intraday(spark: SparkSession, tables_dir: str, ignore_nulls: bool = False,
                   refresh: bool = False) -> tuple[Lake, DataFrame]:
    """Ingest every overnight file, then patch from every intraday message; returns the lake
    and the updates that matched nothing (also stored for replay)."""
    lake = build_overnight(spark, tables_dir)
    orphans = S.ingest_intraday(spark, intraday_feed(spark, tables_dir), lake, ignore_nulls=ignore_nulls)
    orphans.write.mode("overwrite").parquet(f"{lake.root}/orphans/intraday")
    if refresh:
        S.refresh_reports(spark, lake)
    return lake, spark.read.parquet(f"{lake.root}/orphans/intraday")


def last_commit_before(spark: SparkSession, tables_dir: str, instant: dt.datetime) -> int:
    """The number of the last overnight commit whose file arrived before ``instant``."""
    catalog = changes.commit_catalog(overnight_feed(spark, tables_dir))
    return catalog.filter(F.col("arrived_at") < F.lit(instant)).agg(F.max("commit_number")).first()[0] or 0


# ---------------------------------------------------------------- feed-level queries

def zip_masks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both ZIP masks of every distinct ZIP value of the overnight feed (null is one value)."""
    zips = overnight_feed(spark, tables_dir).select("zip").distinct()
    padded = pad_zip(F.col("zip"))
    return zips.select("zip", padded.alias("padded_zip"), mask_suffix(padded, 4).alias("masked_zip_4_chars"),
                       mask_suffix(padded, 2).alias("masked_zip_2_chars"))


def cleaned_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overnight cleaning rules applied to every feed row, repeats kept."""
    feed = overnight_feed(spark, tables_dir)
    padded = pad_zip(F.col("zip"))
    return feed.select("submission_id", "source_file", iso_day_path("submitted_on").alias("submitted_on"),
                       F.coalesce(F.col("underwriter"), F.lit("")).alias("underwriter"),
                       mask_suffix(padded, 4).alias("masked_zip_4_chars"),
                       mask_suffix(padded, 2).alias("masked_zip_2_chars"))


def latest_row_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (source file, submission id): the batch's rows share one ingest time, so
    exact repeats collapse and differing rows resolve by a row hash."""
    feed = overnight_feed(spark, tables_dir).select(*OVERNIGHT_FEED_NAMES, "source_file")
    one = changes.latest_per_key(feed, ["source_file", "submission_id"], [])
    return one.select(*FEED_RETURNED)


def distinct_submissions_by_state(spark: SparkSession, tables_dir: str, log_entries: int = 14) -> DataFrame:
    """Approximate distinct submission ids per exact state value (null is one group).

    One theta sketch per state, merged map-side. It keeps up to 2 to the ``log_entries`` hashes, so smaller groups are
    counted exactly and larger ones with a relative standard error of under 1%.
    """
    return (overnight_feed(spark, tables_dir).groupBy("state")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("submission_id", log_entries)).alias("approx_distinct_submissions")))


def submission_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every overnight row of the submissions named by intraday messages, repeats kept.

    The named ids are deduplicated before a semi join, so an id named by many messages
    does not multiply rows.
    """
    elements = read_submission_elements(intraday_feed(spark, tables_dir), keep=("message_id",))
    ids = (elements.select(F.trim("SubmissionID").alias("_id"))
           .filter(F.col("_id").rlike("^[0-9]+$")).select(F.col("_id").try_cast("bigint").alias("submission_id"))
           .distinct())
    return overnight_feed(spark, tables_dir).join(ids, "submission_id", "left_semi").select(*FEED_RETURNED)


def keyed_zip_tokens(spark: SparkSession, tables_dir: str, secret: str = "quayside-demo-secret") -> DataFrame:
    """Tokens keyed by a secret, the batch (source file), the row's line in it and the ZIP.

    The line is the row's position among its file's rows, taken from the stored order and
    numbered in bounded buckets, so one very large file does not fall to a single task.
    The secret enters the plan as a column of a one-row table joined by a constant key,
    so it never appears as a literal in query plans or logs.
    """
    feed = with_file_position(overnight_feed(spark, tables_dir)).select(
        "submission_id", "source_file", "zip", "_stored_file", "_row_index")
    lines = positions_within(feed, ["source_file"], ["_stored_file"], "_row_index")
    key = spark.createDataFrame([(0, secret)], "_k int, _secret string")
    keyed = lines.withColumn("_k", F.lit(0)).join(F.broadcast(key), "_k")
    token = keyed_token(F.col("_secret"), F.col("source_file"), F.col("line"), pad_zip(F.col("zip")))
    return keyed.select("submission_id", "source_file", "line", token.alias("zip_token"))


def file_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route each landing-bucket arrival (duplicates counted once) to its flow and batch folder."""
    from quayside.operators.routing import route_arrivals
    arrivals = read_table(spark, tables_dir, "file_arrivals").dropDuplicates(["event_id"])
    return route_arrivals(arrivals).select("event_id", "object_key", "flow", "target_path")


# ---------------------------------------------------------------- overnight history queries

def overnight_tokenized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every overnight row tokenized, as stored for its raw batch."""
    lake = build_overnight(spark, tables_dir)
    raw = S.read_raw(spark, lake, S.OVERNIGHT)
    return raw.select("submission_id", "submission_status", "submitted_on", "organization", "year_built",
                         "building_value", "claim_amount", "masked_zip_4_chars", "masked_zip_2_chars",
                         "zip_token", "source_file")


def overnight_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-submissions snapshot after applying every overnight file in order (both
    reports are refreshed too)."""
    lake = build_overnight(spark, tables_dir, refresh=True)
    return S.snapshot_columns(S.current_snapshot(spark, lake))


def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the table from the earliest file alone; repeated rows and ids are kept."""
    lake = Lake(new_lake(spark))
    rows = S.overnight_rows(overnight_feed(spark, tables_dir)).filter(F.col("batch_id") == 1)
    staged = S.stage_batches(spark, rows, lake, S.OVERNIGHT)
    first = S.clean_overnight(staged).select(*S.CURRENT_NAMES, F.lit(1).alias("commit_number"), "_commit_time")
    (changes.with_lineage(first).hint("rebalance").sortWithinPartitions("submitted_on")
        .write.mode("overwrite").partitionBy("commit_number").parquet(lake.history))
    return S.snapshot_columns(changes.read_history(spark, lake.history))


def snapshot_mid_february(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table as it stood after the last commit whose file arrived before 15 February 2026."""
    as_of = last_commit_before(spark, tables_dir, FEBRUARY_15)
    lake = build_overnight(spark, tables_dir)
    return S.snapshot_columns(S.current_snapshot(spark, lake, as_of=as_of))


def changes_in_february(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each submission written by commits after the last January file and
    up to the last February file, with its commit number."""
    begin = last_commit_before(spark, tables_dir, FEBRUARY_1)
    end = last_commit_before(spark, tables_dir, MARCH_1)
    lake = build_overnight(spark, tables_dir)
    ch = changes.changes_between(with_file_position(S.history(spark, lake)), begin, end)
    return ch.select(*SNAPSHOT_NAMES, F.col("commit_number").cast("int"))


def change_audit_since_march(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the changes read after the last commit whose file arrived before March 2026."""
    begin = last_commit_before(spark, tables_dir, MARCH_1)
    lake = build_overnight(spark, tables_dir)
    return changes.change_audit(changes.changes_between(with_file_position(S.history(spark, lake)), begin))


def first_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first fifty commits, ascending, with the rows each wrote."""
    lake = build_overnight(spark, tables_dir)
    return changes.list_commits(S.history(spark, lake), 50).select(
        F.col("commit_number").cast("int"), "_commit_time", F.col("rows").cast("bigint"))


def history_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commit: ids it inserted, ids it replaced and the table's size after it.

    Computed from the stored commits: an id is inserted by its first commit and replaced by
    every later one. One aggregation per id and a running sum over the per-commit table.
    """
    lake = build_overnight(spark, tables_dir)
    h = S.history(spark, lake).select("commit_number", "submission_id")
    first = h.groupBy("submission_id").agg(F.min("commit_number").alias("first_commit"))
    per_commit = h.groupBy("commit_number").agg(F.count(F.lit(1)).alias("ids"))
    inserted = first.groupBy(F.col("first_commit").alias("commit_number")).agg(F.count(F.lit(1)).alias("inserted"))
    steps = per_commit.join(inserted, "commit_number", "left").fillna(0, ["inserted"])
    running = Window.orderBy("commit_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select(F.col("commit_number").cast("int"), F.col("inserted").cast("bigint"),
                        (F.col("ids") - F.col("inserted")).cast("bigint").alias("replaced"),
                        F.sum("inserted").over(running).cast("bigint").alias("current_rows"))


def incremental_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export, with lineage, the latest version of every submission written after the last
    commit before March 2026, appended as headed CSV and read back with declared types."""
    begin = last_commit_before(spark, tables_dir, MARCH_1)
    lake = build_overnight(spark, tables_dir)
    ch = changes.changes_between(with_file_position(S.history(spark, lake)), begin)
    cols = ["_commit_time", "_commit_seqno", "_record_key", "_partition_path", "_file_name", *SNAPSHOT_NAMES]
    out = ch.select(*cols)
    path = f"{lake.root}/exports/incremental"
    write_csv(out, path, mode="append")
    return read_csv(spark, path, out.schema)


def upsert_after_march(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all files that arrived from March 2026 on, as one batch, into the table built
    from the earlier files; only the batch's rows are written, as one new commit."""
    lake = Lake(new_lake(spark))
    feed = overnight_feed(spark, tables_dir)
    rows = S.overnight_rows(feed)
    staged = S.stage_batches(spark, rows, lake, S.OVERNIGHT)
    cut = last_commit_before(spark, tables_dir, MARCH_1)
    commits = S.overnight_commits(staged)
    changes.write_commits(commits.filter(F.col("commit_number") <= cut), lake.history)
    later = commits.filter(F.col("commit_number") > cut)
    batch = changes.latest_per_key(later, ["submission_id"], [F.col("commit_number").desc()], tiebreak=F.lit(0))
    latest_time = later.agg(F.max("_commit_time")).first()[0] or ""
    batch = (batch.withColumn("_commit_time", F.lit(latest_time[:14] + str(cut + 1).rjust(9, "0")))
                  .withColumn("commit_number", F.lit(cut + 1)))
    changes.write_commits(changes.with_lineage(batch), lake.history)
    return S.snapshot_columns(S.current_snapshot(spark, lake))


def current_by_id_and_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current submissions keyed by (id, cleaned submission day): a moved day adds a row."""
    lake = Lake(new_lake(spark))
    keys = ("submission_id", "submitted_on")
    S.ingest_overnight(spark, overnight_feed(spark, tables_dir), lake, keys=keys, write_raw=False)
    return S.snapshot_columns(S.current_snapshot(spark, lake, keys=keys))


def detokenized_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw overnight rows with their ZIP restored from the token map."""
    lake = build_overnight(spark, tables_dir)
    from quayside.sources.csv_files import read_csv as _read
    raw = _read(spark, lake.raw(S.OVERNIGHT), raw_overnight_schema(), folder_col="batch_id")
    restored = detokenize(raw, S.read_token_map(spark, lake))
    return restored.select("zip_token", "submission_id", "source_file", "zip")


raw_overnight_schema = S.raw_overnight_schema
raw_intraday_schema = S.raw_intraday_schema


# ---------------------------------------------------------------- intraday queries

def intraday_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per Submission element of every well-formed message, texts as strings."""
    el = read_submission_elements(intraday_feed(spark, tables_dir), keep=("message_id",))
    return el.select("message_id", "element_index", *XML_FIELDS)


def intraday_tokenized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Submission element conformed to the raw intraday columns and tokenized."""
    lake = Lake(new_lake(spark))
    staged = S.tokenize_intraday(spark, intraday_feed(spark, tables_dir), lake, batch_id=1)
    return staged.select(*RAW_INTRADAY_NAMES, "source_file")


def intraday_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot after patching known submissions from every intraday message (both
    reports are refreshed too)."""
    lake, _ = build_intraday(spark, tables_dir, refresh=True)
    return S.snapshot_columns(S.current_snapshot(spark, lake))


def intraday_current_ignoring_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`intraday_current`, but a null in the latest update keeps the stored value."""
    lake, _ = build_intraday(spark, tables_dir, ignore_nulls=True, refresh=True)
    return S.snapshot_columns(S.current_snapshot(spark, lake))


def orphan_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intraday updates whose id is null or unknown to the overnight table, all kept."""
    lake = build_overnight(spark, tables_dir)
    current = S.current_snapshot(spark, lake).select("submission_id")
    el = S.conform_intraday(read_submission_elements(intraday_feed(spark, tables_dir)))
    orphans = el.join(current, "submission_id", "left_anti")
    return orphans.select("message_id", "element_index", "submission_id", "submission_status")


def location_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both reports rebuilt after the overnight and intraday jobs; returns the location report."""
    lake, _ = build_intraday(spark, tables_dir)
    return S.refresh_reports(spark, lake)


def detokenized_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clear ZIP beside every current submission, resolved through the token map."""
    lake, _ = build_intraday(spark, tables_dir)
    current = S.current_snapshot(spark, lake).select("submission_id", "state", "masked_zip_4_chars", "zip_token")
    return detokenize(current, S.read_token_map(spark, lake)).select(
        "submission_id", "state", "masked_zip_4_chars", "zip")


def both_feeds_tokenized(spark: SparkSession, tables_dir: str) -> Lake:
    lake = build_overnight(spark, tables_dir)
    S.tokenize_intraday(spark, intraday_feed(spark, tables_dir), lake, batch_id=S.last_commit(spark, lake) + 1)
    return lake


def token_map_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token map after tokenizing both feeds: one pair per raw row."""
    lake = both_feeds_tokenized(spark, tables_dir)
    return S.read_token_map(spark, lake).select("feed", F.col("batch_id").cast("bigint"), "zip_token", "zip")


def token_map_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows, token rows, unresolved raw rows, orphan tokens and repeated tokens."""
    lake = both_feeds_tokenized(spark, tables_dir)
    raw_o = read_csv(spark, lake.raw(S.OVERNIGHT), raw_overnight_schema(), folder_col="batch_id").select("zip_token")
    raw_i = read_csv(spark, lake.raw(S.INTRADAY), raw_intraday_schema(), folder_col="batch_id").select("zip_token")
    raw = raw_o.unionByName(raw_i).withColumn("_raw", F.lit(1))
    tmap = S.read_token_map(spark, lake).groupBy("zip_token").agg(F.count(F.lit(1)).alias("_n"))
    j = raw.groupBy("zip_token").agg(F.count(F.lit(1)).alias("_r")).join(tmap, "zip_token", "full")
    return j.agg(
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("token_rows"),
        F.coalesce(F.sum(F.when(F.col("_n").isNull(), F.col("_r"))), F.lit(0)).cast("bigint").alias("unresolved_rows"),
        F.count(F.when(F.col("_r").isNull(), 1)).cast("bigint").alias("orphan_tokens"),
        F.count(F.when(F.col("_n") > 1, 1)).cast("bigint").alias("repeated_tokens"),
    )


def raw_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw batches of both feeds written as headed CSV, one folder per landed file, and
    the rows read back per feed and file."""
    lake = Lake(new_lake(spark))
    S.ingest_overnight(spark, overnight_feed(spark, tables_dir), lake)
    staged_o = S.read_raw(spark, lake, S.OVERNIGHT)
    path_o = f"{lake.root}/raw_by_file/{S.OVERNIGHT}"
    write_csv(staged_o.select(*RAW_OVERNIGHT_NAMES, "source_file"), path_o, folder_col="source_file",
              mode="overwrite")
    staged_i = S.tokenize_intraday(spark, intraday_feed(spark, tables_dir), lake, batch_id=S.last_commit(spark, lake) + 1)
    path_i = f"{lake.root}/raw_by_file/{S.INTRADAY}"
    write_csv(staged_i.select(*RAW_INTRADAY_NAMES, "source_file"), path_i, folder_col="source_file",
              mode="overwrite", small_folders=True)
    back_o = read_csv(spark, path_o, raw_overnight_schema().__class__(
        [f for f in raw_overnight_schema().fields if f.name != "source_file"]), folder_col="source_file")
    back_i = read_csv(spark, path_i, raw_intraday_schema().__class__(
        [f for f in raw_intraday_schema().fields if f.name != "source_file"]), folder_col="source_file")
    per = (back_o.select(F.lit(S.OVERNIGHT).alias("feed"), "source_file")
           .unionByName(back_i.select(F.lit(S.INTRADAY).alias("feed"), "source_file")))
    return per.groupBy("feed", "source_file").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- expected-result SQL (DuckDB dialect)
# Each statement states, over the landing tables registered as views, what the query of the
# same subject returns; the tests compare the two.

_MASKS = """
  CASE WHEN {z} IS NULL OR regexp_matches({z}, '^[\\x00-\\x20]*$') THEN '' ELSE '*' || right({z}, 4) END
    AS masked_zip_4_chars,
  CASE WHEN {z} IS NULL OR regexp_matches({z}, '^[\\x00-\\x20]*$') THEN '' ELSE '***' || right({z}, 2) END
    AS masked_zip_2_chars"""

ZIP_MASKS_SQL = """
WITH p AS (
  SELECT zip, CASE WHEN regexp_matches(zip, '^[0-9]{1,4}$') THEN lpad(zip, 5, '0') ELSE zip END AS padded_zip
  FROM (SELECT DISTINCT zip FROM overnight_submissions))
SELECT zip, padded_zip,""" + _MASKS.format(z="padded_zip") + """
FROM p"""

CLEANED_FEED_ROWS_SQL = """
WITH p AS (
  SELECT submission_id, source_file, underwriter,
         regexp_replace(submitted_on, '\\.[0-9]{1,9}$', '') AS day_text,
         CASE WHEN regexp_matches(zip, '^[0-9]{1,4}$') THEN lpad(zip, 5, '0') ELSE zip END AS padded_zip
  FROM overnight_submissions)
SELECT submission_id, source_file,
  CASE WHEN regexp_matches(day_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
       THEN strftime(try_strptime(day_text, '%Y-%m-%d %H:%M:%S'), '%Y/%m/%d') END AS submitted_on,
  coalesce(underwriter, '') AS underwriter,""" + _MASKS.format(z="padded_zip") + """
FROM p"""

FILE_ROUTING_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, object_key, event_time,
    CASE WHEN starts_with(object_key, 'overnight/submissions') AND ends_with(object_key, '.csv') THEN 'overnight'
         WHEN starts_with(object_key, 'intraday/submissions') AND ends_with(object_key, '.xml') THEN 'intraday'
    END AS flow
  FROM file_arrivals)
SELECT event_id, object_key, flow,
  CASE WHEN flow IS NOT NULL THEN
    flow || '/submissions/' || strftime(event_time AT TIME ZONE 'UTC', '%m_%d_%Y__%H_%M_%S') || '/' END AS target_path
FROM e"""

DISTINCT_SUBMISSIONS_BY_STATE_SQL = """
SELECT state, CAST(count(DISTINCT submission_id) AS BIGINT) AS approx_distinct_submissions
FROM overnight_submissions GROUP BY state"""

SUBMISSION_LOOKUP_SQL = """
WITH ids AS (
  SELECT DISTINCT CAST(trim(id) AS BIGINT) AS submission_id
  FROM (SELECT unnest(regexp_extract_all(body, '<SubmissionID>([^<]*)</SubmissionID>', 1)) AS id
        FROM intraday_messages WHERE regexp_matches(body, '</Submissions?>\\s*$'))
  WHERE regexp_matches(trim(id), '^[0-9]+$'))
SELECT submission_id, source_file, submission_status, submitted_on, underwriter, organization, zip, year_built,
       building_value, claim_description
FROM overnight_submissions WHERE submission_id IN (SELECT submission_id FROM ids)"""

HISTORY_REPLAY_SQL = """
WITH files AS (SELECT source_file, min(file_arrived_at) AS arrived FROM overnight_submissions GROUP BY 1),
c AS (SELECT source_file, row_number() OVER (ORDER BY arrived, source_file) AS commit_number FROM files),
ids AS (SELECT DISTINCT c.commit_number, o.submission_id FROM overnight_submissions o JOIN c USING (source_file)),
firsts AS (SELECT submission_id, min(commit_number) AS first_commit FROM ids GROUP BY 1),
per AS (SELECT commit_number, count(*) AS n FROM ids GROUP BY 1),
ins AS (SELECT first_commit AS commit_number, count(*) AS inserted FROM firsts GROUP BY 1)
SELECT CAST(per.commit_number AS INTEGER) AS commit_number,
       CAST(coalesce(inserted, 0) AS BIGINT) AS inserted,
       CAST(n - coalesce(inserted, 0) AS BIGINT) AS replaced,
       CAST(sum(coalesce(inserted, 0)) OVER (ORDER BY per.commit_number) AS BIGINT) AS current_rows
FROM per LEFT JOIN ins USING (commit_number)"""

FIRST_COMMITS_SQL = """
WITH files AS (SELECT source_file, min(file_arrived_at) AS arrived FROM overnight_submissions GROUP BY 1),
c AS (SELECT *, row_number() OVER (ORDER BY arrived, source_file) AS k FROM files),
t AS (SELECT *, k + max(CAST(floor(epoch(arrived)) AS BIGINT) - k)
                    OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts FROM c),
n AS (SELECT c.k, count(DISTINCT o.submission_id) AS rows
      FROM overnight_submissions o JOIN c USING (source_file) GROUP BY 1)
SELECT CAST(t.k AS INTEGER) AS commit_number,
       strftime(make_timestamp(ts * 1000000), '%Y%m%d%H%M%S') || lpad(CAST(t.k AS VARCHAR), 9, '0') AS _commit_time,
       CAST(n.rows AS BIGINT) AS rows
FROM t JOIN n USING (k) WHERE t.k <= 50"""


def status_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status change of every submission across the overnight and intraday commits.

    One row per stored version whose status differs from the previous version of the same
    submission (the first version always counts): the commit, its identifier, the previous
    status and the new one. Versions per submission are bounded by the number of commits,
    so the per-submission window stays small even for a submission updated very often.
    """
    lake, _ = build_intraday(spark, tables_dir)
    h = S.history(spark, lake).select("submission_id", "commit_number", "_commit_time", "submission_status")
    w = Window.partitionBy("submission_id").orderBy("commit_number")
    prev = F.lag("submission_status").over(w)
    first = F.row_number().over(w) == 1
    marked = h.select("*", prev.alias("previous_status"), first.alias("_first"))
    changed = marked.filter(F.col("_first") | ~F.col("submission_status").eqNullSafe(F.col("previous_status")))
    return changed.select("submission_id", F.col("commit_number").cast("int"), "_commit_time", "previous_status",
                          "submission_status")
