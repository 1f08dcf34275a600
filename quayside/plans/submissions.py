"""Submission jobs: tokenize the feeds, keep the current-submissions history, refresh reports.

The overnight job applies landed files as commits numbered by arrival. Because an upsert
replaces whole rows, the history can be built for any number of files in one pass: each
commit stores its own rows, one per submission id, and every later read (snapshot, as-of,
changes) ranks versions by commit. Re-running a batch rewrites the same partitions with
the same rows, and batches already tokenized reuse their stored tokens. A clear ZIP is
stored below the restricted root only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.dates import iso_day_path, us_day_path, utc_format
from quayside.functions.zip_codes import default_empty
from quayside.operators import changes
from quayside.operators.privacy import add_zip_columns
from quayside.operators.reports import sort_report, submissions_by_location
from quayside.plans.lake import Lake, read_parquet_or_none
from quayside.schemas import (CURRENT_NAMES, PATCH_COLUMNS, RAW_INTRADAY_NAMES,
                              RAW_OVERNIGHT_NAMES, SNAPSHOT_NAMES, XML_TO_COLUMN)
from quayside.sources.csv_files import write_csv
from quayside.sources.landing import with_file_position
from quayside.sources.xml_messages import malformed_messages, parse_messages, read_submission_elements, submission_elements
from quayside.workspace import join_small, small_reads, wide_rows

OVERNIGHT = "overnight"
INTRADAY = "intraday"


# ---------------------------------------------------------------- staging and tokens

ROW_KEY = ["batch_id", "source_file", "_h1", "_h2", "_k"]
KEPT = "_kept"
DERIVED = (KEPT, "batch_id", "timestamp", "_commit_time", "feed", "masked_zip_4_chars", "masked_zip_2_chars", "zip_token")


def with_row_key(rows: DataFrame) -> DataFrame:
    """Identify each row within its batch and file by two hashes of its content and its
    occurrence number among identical rows, which are interchangeable."""
    content = [F.col(c) for c in sorted(rows.columns) if c not in DERIVED]
    nulls = [c.isNull() for c in content]
    keyed = rows.withColumn("_h1", F.xxhash64(*content, *nulls)).withColumn("_h2", F.hash(*content, *nulls))
    copies = Window.partitionBy("batch_id", "source_file", "_h1", "_h2").orderBy("_h1")
    return keyed.withColumn("_k", F.row_number().over(copies))


def stage_batches(spark: SparkSession, rows: DataFrame, lake: Lake, feed: str,
                  token: Column | None = None, batches: DataFrame | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Tokenize the batches of ``rows`` (column ``batch_id``) and return them with tokens.

    The rows are written once, as they come, with padded ``zip``, both masks and a fresh ``zip_token``, below the restricted
    root. Everything else, the token map first, is read from there, so a token is drawn once however often tasks run again. A batch that
    was staged before keeps the tokens of its rows: a retry finds them by the rows' content. ``batches`` (one row per
    ``batch_id``) saves a pass when the caller knows them. With ``keys``, rows are stored batch by batch, so that no later write has to
    sort them out again, and ``_kept`` marks the row of each key that the batch's commit keeps.
    """
    fresh = add_zip_columns(rows.repartitionByRange("batch_id", "submission_id") if keys else rows, token=token)
    if keys:
        fresh = with_kept_rows(fresh, keys)
    staged_before = read_parquet_or_none(spark, lake.staged(feed))
    if staged_before is not None:
        batches = batches if batches is not None else rows.select("batch_id").distinct()
        known = staged_before.join(batches, "batch_id", "left_semi")
        if not known.isEmpty():
            newest = known.groupBy("batch_id").agg(F.max("staging").alias("staging"))
            stored = [c for c in fresh.columns if c != KEPT]
            tokens = with_row_key(known.join(newest, ["batch_id", "staging"]).drop("staging").select(stored))
            tokens = tokens.select(*ROW_KEY, F.col("zip_token").alias("_known"))
            fresh = (with_row_key(fresh).join(tokens, ROW_KEY, "left").withColumn("zip_token", F.coalesce("_known", "zip_token"))
                     .select(fresh.columns).hint("rebalance", "batch_id"))
    number = 1 if staged_before is None else (staged_before.agg(F.max("staging")).first()[0] or 0) + 1
    folder = f"{lake.staged(feed)}/staging={number}"
    with wide_rows(fresh.sparkSession):
        fresh.write.mode("overwrite").parquet(folder, compression="zstd")
    staged = spark.read.schema(fresh.schema).parquet(folder).withColumn("feed", F.lit(feed))
    pairs = staged.select("zip_token", "zip", "feed", "batch_id")
    ((pairs if keys else pairs.hint("rebalance", "batch_id")).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("feed", "batch_id").parquet(lake.token_map, compression="zstd"))
    return staged


def read_token_map(spark: SparkSession, lake: Lake) -> DataFrame:
    """The token map, read only from the restricted root."""
    return spark.read.parquet(lake.token_map)


def read_raw(spark: SparkSession, lake: Lake, feed: str) -> DataFrame:
    """The raw batches of one feed as written (headed CSV, declared types, no clear ZIP)."""
    from quayside.sources.csv_files import read_csv
    schema = raw_overnight_schema() if feed == OVERNIGHT else raw_intraday_schema()
    return read_csv(spark, lake.raw(feed), schema, folder_col="batch_id", folder_type="int")


def raw_overnight_schema():
    """Schema of a raw overnight batch: the feed without zip, the ZIP columns, the file."""
    from pyspark.sql import types as T

    from quayside.schemas import OVERNIGHT_FEED_SCHEMA
    fields = [f for f in OVERNIGHT_FEED_SCHEMA.fields if f.name != "zip"]
    fields += [T.StructField(c, T.StringType()) for c in ("masked_zip_4_chars", "masked_zip_2_chars", "zip_token",
                                                          "source_file")]
    return T.StructType(fields)


def raw_intraday_schema():
    """Schema of a raw intraday batch: the thirteen intraday columns and the file."""
    from pyspark.sql import types as T
    ints = {"year_built", "building_value"}
    fields = [T.StructField(c, T.LongType() if c == "submission_id" else T.IntegerType() if c in ints
                            else T.StringType()) for c in RAW_INTRADAY_NAMES]
    return T.StructType(fields + [T.StructField("source_file", T.StringType())])


# ---------------------------------------------------------------- overnight

def overnight_catalog(feed: DataFrame, first_number: int = 1, after: int = 0) -> DataFrame:
    """One row per landed file: its ``batch_id`` (the commit number), ingest ``timestamp``, later than ``after``,
    and ``_commit_time``."""
    return changes.commit_catalog(feed, first_number=first_number, after=after).select(
        "source_file", F.col("commit_number").alias("batch_id"), "timestamp", "_commit_time")


def next_batch_number(spark: SparkSession, lake: Lake) -> int:
    """The first number that no stored commit, token pair or ingested file has. A batch that changed nothing has
    no commit but has tokens, so its number isn't given out again."""
    used = [last_commit(spark, lake)]
    for path in (lake.token_map, lake.batches):
        table = read_parquet_or_none(spark, path)
        if table is not None:
            used.append(table.agg(F.max("batch_id")).first()[0] or 0)
    return max(used) + 1


def register_files(spark: SparkSession, feed: DataFrame, lake: Lake) -> DataFrame:
    """The catalog of a feed's files, as :func:`overnight_catalog` gives it. A file that was ingested before, going
    by its name and arrival, keeps its number; others, corrected files sent again among them, get the next ones."""
    files = feed.groupBy("source_file").agg(F.min("file_arrived_at").alias("file_arrived_at"))
    known, after = read_parquet_or_none(spark, lake.batches), 0
    if known is not None:
        after = known.agg(F.max("timestamp")).first()[0] or 0
        files = files.join(known, ["source_file", "file_arrived_at"], "left_anti")
    fresh = changes.commit_catalog(files, first_number=next_batch_number(spark, lake), after=after).select(
        "source_file", F.col("arrived_at").alias("file_arrived_at"), F.col("commit_number").alias("batch_id"), "timestamp",
        "_commit_time")
    fresh.write.mode("append").parquet(lake.batches)
    arrived = feed.groupBy("source_file").agg(F.min("file_arrived_at").alias("file_arrived_at"))
    return spark.read.parquet(lake.batches).join(arrived, ["source_file", "file_arrived_at"], "left_semi").drop("file_arrived_at")


def overnight_rows(feed: DataFrame, first_number: int = 1, catalog: DataFrame | None = None) -> DataFrame:
    """Feed rows with their commit. The file catalog is one row per file and joins
    size-checked."""
    catalog = catalog if catalog is not None else overnight_catalog(feed, first_number)
    return join_small(feed, catalog, "source_file")


def clean_overnight(raw: DataFrame) -> DataFrame:
    """Overnight cleaning: submission day to ``yyyy/MM/dd`` (null if unparsable) and a
    null underwriter to ``""``."""
    return (raw.withColumn("submitted_on", iso_day_path("submitted_on"))
               .withColumn("underwriter", default_empty("underwriter")))


def with_kept_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mark by ``_kept`` one row per batch and key (as cleaned). Ties between differing rows of one file are broken by the
    feed values only, so the same row wins on every run whatever tokens or commit times were assigned."""
    cleaned = {"submitted_on": iso_day_path("submitted_on"), "underwriter": default_empty("underwriter")}
    values = [cleaned.get(c, F.col(c)) for c in CURRENT_NAMES if c not in ("zip_token", "timestamp")]
    stable = F.xxhash64(*values, *[v.isNull() for v in values])
    order = Window.partitionBy("batch_id", "submission_id", *[cleaned.get(k, F.col(k)) for k in keys if k != "submission_id"]).orderBy(stable.desc())
    return rows.withColumn(KEPT, F.row_number().over(order) == 1)


def overnight_commits(staged: DataFrame, keys=("submission_id",)) -> DataFrame:
    """The rows each overnight commit writes: cleaned, one per key, with lineage."""
    kept = staged if KEPT in staged.columns else with_kept_rows(staged, keys)
    cleaned = clean_overnight(kept.filter(KEPT)).select(*CURRENT_NAMES, F.col("batch_id").cast("int").alias("commit_number"), "_commit_time")
    return changes.with_lineage(cleaned)


def ingest_overnight(spark: SparkSession, feed: DataFrame, lake: Lake, keys=("submission_id",),
                     write_raw: bool = True, first_number: int | None = None) -> Lake:
    """Tokenize every landed overnight file, write raw batches, token pairs and commits.

    ``feed`` holds the 77 feed columns plus ``source_file`` and ``file_arrived_at``; its
    files become commits in arrival order, after those that the lake has. A file ingested before is written again
    as the same commit. ``first_number`` is for callers that keep their own record of numbers.
    """
    if first_number is None:
        catalog = register_files(spark, feed, lake)
    else:
        catalog = overnight_catalog(feed, first_number, last_ingest_time(spark, lake, first_number))
    staged = stage_batches(spark, overnight_rows(feed, catalog=catalog), lake, OVERNIGHT,
                           batches=catalog.select("batch_id"), keys=keys)
    history_path = lake.history if tuple(keys) == ("submission_id",) else lake.history + "_by_" + "_".join(keys)
    with small_reads(spark), wide_rows(spark):
        if write_raw:
            raw = staged.select(*RAW_OVERNIGHT_NAMES, "source_file", "batch_id")
            write_csv(raw, lake.raw(OVERNIGHT), folder_col="batch_id", mode="overwrite", clustered=True)
        changes.write_commits(overnight_commits(staged, keys), history_path, clustered=True)
    return lake


def history(spark: SparkSession, lake: Lake, keys=("submission_id",)) -> DataFrame:
    path = lake.history if tuple(keys) == ("submission_id",) else lake.history + "_by_" + "_".join(keys)
    return changes.read_history(spark, path)


def compacted_through(spark: SparkSession, lake: Lake) -> int:
    """The last commit folded into the newest compacted snapshot (0 when there is none)."""
    c = read_parquet_or_none(spark, lake.compacted)
    if c is None:
        return 0
    return c.select("through").agg(F.max("through")).first()[0] or 0


def current_snapshot(spark: SparkSession, lake: Lake, as_of: int | None = None, keys=("submission_id",),
                     only: DataFrame | None = None) -> DataFrame:
    """The current version of every key, as of commit ``as_of`` (default: the latest); with ``only``, of the keys in it.

    When a compacted snapshot covers commits up to ``k`` <= ``as_of``, only that snapshot
    and the commits after ``k`` are ranked, so the cost follows the table's size and the
    recent commits rather than the whole history.
    """
    h = with_file_position(history(spark, lake, keys))
    k = compacted_through(spark, lake) if tuple(keys) == ("submission_id",) else 0
    if k == 0 or (as_of is not None and as_of < k):
        return changes.snapshot(h, list(keys), as_of, only)
    base = with_file_position(spark.read.parquet(f"{lake.compacted}/through={k}")
                              .withColumn("_file_name", F.col("_metadata.file_name"))).select(*h.columns)
    recent = h.filter(F.col("commit_number") > k)
    return changes.snapshot(base.unionByName(recent), list(keys), as_of, only)


def compact(spark: SparkSession, lake: Lake) -> int:
    """Write the current snapshot, lineage included, as the base for later snapshots.

    Each compaction goes to its own ``through=<commit>`` folder, so readers of an earlier
    base are never disturbed and a retry rewrites only its own folder. Returns the commit
    it covers.
    """
    through = last_commit(spark, lake)
    if through == 0 or through == compacted_through(spark, lake):
        return through
    snap = current_snapshot(spark, lake).drop("_file_name")
    snap.write.mode("overwrite").parquet(f"{lake.compacted}/through={through}", compression="zstd")
    return through


def last_commit(spark: SparkSession, lake: Lake) -> int:
    """Number of the latest stored commit (0 when the table is empty)."""
    h = read_parquet_or_none(spark, lake.history)
    if h is None:
        return 0
    return h.agg(F.max("commit_number")).first()[0] or 0


def last_ingest_time(spark: SparkSession, lake: Lake, commit_number: int) -> int:
    """The latest ingest time stored by a commit before ``commit_number`` (0 when there is none)."""
    h = read_parquet_or_none(spark, lake.history)
    if h is None:
        return 0
    return h.filter(F.col("commit_number") < commit_number).agg(F.max("timestamp")).first()[0] or 0


def next_commit_time(spark: SparkSession, lake: Lake, commit_number: int) -> str:
    """A commit identifier for a commit made now: UTC time to the second, then the padded
    commit number, never sorting before an earlier commit's identifier. A commit that is
    written again keeps the identifier that it has."""
    now = spark.range(1).select(utc_format(F.current_timestamp(), "yyyyMMddHHmmss")).first()[0]
    h = read_parquet_or_none(spark, lake.history)
    if h is not None and (stored := h.filter(F.col("commit_number") == commit_number).first()) is not None:
        return stored["_commit_time"]
    prev = (h.agg(F.max("_commit_time")).first()[0] if h is not None else None) or ""
    return max(now, prev[:14]) + str(commit_number).rjust(9, "0")


# ---------------------------------------------------------------- intraday

def conform_intraday(elements: DataFrame) -> DataFrame:
    """Submission elements to the intraday columns: renamed, id and numbers typed, day
    rewritten ``yyyy/MM/dd``. ZIP stays text for tokenizing."""
    renamed = elements.withColumnsRenamed(XML_TO_COLUMN)
    return (renamed.withColumn("submission_id", F.trim(F.col("submission_id")).try_cast("bigint"))
                   .withColumn("submitted_on", us_day_path(F.col("submitted_on")))
                   .withColumn("year_built", F.col("year_built").try_cast("int"))
                   .withColumn("building_value", F.col("building_value").try_cast("int")))


def tokenize_intraday(spark: SparkSession, messages: DataFrame, lake: Lake, batch_id: int,
                      raw_folder: str = "batch_id") -> DataFrame:
    """Parse, conform and tokenize every message as one batch; returns the stored rows.

    Bodies that are not well-formed are written to the intraday quarantine with their
    source file. The raw batch is written as headed CSV, one folder per ``raw_folder``.
    Messages are small, so very many lie in one stored piece; they are dealt out to all tasks and parsed once.
    """
    dealt = messages.select("message_id", "source_file", "arrived_at", "body").repartition("source_file", "message_id")
    parsed = parse_messages(dealt).drop("body").persist()
    (malformed_messages(parsed).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(lake.quarantine(INTRADAY)))
    rows = conform_intraday(submission_elements(parsed)).withColumn("batch_id", F.lit(batch_id))
    staged = stage_batches(spark, rows, lake, INTRADAY)
    parsed.unpersist()
    raw = staged.select(*RAW_INTRADAY_NAMES, "source_file", "batch_id")
    write_csv(raw, lake.raw(INTRADAY), folder_col=raw_folder, mode="overwrite", clustered=raw_folder == "batch_id")
    return staged


def latest_updates(updates: DataFrame) -> DataFrame:
    """The latest update per submission id: by arrival, then file name, then element order."""
    known = updates.filter(F.col("submission_id").isNotNull())
    return changes.latest_per_key(known, ["submission_id"],
                                  [F.col("arrived_at").desc(), F.col("source_file").desc(),
                                   F.col("element_index").desc()], tiebreak=F.lit(0))


def patch_current(current: DataFrame, updates: DataFrame, commit_number: int, commit_time: str,
                  ignore_nulls: bool = False) -> DataFrame:
    """Rows of ``current`` changed by the latest update per id, as a new commit."""
    latest = latest_updates(updates)
    data = current.select(*CURRENT_NAMES)
    patched = changes.patch(data, latest, PATCH_COLUMNS, ignore_nulls=ignore_nulls,
                            keep_together=[["masked_zip_4_chars", "masked_zip_2_chars", "zip_token"]],
                            present_flag={"masked_zip_4_chars": "zip"} if ignore_nulls else None)
    rows = (patched.withColumn("commit_number", F.lit(commit_number))
                   .withColumn("_commit_time", F.lit(commit_time)))
    return changes.with_lineage(rows)


def orphan_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Every update whose id is null or unknown, kept for a later replay."""
    return updates.join(current.select("submission_id"), "submission_id", "left_anti")


def ingest_intraday(spark: SparkSession, messages: DataFrame, lake: Lake, ignore_nulls: bool = False) -> DataFrame:
    """Patch known submissions from all ``messages`` as the next commit.

    Returns the updates that matched no current submission. Empty input writes an empty
    commit and changes nothing.
    """
    if messages.isEmpty():
        return conform_intraday(read_submission_elements(messages))
    commit_number = next_batch_number(spark, lake)
    staged = tokenize_intraday(spark, messages, lake, commit_number)
    current = current_snapshot(spark, lake)
    commit_time = next_commit_time(spark, lake, commit_number)
    known = current_snapshot(spark, lake, only=staged)
    changes.write_commits(patch_current(known, staged, commit_number, commit_time, ignore_nulls), lake.history, clustered=True)
    return orphan_updates(current, staged)


# ---------------------------------------------------------------- reports

def refresh_reports(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rewrite ``submissions_all`` and the location report from the current snapshot.

    The snapshot is compacted (written once, with lineage, as the base for later reads),
    ``submissions_all`` is its data columns, and the report aggregates the stored copy,
    reading only the five columns it needs. Returns the report, read back in report order.
    """
    with small_reads(spark), wide_rows(spark):
        through = compact(spark, lake)
        base = spark.read.parquet(f"{lake.compacted}/through={through}") if through else current_snapshot(spark, lake)
        changes.drop_lineage(base).drop("through").write.mode("overwrite").parquet(lake.submissions_all, compression="zstd")
    report = sort_report(submissions_by_location(spark.read.parquet(lake.submissions_all)))
    report.write.mode("overwrite").parquet(lake.by_location)
    return read_location_report(spark, lake)


def read_location_report(spark: SparkSession, lake: Lake) -> DataFrame:
    return sort_report(spark.read.parquet(lake.by_location))


def snapshot_columns(df: DataFrame) -> DataFrame:
    """The columns an ingest job returns from the current table."""
    return df.select(*SNAPSHOT_NAMES)


# ---------------------------------------------------------------- arrivals in order

def apply_in_arrival_order(spark: SparkSession, lake: Lake, files: DataFrame, messages: DataFrame,
                           first_number: int) -> int:
    """Apply overnight files and intraday messages that arrived interleaved, in one pass.

    ``files`` holds feed rows with ``source_file``, ``file_arrived_at`` and ``_pos`` (the
    arrival position of the file); ``messages`` holds message rows with ``_pos``. Applying
    them one by one is equivalent to: every file becomes a commit in arrival order, then
    each id takes the latest patch that arrived after its last overnight version in this
    batch (or any patch, when the id was already stored and no file rewrote it). A patch
    for an id that did not exist yet is lost. The patched rows form one more commit.
    Returns the next free commit number.
    """
    n_files = files.select("source_file").distinct().count()
    if n_files:
        ingest_overnight(spark, files.drop("_pos"), lake, first_number=first_number)
    patch_number = first_number + n_files
    if messages.isEmpty():
        return patch_number
    staged = tokenize_intraday(spark, messages.drop("_pos"), lake, patch_number)
    positions = messages.select("source_file", "_pos").distinct()
    updates = staged.join(positions, "source_file")
    rewritten = files.groupBy("submission_id").agg(F.max("_pos").alias("_base"))
    later = updates.join(rewritten, "submission_id", "left").filter(
        F.col("_base").isNull() | (F.col("_pos") > F.col("_base")))
    latest = changes.latest_per_key(later.filter(F.col("submission_id").isNotNull()), ["submission_id"],
                                    [F.col("_pos").desc(), F.col("element_index").desc()], tiebreak=F.lit(0))
    current = current_snapshot(spark, lake, only=latest).select(*CURRENT_NAMES)
    patched = changes.patch(current, latest, PATCH_COLUMNS,
                            keep_together=[["masked_zip_4_chars", "masked_zip_2_chars", "zip_token"]],
                            present_flag={"masked_zip_4_chars": "zip"})
    rows = (patched.withColumn("commit_number", F.lit(patch_number))
                   .withColumn("_commit_time", F.lit(next_commit_time(spark, lake, patch_number))))
    changes.write_commits(changes.with_lineage(rows), lake.history)
    return patch_number + 1
