"""Ingest jobs: validate an export, quarantine bad rows with a reason, drop
repeated rows and write a clean table.

Each job writes two Parquet tables under the folder it is given, ``clean``
and ``quarantine``, and returns the clean table as read back from storage.
The classified rows are persisted (not checkpointed) between the two writes,
so a lost executor recomputes its blocks from the source.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlake.functions.tags import BRANCH_PREFIX, TAG_PREFIX
from commitlake.operators.dedup import CHANGE_KEY, LINE_KEY, VERSION_KEY
from commitlake.session import scratch_path
from commitlake.sources import read_export

HASH_PATTERN = r"^[0-9a-f]{40}\z"


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check, null when all pass (a null check fails)."""
    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def _write_split(classified: DataFrame, out_dir: str, clean: DataFrame,
                 quarantine: DataFrame) -> DataFrame:
    classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
        clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
    finally:
        classified.unpersist()
    return classified.sparkSession.read.parquet(f"{out_dir}/clean")


def validate_commits(commits: DataFrame, repos: DataFrame) -> DataFrame:
    """Commit rows with ``reason`` (null when valid)."""
    known = repos.select("repo_id", F.lit(True).alias("_repo_known")).distinct()
    checked = commits.join(known, "repo_id", "left")
    reason = _first_failure([
        ("bad_commit_hash", F.col("commit_hash").rlike(HASH_PATTERN)),
        ("bad_parent_hash", F.forall("parent_hashes", lambda p: p.rlike(HASH_PATTERN))),
        ("unknown_repo", F.col("_repo_known")),
        ("missing_committed_at", F.col("committed_at").isNotNull()),
    ])
    return checked.withColumn("reason", reason).select(*commits.columns, "reason")


def clean_commits(commits: DataFrame, repos: DataFrame) -> DataFrame:
    """Valid commits, one row per commit hash, values exactly as exported."""
    return (validate_commits(commits, repos).where(F.col("reason").isNull())
            .drop("reason").dropDuplicates(["commit_hash"]))


def ingest_commits(commits: DataFrame, repos: DataFrame, out_dir: str) -> DataFrame:
    classified = validate_commits(commits, repos)
    clean = (classified.where(F.col("reason").isNull()).drop("reason")
             .dropDuplicates(["commit_hash"]))
    return _write_split(classified, out_dir, clean, classified.where(F.col("reason").isNotNull()))


def ingest_file_changes(changes: DataFrame, commits: DataFrame, out_dir: str) -> DataFrame:
    known = commits.select("commit_hash", F.lit(True).alias("_commit_known")).distinct()
    ct = F.col("change_type")
    is_r, is_d = ct == "R", ct == "D"
    reason = _first_failure([
        ("bad_change_type", ct.isin("A", "M", "D", "R")),
        ("old_path_rule", F.col("old_path").isNotNull() == is_r),
        ("blob_rule", F.col("blob_hash").isNull() == is_d),
        ("size_rule", F.col("size_bytes").isNull() == is_d),
        ("unknown_commit", F.col("_commit_known")),
    ])
    classified = (changes.join(known, "commit_hash", "left").withColumn("reason", reason)
                  .select(*changes.columns, "reason"))
    clean = classified.where(F.col("reason").isNull()).drop("reason").dropDuplicates(CHANGE_KEY)
    return _write_split(classified, out_dir, clean, classified.where(F.col("reason").isNotNull()))


def ingest_file_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Deduplicate lines, quarantine versions whose line numbers are not 1..n.

    The table is range-partitioned by (repo_id, commit_hash, path) and sorted
    within files, so each file covers a narrow band of repositories and
    Parquet min/max statistics let a reader of one repository skip the rest.
    The range includes the version, so the largest repository is spread over
    many writers instead of stalling one.
    """
    spark = lines.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["repo_id", *VERSION_KEY]
    ranged = lines.repartitionByRange(n_parts, *order).dropDuplicates(["repo_id", *LINE_KEY])
    w = Window.partitionBy(*order)
    classified = (ranged
                  .withColumn("_n", F.count(F.lit(1)).over(w))
                  .withColumn("_lo", F.min("line_no").over(w))
                  .withColumn("_hi", F.max("line_no").over(w))
                  .withColumn("reason", F.when((F.col("_lo") != 1) | (F.col("_hi") != F.col("_n")),
                                               F.lit("line_numbers_not_contiguous")))
                  .drop("_n", "_lo", "_hi"))
    cols = ["repo_id", "commit_hash", "path", "line_no", "text"]
    clean = (classified.where(F.col("reason").isNull()).select(*cols)
             .sortWithinPartitions(*order, "line_no"))
    return _write_split(classified, out_dir, clean, classified.where(F.col("reason").isNotNull()))


def ingest_ref_updates(pushes: DataFrame, out_dir: str) -> DataFrame:
    ref = F.col("ref_name")
    reason = _first_failure([
        ("bad_ref_name", ref.startswith(BRANCH_PREFIX) | ref.startswith(TAG_PREFIX)),
        ("no_hash", F.col("old_hash").isNotNull() | F.col("new_hash").isNotNull()),
    ])
    classified = pushes.distinct().withColumn("reason", reason)
    clean = classified.where(F.col("reason").isNull()).drop("reason")
    return _write_split(classified, out_dir, clean, classified.where(F.col("reason").isNotNull()))


def merge_commit_batch(table_dir: str, batch: DataFrame, repos: DataFrame) -> DataFrame:
    """Merge a batch of exported commits into a clean commit table, idempotently.

    Equal hashes mean equal rows, so a merge only appends valid batch commits
    whose hash the table lacks; rows already present stay untouched and a
    repeated merge appends nothing.  Only the table's hash column is read to
    decide, and the append is committed by Spark's file commit protocol.
    """
    spark = batch.sparkSession
    present = spark.read.parquet(table_dir).select("commit_hash")
    new_rows = clean_commits(batch, repos).join(present, "commit_hash", "left_anti")
    new_rows.write.mode("append").parquet(table_dir)
    return spark.read.parquet(table_dir)


def _ingest_job(fn, *tables):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        out = scratch_path(spark, fn.__name__)
        return fn(*[read_export(spark, data_dir, t) for t in tables], out)
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = (f"Read {', '.join(tables)} under ``data_dir``, run ``{fn.__name__}`` into a "
                   "new folder under the checkpoint root and return the clean table.")
    return run


ingest_commits_job = _ingest_job(ingest_commits, "commits", "repos")
ingest_file_changes_job = _ingest_job(ingest_file_changes, "file_changes", "commits")
ingest_file_lines_job = _ingest_job(ingest_file_lines, "file_lines")
ingest_ref_updates_job = _ingest_job(ingest_ref_updates, "ref_updates")


_VALID_HASH = "regexp_full_match({}, '[0-9a-f]{{40}}')"

INGEST_COMMITS_SQL = f"""
SELECT DISTINCT commit_hash, repo_id, parent_hashes, author_name, author_email, authored_at,
       committed_at, tz_offset_min, message
FROM commits
WHERE {_VALID_HASH.format('commit_hash')}
  AND len(list_filter(parent_hashes, lambda p: NOT {_VALID_HASH.format('p')})) = 0
  AND repo_id IN (SELECT repo_id FROM repos) AND committed_at IS NOT NULL
"""

INGEST_FILE_CHANGES_SQL = """
SELECT DISTINCT commit_hash, path, change_type, old_path, blob_hash, size_bytes
FROM file_changes
WHERE change_type IN ('A', 'M', 'D', 'R')
  AND (old_path IS NOT NULL) = (change_type = 'R')
  AND (blob_hash IS NULL) = (change_type = 'D') AND (size_bytes IS NULL) = (change_type = 'D')
  AND commit_hash IN (SELECT commit_hash FROM commits)
"""

INGEST_FILE_LINES_SQL = """
WITH d AS (SELECT DISTINCT repo_id, commit_hash, path, line_no, text FROM file_lines),
v AS (SELECT repo_id, commit_hash, path FROM d GROUP BY repo_id, commit_hash, path
      HAVING min(line_no) = 1 AND max(line_no) = count(*))
SELECT d.* FROM d JOIN v USING (repo_id, commit_hash, path)
"""

INGEST_REF_UPDATES_SQL = """
SELECT DISTINCT repo_id, ref_name, old_hash, new_hash, pushed_at, pusher FROM ref_updates
WHERE (starts_with(ref_name, 'refs/heads/') OR starts_with(ref_name, 'refs/tags/'))
  AND (old_hash IS NOT NULL OR new_hash IS NOT NULL)
"""
