"""Ingest jobs against SQL, quarantine contents, per-repository reads, and
idempotent merges."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from commitlake.plans import ingest as G
from commitlake.sources import SCHEMAS, read_export
from tests.compare import assert_same_rows

CASES = [
    ("ingest_commits", G.ingest_commits_job, G.INGEST_COMMITS_SQL),
    ("ingest_file_changes", G.ingest_file_changes_job, G.INGEST_FILE_CHANGES_SQL),
    ("ingest_file_lines", G.ingest_file_lines_job, G.INGEST_FILE_LINES_SQL),
    ("ingest_ref_updates", G.ingest_ref_updates_job, G.INGEST_REF_UPDATES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_dirty_copy(spark, name, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(job(spark, odd), sql, odd)


def test_bad_rows_are_quarantined_with_reason(spark):
    t0 = dt.datetime(2021, 5, 1, tzinfo=dt.timezone.utc)
    good, bad = "a" * 40, "A" * 40
    # Made-up commit rows for the test: one valid, one with an upper-case hash,
    # one with a bad parent, one for an unknown repository.
    rows = [Row(commit_hash=h, repo_id=r, parent_hashes=p, author_name="x", author_email=None,
                authored_at=t0, committed_at=t0, tz_offset_min=0, message="")
            for h, r, p in [(good, 1, []), (bad, 1, []), ("b" * 40, 1, ["zz"]), ("c" * 40, 9, [])]]
    commits = spark.createDataFrame(rows + rows[:1], SCHEMAS["commits"])
    repos = spark.createDataFrame([Row(repo_id=1, owner="o", repo_name="n", description=None,
                                       default_branch=None, created_at=t0)], SCHEMAS["repos"])
    out = tempfile.mkdtemp(prefix="ingest-test-")
    clean = G.ingest_commits(commits, repos, out)
    assert [r.commit_hash for r in clean.collect()] == [good]
    q = {r.commit_hash: r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert q == {bad: "bad_commit_hash", "b" * 40: "bad_parent_hash", "c" * 40: "unknown_repo"}


def test_versions_with_missing_lines_are_quarantined(spark):
    """Made-up versions: one whole, one without its second line and one without its first."""
    rows = [(1, c, "f", n, f"line {n}") for c, numbers in {"whole": (1, 2), "gap": (1, 3), "late": (2, 3)}.items()
            for n in numbers]
    out = tempfile.mkdtemp(prefix="ingest-test-")
    clean = G.ingest_file_lines(spark.createDataFrame(rows + rows[:3], SCHEMAS["file_lines"]), out)
    assert sorted((r.commit_hash, r.line_no) for r in clean.collect()) == [("whole", 1), ("whole", 2)]
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted((r.commit_hash, r.line_no, r.reason) for r in bad) == [
        (c, n, "line_numbers_not_contiguous") for c, n in (("gap", 1), ("gap", 3), ("late", 2), ("late", 3))]


def test_line_table_reads_one_repository_by_pushdown(spark, medium_dir):
    out = tempfile.mkdtemp(prefix="ingest-lines-")
    G.ingest_file_lines(read_export(spark, medium_dir, "file_lines"), out)
    one = spark.read.parquet(f"{out}/clean").where(F.col("repo_id") == 10000000)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(repo_id), EqualTo(repo_id,10000000)]" in plan
    assert one.count() > 0


def test_merge_is_idempotent(spark, small_dir):
    commits = read_export(spark, small_dir, "commits")
    repos = read_export(spark, small_dir, "repos")
    cut = F.lit(dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc))
    table = os.path.join(tempfile.mkdtemp(prefix="merge-test-"), "commits")
    G.clean_commits(commits.where(F.col("committed_at") < cut), repos).write.parquet(table)
    batch = commits.where(F.col("committed_at") >= cut).unionByName(
        commits.where(F.col("committed_at") < cut))
    once = G.merge_commit_batch(table, batch, repos).count()
    twice = G.merge_commit_batch(table, batch, repos).count()
    assert once == twice == G.clean_commits(commits, repos).count()
