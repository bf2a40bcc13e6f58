"""Change reports, the integrity report and the repository overview against SQL."""

from __future__ import annotations

import pytest

from commitlake.plans import changes as CH
from commitlake.plans import integrity as I
from commitlake.plans import summary as S
from tests.compare import assert_same_rows

CASES = [
    ("file_churn", CH.file_churn_job, CH.FILE_CHURN_SQL),
    ("co_changed_paths", CH.co_changed_paths_job, CH.CO_CHANGED_PATHS_SQL),
    ("export_integrity_report", I.export_integrity_report_job, I.EXPORT_INTEGRITY_REPORT_SQL),
    ("repo_summary", S.repo_summary_job, S.REPO_SUMMARY_SQL),
    ("default_branch_status", S.default_branch_status_job, S.DEFAULT_BRANCH_STATUS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, medium_dir, name, job, sql):
    assert_same_rows(job(spark, medium_dir), sql, medium_dir)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_dirty_copy(spark, name, job, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(job(spark, odd), sql, odd)


@pytest.mark.parametrize("least,want", [
    (1, {("a", "b", 3), ("a", "c", 2), ("b", "c", 2), ("a", "d", 1), ("b", "d", 1), ("c", "d", 1)}),
    (2, {("a", "b", 3), ("a", "c", 2), ("b", "c", 2)})])
def test_co_changed_paths_by_hand(spark, least, want):
    touched = {"k1": "abcd", "k2": "abc", "k3": "ab"}
    commits = spark.createDataFrame([(k, 1) for k in touched], "commit_hash string, repo_id long")
    changes = spark.createDataFrame([(k, p) for k, paths in touched.items() for p in paths],
                                    "commit_hash string, path string")
    blank = {"commits": "parent_hashes array<string>, author_name string, author_email string, "
                        "authored_at timestamp, committed_at timestamp, tz_offset_min int, message string",
             "changes": "change_type string, old_path string, blob_hash string, size_bytes long"}
    for column in blank["commits"].split(", "):
        commits = commits.selectExpr("*", f"CAST(NULL AS {column.split()[1]}) AS {column.split()[0]}")
    for column in blank["changes"].split(", "):
        changes = changes.selectExpr("*", f"CAST(NULL AS {column.split()[1]}) AS {column.split()[0]}")
    got = CH.co_changed_paths(changes, commits, least).collect()
    assert {(r.path_a, r.path_b, r.n_commits) for r in got} == want
