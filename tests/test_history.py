"""Commit-history reports against SQL over the same exports."""

from __future__ import annotations

import re

import pytest

from commitlake.plans import history as H
from tests.compare import assert_same_rows

CASES = [
    ("repo_commit_shape", H.repo_commit_shape_job, H.REPO_COMMIT_SHAPE_SQL),
    ("clock_skew_commits", H.clock_skew_commits_job, H.CLOCK_SKEW_COMMITS_SQL),
    ("rebased_commits", H.rebased_commits_job, H.REBASED_COMMITS_SQL),
    ("author_identities", H.author_identities_job, H.AUTHOR_IDENTITIES_SQL),
    ("author_local_daily_activity", H.author_local_daily_activity_job,
     H.AUTHOR_LOCAL_DAILY_ACTIVITY_SQL),
    ("repo_monthly_commits", H.repo_monthly_commits_job, H.REPO_MONTHLY_COMMITS_SQL),
    ("author_retention", H.author_retention_job, H.AUTHOR_RETENTION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, medium_dir, name, job, sql):
    assert_same_rows(job(spark, medium_dir), sql, medium_dir)


def test_version_labels_against_python(spark, medium_dir):
    from tests.compare import duckdb_rows
    pattern = re.compile(r"(?<![^\W_]|\.)[vV]?[0-9]+(?:\.[0-9]+)+", re.UNICODE)
    _, rows = duckdb_rows("SELECT DISTINCT commit_hash, repo_id, message FROM commits", medium_dir)
    want = set()
    for commit, repo, msg in rows:
        for m in pattern.finditer(msg):
            raw = m.group(0)
            want.add((commit, m.start() + 1, raw, raw[1:] if raw[0] in "vV" else raw, repo))
    got = {tuple(r) for r in H.version_labels_in_messages_job(spark, medium_dir).collect()}
    assert got == want
    assert want


def test_label_edge_cases(spark):
    from pyspark.sql import functions as F
    from commitlake.functions.text import labels_with_positions
    # Made-up messages for the test.
    cases = {
        "bump to v1.2.3 and V2.0": [(9, "v1.2.3"), (20, "V2.0")],
        "x1.2 av1.2 .1.2 1.2.": [(17, "1.2")],
        "发布v3.0 版本 4.5.6": [(11, "4.5.6")],
        "1.2.3.4-rc1": [(1, "1.2.3.4")],
        "": [],
    }
    df = spark.createDataFrame([(k,) for k in cases], "message string")
    got = {r.message: [(m.position, m.raw_label) for m in r.m]
           for r in df.select("message", labels_with_positions(F.col("message")).alias("m"))
           .collect()}
    assert got == cases


def test_distinct_authors_within_error(spark, medium_dir):
    from tests.compare import duckdb_rows
    _, rows = duckdb_rows(
        "SELECT repo_id, count(DISTINCT identity) FROM (SELECT repo_id, nullif(lower(regexp_replace("
        "author_email, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')), '') AS identity "
        "FROM commits) WHERE identity IS NOT NULL GROUP BY ROLLUP (repo_id)", medium_dir)
    exact = dict(rows)
    got = {r.repo_id: r.n_authors for r in H.distinct_authors_approx_job(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)


def test_distinct_authors_do_not_hold_a_full_sketch_per_repository(spark, medium_dir):
    """Object aggregation keeps few repositories in memory at once, and small sketches stay small."""
    plan = H.distinct_authors_approx_job(spark, medium_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate(keys=[repo_id" in plan and " HashAggregate(" not in plan
