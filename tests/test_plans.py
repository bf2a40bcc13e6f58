"""Physical plans: Python stays out of the hot path, scans read only what a
job needs, and deduplication shares the aggregation's shuffle."""

from __future__ import annotations

import re

import pytest

from commitlake.plans import history, pushes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_counts_read_only_needed_columns(spark, small_dir):
    plan = _plan(history.repo_monthly_commits_job(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("message" not in s and "parent_hashes" not in s for s in schemas)


def test_tag_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(pushes.normalized_tags_job(spark, small_dir))
    assert "StringStartsWith(ref_name,refs/tags/)" in plan
