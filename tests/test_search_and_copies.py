"""The search index against plain Python, and commits with equal changes against SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
import regex

from commitlake.plans import copies, search
from commitlake.sources import SCHEMAS
from tests.compare import assert_same_rows

WORD = regex.compile(r"\p{Han}|[[\p{L}\p{Nd}_]--\p{Han}]+", regex.V1)


def test_phrases(spark):
    """Made-up lines of one file."""
    t0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    commits = spark.createDataFrame([("1", 1, [], "ann", None, t0, t0, 0, "")], SCHEMAS["commits"])
    pushes = spark.createDataFrame([(1, "refs/heads/main", None, "1", t0, "ann")], SCHEMAS["ref_updates"])
    changes = spark.createDataFrame([("1", "f", "A", None, None, None)], SCHEMAS["file_changes"])
    texts = ["public int x; public INT y", "int public", "\u4f7f\u7528\u6d4b\u8bd5 v1", "", "\u6d4b\u4f7f"]
    lines = spark.createDataFrame([(1, "1", "f", i, t) for i, t in enumerate(texts, 1)], SCHEMAS["file_lines"])
    index = search.code_search_index(pushes, commits, changes, lines)

    def found(phrase):
        return {r.line_no: r.word_nos for r in search.find_phrase(index, phrase).collect()}
    assert found("Public int") == {1: [1, 4]}
    assert found("int, public") == {2: [1]}
    assert found("\u4f7f\u7528") == {3: [1]}
    assert found("\u8bd5 V1") == {3: [4]}
    assert found("public public") == found("...") == found("absent") == {}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_copied_commits_match_sql(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(copies.copied_commits_job(spark, data), copies.COPIED_COMMITS_SQL, data)


def test_copied_commits_on_a_hand_made_history(spark):
    """Made-up history: 3 repeats on another branch what 2 did; 4 adds the line twice; 5 lacks its lines."""
    t0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    parents = {"1": [], "2": ["1"], "6": ["1"], "3": ["6"], "4": ["1"], "5": ["1"]}
    commits = spark.createDataFrame(
        [(c, 1, p, c, None, t0, t0 + dt.timedelta(int(c)), 0, "") for c, p in parents.items()] * 2,
        SCHEMAS["commits"])
    long = "long " * 100
    texts = {"1": ["a"], "2": ["a", long], "6": ["top", "a"], "3": [long, "top", "a"], "4": ["a", long, long]}
    lines = spark.createDataFrame([(1, c, "f", i, t) for c, ts in texts.items()
                                   for i, t in enumerate(ts, 1)], SCHEMAS["file_lines"])
    changes = spark.createDataFrame([(c, "f", "M" if p else "A", None, None, None)
                                     for c, p in parents.items()], SCHEMAS["file_changes"])
    got = {tuple(r) for r in copies.copied_commits(commits, changes, lines).collect()}
    assert got == {("2", 1, "2", 2), ("3", 1, "2", 2)}


def test_versions_are_compared_by_sums_and_not_line_by_line(spark):
    """Made-up versions: 1 and 2 hold the same lines in another order, 3 holds one of them twice."""
    texts = {"1": ["a", "b", ""], "2": ["", "b", "a"], "3": ["a", "a", "b", ""]}
    lines = spark.createDataFrame([(1, c, "f", i, t) for c, ts in texts.items()
                                   for i, t in enumerate(ts, 1)] * 2, SCHEMAS["file_lines"])
    sums = {r.commit_hash: tuple(r)[2:] for r in copies.line_sums(lines).collect()}
    assert len(sums) == 3 and sums["1"] == sums["2"] != sums["3"]
