"""Three-way merges of lines and of branches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import strategies as st
from commitlake.plans.merges import TRIAL_MERGE_SOURCES_SQL, trial_merges, trial_merges_job
from commitlake.sources import SCHEMAS
from tests.compare import assert_same_rows

lines = st.lists(st.sampled_from(["a", "b", "c", "", "汉字"]), max_size=12)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_sources_match_sql(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    merged = trial_merges_job(spark, data).select("repo_id", "ref_name", "path", "base_hash", "source", "blob_hash")
    assert_same_rows(merged, TRIAL_MERGE_SOURCES_SQL, data)


def test_merge_of_a_made_up_branch(spark):
    """Made-up history: main and side part at o and change the same files."""
    t0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    texts = {("o", "f"): "a b c", ("m", "f"): "A b c", ("s", "f"): "a b C", ("o", "g"): "x", ("s", "g"): "y",
             ("m", "new"): "1", ("s", "new"): "2", ("s", "lost"): "3", ("o", "lost"): "4", ("m", "lost"): "5"}
    commits = spark.createDataFrame([(c, 1, ps, "a", None, t0, t0, 0, "") for c, ps in
                                     {"o": [], "m": ["o"], "s": ["o"]}.items()], SCHEMAS["commits"])
    changes = spark.createDataFrame(
        [(c, p, "M", None, t, 1) for (c, p), t in texts.items()] + [("m", "g", "D", None, None, None)],
        SCHEMAS["file_changes"])
    rows = [(1, c, p, i, word) for (c, p), t in texts.items() if (c, p) != ("m", "lost")
            for i, word in enumerate(t.split(), 1)]
    pushes = spark.createDataFrame([(1, f"refs/heads/{n}", None, h, t0, "a") for n, h in (("main", "m"), ("side", "s"))],
                                   "repo_id long, ref_name string, old_hash string, new_hash string, "
                                   "pushed_at timestamp, pusher string")
    repos = spark.createDataFrame([(1, "main")] * 2, "repo_id long, default_branch string")
    got = trial_merges(repos, pushes, commits, changes, spark.createDataFrame(rows, SCHEMAS["file_lines"])).collect()
    assert {r.path: tuple(r)[3:] for r in got} == {
        "f": ("o", "both", None, "A\nb\nC", False),
        "g": ("o", "both", "y", None, True),
        "new": ("o", "both", None, "<<<<<<< target\n1\n=======\n2\n>>>>>>> branch", True),
        "lost": ("o", "both", None, None, True)}
    assert len(got) == 4 and {r.ref_name for r in got} == {"refs/heads/side"}
