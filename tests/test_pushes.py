"""Push-log reports against SQL, and latency quantiles against exact ranks."""

from __future__ import annotations

import numpy as np
import pytest

from commitlake.plans import pushes as P
from tests.compare import assert_same_rows

CASES = [
    ("current_refs", P.current_refs_job, P.CURRENT_REFS_SQL),
    ("branch_lifetimes", P.branch_lifetimes_job, P.BRANCH_LIFETIMES_SQL),
    ("normalized_tags", P.normalized_tags_job, P.NORMALIZED_TAGS_SQL),
    ("latest_release", P.latest_release_job, P.LATEST_RELEASE_SQL),
    ("stale_base_pushes", P.stale_base_pushes_job, P.STALE_BASE_PUSHES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, medium_dir, name, job, sql):
    assert_same_rows(job(spark, medium_dir), sql, medium_dir)


def test_latency_quantiles_within_rank_error(spark, medium_dir):
    from commitlake.sources import read_export
    pushes = read_export(spark, medium_dir, "ref_updates")
    commits = read_export(spark, medium_dir, "commits")
    exact = P.push_latencies(pushes, commits).toPandas()
    got = P.push_latency_quantiles(pushes, commits).toPandas().set_index("repo_id")
    for repo, grp in exact.groupby("repo_id"):
        lat = np.sort(grp["latency"].to_numpy())
        n = len(lat)
        row = got.loc[repo]
        assert row["n_pushes"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo = np.searchsorted(lat, row[col], side="left")
            hi = np.searchsorted(lat, row[col], side="right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (repo, col)
