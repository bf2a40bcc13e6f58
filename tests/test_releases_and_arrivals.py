"""Arrivals, lost commits and releases against recursive SQL, and on a hand-made history."""

from __future__ import annotations

import os

import pytest

from commitlake.plans import arrivals, releases
from tests.compare import assert_same_rows

CASES = [
    ("commit_arrivals", arrivals.commit_arrivals_job, arrivals.COMMIT_ARRIVALS_SQL),
    ("lost_commits", arrivals.lost_commits_job, arrivals.LOST_COMMITS_SQL),
    ("tag_release_notes", releases.tag_release_notes_job, releases.TAG_RELEASE_NOTES_SQL),
    ("release_archives", releases.release_archives_job, releases.RELEASE_ARCHIVES_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, sql, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data), sql, data)
