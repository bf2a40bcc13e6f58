"""Collapse repeated export rows.

The exports promise that rows equal in their key are full copies, so
deduplicating on the key is the same as deduplicating whole rows but shuffles
less.  All keys include a commit hash, so the shuffle spreads evenly no matter
how large one repository is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

COMMIT_KEY = ["commit_hash"]
CHANGE_KEY = ["commit_hash", "path"]
VERSION_KEY = ["commit_hash", "path"]
LINE_KEY = ["commit_hash", "path", "line_no"]


def distinct_commits(commits: DataFrame) -> DataFrame:
    return commits.dropDuplicates(COMMIT_KEY)


def distinct_changes(changes: DataFrame) -> DataFrame:
    return changes.dropDuplicates(CHANGE_KEY)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (commit_hash, path, line_no).

    Hash-partitioned by the file version, so a following aggregation per
    version (the common next step) reuses this shuffle instead of adding one.
    """
    return lines.repartition(*VERSION_KEY).dropDuplicates(LINE_KEY)


def distinct_pushes(pushes: DataFrame) -> DataFrame:
    """Pushes have no key: rows equal in all columns are one delivery."""
    return pushes.distinct()
