"""Changed-path reports: churn per path and paths that change together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.operators.dedup import distinct_changes, distinct_commits
from commitlake.plans.jobs import job_of
from commitlake.session import cut_lineage


def changes_with_commit(changes: DataFrame, commits: DataFrame) -> DataFrame:
    """Distinct changes joined to their (distinct) commit; orphans left out.

    Both sides are keyed by commit hash, so the join spreads evenly even when
    one repository holds a large share of the commits.
    """
    c = distinct_commits(commits).select("commit_hash", "repo_id", "author_name",
                                         "committed_at")
    return distinct_changes(changes).join(c, "commit_hash")


def file_churn(changes: DataFrame, commits: DataFrame) -> DataFrame:
    """How often each (repo_id, path) changes, how often it is deleted, and by whom."""
    return changes_with_commit(changes, commits).groupBy("repo_id", "path").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count(F.when(F.col("change_type") == "D", 1)).alias("n_deletes"),
        F.countDistinct("author_name").alias("n_authors"),
        F.min("committed_at").alias("first_changed_at"),
        F.max("committed_at").alias("last_changed_at"))


FILE_CHURN_SQL = """
WITH c AS (SELECT DISTINCT commit_hash, repo_id, author_name, committed_at FROM commits),
fc AS (SELECT DISTINCT commit_hash, path, change_type FROM file_changes)
SELECT c.repo_id, fc.path, CAST(count(DISTINCT fc.commit_hash) AS BIGINT) AS n_changes,
       CAST(count(DISTINCT CASE WHEN fc.change_type = 'D' THEN fc.commit_hash END) AS BIGINT)
           AS n_deletes,
       CAST(count(DISTINCT c.author_name) AS BIGINT) AS n_authors,
       min(c.committed_at) AS first_changed_at, max(c.committed_at) AS last_changed_at
FROM fc JOIN c ON c.commit_hash = fc.commit_hash
GROUP BY c.repo_id, fc.path
"""


def co_changed_paths(changes: DataFrame, commits: DataFrame, min_commits: int = 2) -> DataFrame:
    """Pairs of paths of one repository changed together in ``min_commits``+ commits.

    A path changed in fewer commits cannot be part of a pair, so such paths,
    most of those of a large import, are dropped before commits are joined with
    themselves.
    """
    touched = changes_with_commit(changes, commits).select("commit_hash", "repo_id", "path")
    often = (touched.groupBy("repo_id", "path").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= min_commits).select("repo_id", "path"))
    touched = cut_lineage(touched.join(often, ["repo_id", "path"]), "touched")
    a = touched.select("commit_hash", "repo_id", F.col("path").alias("path_a"))
    b = touched.select("commit_hash", F.col("path").alias("path_b"))
    return (a.join(b, "commit_hash").where(F.col("path_a") < F.col("path_b"))
            .groupBy("repo_id", "path_a", "path_b").agg(F.count(F.lit(1)).alias("n_commits"))
            .where(F.col("n_commits") >= min_commits))


CO_CHANGED_PATHS_SQL = """
WITH c AS (SELECT DISTINCT commit_hash, repo_id FROM commits),
t AS (SELECT DISTINCT fc.commit_hash, c.repo_id, fc.path
      FROM file_changes fc JOIN c ON c.commit_hash = fc.commit_hash)
SELECT a.repo_id, a.path AS path_a, b.path AS path_b, CAST(count(*) AS BIGINT) AS n_commits
FROM t a JOIN t b ON a.commit_hash = b.commit_hash AND encode(a.path) < encode(b.path)
GROUP BY a.repo_id, a.path, b.path HAVING count(*) >= 2
"""


file_churn_job = job_of(file_churn, "file_changes", "commits")
co_changed_paths_job = job_of(co_changed_paths, "file_changes", "commits")
