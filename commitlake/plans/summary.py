"""One overview row per repository across all five exports.

Every measure is a per-repository aggregate computed on its own export with
map-side partial aggregation (distinct counts first collapse to one row per
(repository, value) before the shuffle), so the largest repository adds only
partial rows, never one oversized group.  The per-repository results are small
and are joined to the repository list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.functions.tags import BRANCH_PREFIX, is_branch
from commitlake.operators.dedup import LINE_KEY, distinct_commits
from commitlake.plans.pushes import current_refs, last_pushes, normalized_tags
from commitlake.sources import read_export


def repo_summary(repos: DataFrame, commits: DataFrame, changes: DataFrame,
                 lines: DataFrame, pushes: DataFrame) -> DataFrame:
    dc = distinct_commits(commits).select("commit_hash", "repo_id", "author_name")
    commit_stats = dc.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("n_commits"), F.countDistinct("author_name").alias("n_authors"))
    path_stats = (changes.select("commit_hash", "path").join(dc.select("commit_hash", "repo_id"),
                                                              "commit_hash")
                  .groupBy("repo_id").agg(F.countDistinct("path").alias("n_paths")))
    line_rows = lines.select("repo_id", *LINE_KEY).dropDuplicates(LINE_KEY)
    line_stats = line_rows.groupBy("repo_id").agg(
        F.countDistinct("commit_hash", "path").alias("n_versions"),
        F.count(F.lit(1)).alias("n_lines"))
    tag_stats = normalized_tags(pushes).groupBy("repo_id").agg(F.count(F.lit(1)).alias("n_tags"))
    push_stats = pushes.groupBy("repo_id").agg(F.max("pushed_at").alias("last_push_at"))
    out = repos.select("repo_id", "owner", "repo_name")
    for part in (commit_stats, path_stats, line_stats, tag_stats, push_stats):
        out = out.join(part, "repo_id", "left")
    counts = ["n_commits", "n_authors", "n_paths", "n_versions", "n_lines", "n_tags"]
    return out.select("repo_id", "owner", "repo_name",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
                      "last_push_at")


REPO_SUMMARY_SQL = """
WITH dc AS (SELECT DISTINCT commit_hash, repo_id, author_name FROM commits),
cs AS (SELECT repo_id, count(*) AS n_commits, count(DISTINCT author_name) AS n_authors
       FROM dc GROUP BY repo_id),
ps AS (SELECT dc.repo_id, count(DISTINCT fc.path) AS n_paths
       FROM file_changes fc JOIN dc ON dc.commit_hash = fc.commit_hash GROUP BY dc.repo_id),
dl AS (SELECT DISTINCT repo_id, commit_hash, path, line_no FROM file_lines),
ls AS (SELECT repo_id, count(DISTINCT (commit_hash, path)) AS n_versions, count(*) AS n_lines
       FROM dl GROUP BY repo_id),
ts AS (SELECT repo_id, count(DISTINCT lower(regexp_replace(substr(ref_name, 11), '^[vV]', '')))
                 AS n_tags
       FROM ref_updates
       WHERE starts_with(ref_name, 'refs/tags/') AND new_hash IS NOT NULL GROUP BY repo_id),
pu AS (SELECT repo_id, max(pushed_at) AS last_push_at FROM ref_updates GROUP BY repo_id)
SELECT r.repo_id, r.owner, r.repo_name,
       CAST(coalesce(cs.n_commits, 0) AS BIGINT) AS n_commits,
       CAST(coalesce(cs.n_authors, 0) AS BIGINT) AS n_authors,
       CAST(coalesce(ps.n_paths, 0) AS BIGINT) AS n_paths,
       CAST(coalesce(ls.n_versions, 0) AS BIGINT) AS n_versions,
       CAST(coalesce(ls.n_lines, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(ts.n_tags, 0) AS BIGINT) AS n_tags,
       pu.last_push_at
FROM repos r LEFT JOIN cs USING (repo_id) LEFT JOIN ps USING (repo_id)
LEFT JOIN ls USING (repo_id) LEFT JOIN ts USING (repo_id) LEFT JOIN pu USING (repo_id)
"""


def repo_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all five exports under ``data_dir`` and build the repository overview."""
    t = {n: read_export(spark, data_dir, n)
         for n in ("repos", "commits", "file_changes", "file_lines", "ref_updates")}
    return repo_summary(t["repos"], t["commits"], t["file_changes"], t["file_lines"],
                        t["ref_updates"])


def default_branch_status(repos: DataFrame, pushes: DataFrame) -> DataFrame:
    """Whether each repository's declared default branch exists after the last pushes.

    One row per repository: its default branch (null if none declared),
    whether ``refs/heads/<default>`` currently points somewhere, its head
    and last push time, and how many branches exist now.  A declared default
    that was never pushed or was deleted shows ``branch_exists = false``.
    """
    last = last_pushes(pushes).where(is_branch(F.col("ref_name")))
    live = current_refs(pushes).where(is_branch(F.col("ref_name")))
    n_live = live.groupBy("repo_id").agg(F.count(F.lit(1)).alias("n_branches"))
    default = repos.select("repo_id", "default_branch",
                           F.concat(F.lit(BRANCH_PREFIX), "default_branch").alias("ref_name"))
    state = last.select("repo_id", "ref_name", F.col("new_hash").alias("head_hash"),
                        F.col("pushed_at").alias("last_push_at"))
    return (default.join(state, ["repo_id", "ref_name"], "left").join(n_live, "repo_id", "left")
            .select("repo_id", "default_branch",
                    F.coalesce(F.col("head_hash").isNotNull(), F.lit(False)).alias("branch_exists"),
                    "head_hash", "last_push_at",
                    F.coalesce("n_branches", F.lit(0)).cast("long").alias("n_branches")))


DEFAULT_BRANCH_STATUS_SQL = """
WITH lp AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY repo_id, ref_name
        ORDER BY pushed_at DESC, new_hash DESC NULLS LAST, pusher DESC,
                 old_hash DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM ref_updates WHERE starts_with(ref_name, 'refs/heads/')))
  WHERE rn = 1),
nb AS (SELECT repo_id, count(*) AS n_branches FROM lp WHERE new_hash IS NOT NULL GROUP BY repo_id)
SELECT r.repo_id, r.default_branch, coalesce(lp.new_hash IS NOT NULL, false) AS branch_exists,
       lp.new_hash AS head_hash, lp.pushed_at AS last_push_at,
       CAST(coalesce(nb.n_branches, 0) AS BIGINT) AS n_branches
FROM repos r
LEFT JOIN lp ON lp.repo_id = r.repo_id AND lp.ref_name = 'refs/heads/' || r.default_branch
LEFT JOIN nb ON nb.repo_id = r.repo_id
"""


def default_branch_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read repos and ref_updates under ``data_dir`` and check each default branch."""
    return default_branch_status(read_export(spark, data_dir, "repos"),
                                 read_export(spark, data_dir, "ref_updates"))
