"""Cross-export integrity report: repeated rows and broken references.

Each check is one aggregate producing a single row; the union runs as one
job.  Anti-joins are keyed by commit hash or file version, so they spread
evenly whatever the repository sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.operators.dedup import (CHANGE_KEY, COMMIT_KEY, LINE_KEY, VERSION_KEY,
                                        distinct_changes, distinct_commits, distinct_pushes)
from commitlake.sources import read_export


def _count(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("check"), "n_rows")


def _repeated(name: str, df: DataFrame, key: list[str]) -> DataFrame:
    """Input rows minus distinct rows: the extra copies summed over each key."""
    extra = df.groupBy(*key).agg((F.count(F.lit(1)) - 1).alias("extra"))
    return extra.agg(F.coalesce(F.sum("extra"), F.lit(0)).cast("long").alias("n_rows")).select(
        F.lit(name).alias("check"), "n_rows")


def export_integrity_report(repos: DataFrame, commits: DataFrame, changes: DataFrame,
                            lines: DataFrame, pushes: DataFrame) -> DataFrame:
    """One row per named check with the number of failing rows (0 if none)."""
    dc = distinct_commits(commits)
    known = dc.select("commit_hash")
    dch = distinct_changes(changes)
    versions = lines.select(*VERSION_KEY).distinct()
    dp = distinct_pushes(pushes)
    edges = (dc.select("commit_hash", "committed_at",
                       F.explode("parent_hashes").alias("parent_hash"))
             .dropDuplicates(["commit_hash", "parent_hash"]))
    parent_times = dc.select(F.col("commit_hash").alias("parent_hash"),
                             F.col("committed_at").alias("parent_at"))
    checks = [
        _repeated("commits_repeated", commits, COMMIT_KEY),
        _repeated("changes_repeated", changes, CHANGE_KEY),
        _repeated("lines_repeated", lines, LINE_KEY),
        _repeated("pushes_repeated", pushes, pushes.columns),
        _count("commits_unknown_repo",
               dc.join(repos.select("repo_id"), "repo_id", "left_anti")),
        _count("parents_missing",
               edges.join(known.withColumnRenamed("commit_hash", "parent_hash"),
                          "parent_hash", "left_anti")),
        _count("changes_unknown_commit", dch.join(known, "commit_hash", "left_anti")),
        _count("versions_without_lines",
               dch.where(F.col("change_type").isin("A", "M", "R"))
               .join(versions, CHANGE_KEY, "left_anti")),
        _count("lines_without_change",
               versions.join(dch.select(*CHANGE_KEY), VERSION_KEY, "left_anti")),
        _count("pushes_unknown_commit",
               dp.where(F.col("new_hash").isNotNull())
               .join(known.withColumnRenamed("commit_hash", "new_hash"), "new_hash",
                     "left_anti")),
        _count("commits_before_parent",
               edges.join(parent_times, "parent_hash")
               .where(F.col("committed_at") < F.col("parent_at"))
               .select("commit_hash").distinct()),
    ]
    return reduce(DataFrame.unionByName, checks)


EXPORT_INTEGRITY_REPORT_SQL = """
WITH dc AS (SELECT DISTINCT * FROM commits),
e AS (SELECT DISTINCT commit_hash, committed_at, unnest(parent_hashes) AS parent_hash FROM dc),
dch AS (SELECT DISTINCT * FROM file_changes),
v AS (SELECT DISTINCT commit_hash, path FROM file_lines),
dp AS (SELECT DISTINCT * FROM ref_updates)
SELECT 'commits_repeated' AS "check",
       CAST((SELECT count(*) FROM commits) - (SELECT count(*) FROM dc) AS BIGINT) AS n_rows
UNION ALL SELECT 'changes_repeated',
       CAST((SELECT count(*) FROM file_changes) - (SELECT count(*) FROM dch) AS BIGINT)
UNION ALL SELECT 'lines_repeated',
       CAST((SELECT count(*) FROM file_lines)
            - (SELECT count(*) FROM (SELECT DISTINCT * FROM file_lines)) AS BIGINT)
UNION ALL SELECT 'pushes_repeated',
       CAST((SELECT count(*) FROM ref_updates) - (SELECT count(*) FROM dp) AS BIGINT)
UNION ALL SELECT 'commits_unknown_repo',
       CAST(count(*) AS BIGINT) FROM dc WHERE repo_id NOT IN (SELECT repo_id FROM repos)
UNION ALL SELECT 'parents_missing',
       CAST(count(*) AS BIGINT) FROM e WHERE parent_hash NOT IN (SELECT commit_hash FROM dc)
UNION ALL SELECT 'changes_unknown_commit',
       CAST(count(*) AS BIGINT) FROM dch WHERE commit_hash NOT IN (SELECT commit_hash FROM dc)
UNION ALL SELECT 'versions_without_lines',
       CAST(count(*) AS BIGINT) FROM dch
       WHERE change_type IN ('A', 'M', 'R')
         AND NOT EXISTS (SELECT 1 FROM v WHERE v.commit_hash = dch.commit_hash AND v.path = dch.path)
UNION ALL SELECT 'lines_without_change',
       CAST(count(*) AS BIGINT) FROM v
       WHERE NOT EXISTS (SELECT 1 FROM dch WHERE v.commit_hash = dch.commit_hash AND v.path = dch.path)
UNION ALL SELECT 'pushes_unknown_commit',
       CAST(count(*) AS BIGINT) FROM dp
       WHERE new_hash IS NOT NULL AND new_hash NOT IN (SELECT commit_hash FROM dc)
UNION ALL SELECT 'commits_before_parent',
       CAST(count(DISTINCT e.commit_hash) AS BIGINT)
       FROM e JOIN dc p ON p.commit_hash = e.parent_hash WHERE e.committed_at < p.committed_at
"""


def export_integrity_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all five exports under ``data_dir`` and run the integrity checks."""
    t = {n: read_export(spark, data_dir, n)
         for n in ("repos", "commits", "file_changes", "file_lines", "ref_updates")}
    return export_integrity_report(t["repos"], t["commits"], t["file_changes"],
                                   t["file_lines"], t["ref_updates"])
