"""Commit-history reports: shape of each repository's history, clock and
rebase anomalies, author identities and calendar activity, version labels in
messages.

All reports first collapse repeated commit rows (a shuffle keyed by the commit
hash, which is evenly spread) and then aggregate with map-side partial
aggregation, so one very large repository only adds rows to partial buffers,
never a large group to one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions.identity import author_identity
from commitlake.functions.text import labels_with_positions
from commitlake.functions.timecols import utc_date, utc_month, whole_seconds_between
from commitlake.operators.dedup import distinct_commits
from commitlake.plans.jobs import job_of


def repo_commit_shape(repos: DataFrame, commits: DataFrame) -> DataFrame:
    """Root, ordinary and merge commits per repository, zero for empty ones."""
    c = distinct_commits(commits).select(
        "repo_id", F.size("parent_hashes").alias("n_par"), "committed_at")
    per_repo = c.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("n_commits"),
        F.count(F.when(F.col("n_par") == 0, 1)).alias("n_roots"),
        F.count(F.when(F.col("n_par") == 1, 1)).alias("n_linear"),
        F.count(F.when(F.col("n_par") >= 2, 1)).alias("n_merges"),
        F.min("committed_at").alias("first_commit_at"),
        F.max("committed_at").alias("last_commit_at"),
    )
    counts = ["n_commits", "n_roots", "n_linear", "n_merges"]
    return (repos.select("repo_id").join(per_repo, "repo_id", "left")
            .select("repo_id", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
                                 for n in counts],
                    "first_commit_at", "last_commit_at"))


REPO_COMMIT_SHAPE_SQL = """
WITH c AS (SELECT DISTINCT commit_hash, repo_id, len(parent_hashes) AS n_par, committed_at
           FROM commits)
SELECT r.repo_id,
       CAST(count(c.commit_hash) AS BIGINT) AS n_commits,
       CAST(count(CASE WHEN c.n_par = 0 THEN 1 END) AS BIGINT) AS n_roots,
       CAST(count(CASE WHEN c.n_par = 1 THEN 1 END) AS BIGINT) AS n_linear,
       CAST(count(CASE WHEN c.n_par >= 2 THEN 1 END) AS BIGINT) AS n_merges,
       min(c.committed_at) AS first_commit_at,
       max(c.committed_at) AS last_commit_at
FROM repos r LEFT JOIN c ON c.repo_id = r.repo_id
GROUP BY r.repo_id
"""


def commit_parent_edges(commits: DataFrame) -> DataFrame:
    """Distinct (commit_hash, parent_hash, repo_id, committed_at) pairs."""
    return (distinct_commits(commits)
            .select("commit_hash", "repo_id", "committed_at",
                    F.explode("parent_hashes").alias("parent_hash"))
            .dropDuplicates(["commit_hash", "parent_hash"]))


def clock_skew_commits(commits: DataFrame) -> DataFrame:
    """Commits recorded as committed strictly before one of their parents."""
    edges = commit_parent_edges(commits)
    parents = distinct_commits(commits).select(
        F.col("commit_hash").alias("parent_hash"), F.col("committed_at").alias("parent_at"))
    return (edges.join(parents, "parent_hash")
            .where(F.col("committed_at") < F.col("parent_at"))
            .select("commit_hash", "parent_hash", "repo_id",
                    whole_seconds_between("committed_at", "parent_at").alias("skew_seconds")))


CLOCK_SKEW_COMMITS_SQL = """
WITH c AS (SELECT DISTINCT commit_hash, repo_id, parent_hashes, committed_at FROM commits),
e AS (SELECT DISTINCT commit_hash, repo_id, committed_at, unnest(parent_hashes) AS parent_hash FROM c)
SELECT e.commit_hash, e.parent_hash, e.repo_id,
       CAST(trunc((epoch_us(p.committed_at) - epoch_us(e.committed_at)) / 1000000.0) AS BIGINT)
           AS skew_seconds
FROM e JOIN c p ON p.commit_hash = e.parent_hash
WHERE e.committed_at < p.committed_at
"""


def rebased_commits(commits: DataFrame, min_lag_seconds: int = 86_400) -> DataFrame:
    """Commits authored at least ``min_lag_seconds`` before they were committed."""
    lag = whole_seconds_between("authored_at", "committed_at")
    return (distinct_commits(commits)
            .select("commit_hash", "repo_id", "author_name", lag.alias("lag_seconds"))
            .where(F.col("lag_seconds") >= min_lag_seconds))


REBASED_COMMITS_SQL = """
SELECT DISTINCT commit_hash, repo_id, author_name,
       CAST(trunc((epoch_us(committed_at) - epoch_us(authored_at)) / 1000000.0) AS BIGINT)
           AS lag_seconds
FROM commits
WHERE trunc((epoch_us(committed_at) - epoch_us(authored_at)) / 1000000.0) >= 86400
"""


def commits_with_identity(commits: DataFrame) -> DataFrame:
    """Distinct commits that carry an author identity, with it as ``identity``."""
    return (distinct_commits(commits)
            .withColumn("identity", author_identity("author_email"))
            .where(F.col("identity").isNotNull()))


def author_identities(commits: DataFrame) -> DataFrame:
    """Activity per author identity, merging spellings of the same address."""
    return (commits_with_identity(commits).groupBy("identity").agg(
        F.count(F.lit(1)).alias("n_commits"),
        F.countDistinct("repo_id").alias("n_repos"),
        F.countDistinct("author_name").alias("n_names"),
        F.min("committed_at").alias("first_commit_at"),
        F.max("committed_at").alias("last_commit_at")))


_IDENTITY_SQL = ("nullif(lower(regexp_replace(author_email, "
                 "'^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')), '')")

AUTHOR_IDENTITIES_SQL = f"""
WITH c AS (SELECT DISTINCT commit_hash, repo_id, author_name, committed_at,
                  {_IDENTITY_SQL} AS identity
           FROM commits)
SELECT identity, CAST(count(*) AS BIGINT) AS n_commits,
       CAST(count(DISTINCT repo_id) AS BIGINT) AS n_repos,
       CAST(count(DISTINCT author_name) AS BIGINT) AS n_names,
       min(committed_at) AS first_commit_at, max(committed_at) AS last_commit_at
FROM c WHERE identity IS NOT NULL
GROUP BY identity
"""


def author_local_daily_activity(commits: DataFrame) -> DataFrame:
    """Commits per author identity and day of the committer's local calendar."""
    local_day = utc_date("committed_at", F.col("tz_offset_min"))
    return (commits_with_identity(commits)
            .groupBy("identity", local_day.alias("local_day")).agg(
                F.count(F.lit(1)).alias("n_commits"),
                F.countDistinct("repo_id").alias("n_repos")))


AUTHOR_LOCAL_DAILY_ACTIVITY_SQL = f"""
WITH c AS (SELECT DISTINCT commit_hash, repo_id,
                  CAST((committed_at AT TIME ZONE 'UTC') + to_minutes(tz_offset_min) AS DATE)
                      AS local_day,
                  {_IDENTITY_SQL} AS identity
           FROM commits)
SELECT identity, local_day, CAST(count(*) AS BIGINT) AS n_commits,
       CAST(count(DISTINCT repo_id) AS BIGINT) AS n_repos
FROM c WHERE identity IS NOT NULL
GROUP BY identity, local_day
"""


def repo_monthly_commits(commits: DataFrame) -> DataFrame:
    """Commits and distinct author names per repository and UTC month."""
    return (distinct_commits(commits)
            .groupBy("repo_id", utc_month("committed_at").alias("month")).agg(
                F.count(F.lit(1)).alias("n_commits"),
                F.countDistinct("author_name").alias("n_authors")))


REPO_MONTHLY_COMMITS_SQL = """
WITH c AS (SELECT DISTINCT commit_hash, repo_id, author_name,
                  CAST(date_trunc('month', committed_at AT TIME ZONE 'UTC') AS DATE) AS month
           FROM commits)
SELECT repo_id, month, CAST(count(*) AS BIGINT) AS n_commits,
       CAST(count(DISTINCT author_name) AS BIGINT) AS n_authors
FROM c GROUP BY repo_id, month
"""


def author_retention(commits: DataFrame) -> DataFrame:
    """How many authors of each starting month are active so many months later.

    Authors are reduced to the months they were active in before anything else,
    so repeated commit rows need no step of their own.
    """
    active = (commits.select(author_identity("author_email").alias("identity"),
                             utc_month("committed_at").alias("month"))
              .where(F.col("identity").isNotNull()).distinct())
    started = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("identity")))
    months_after = F.months_between("month", "cohort_month").cast("int")
    counts = (started.groupBy("cohort_month", months_after.alias("months_after"))
              .agg(F.count(F.lit(1)).alias("n_active")))
    at_start = F.when(F.col("months_after") == 0, F.col("n_active"))
    return counts.withColumn("cohort_size", F.max(at_start).over(Window.partitionBy("cohort_month")))


AUTHOR_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT {_IDENTITY_SQL} AS identity,
                  CAST(date_trunc('month', committed_at AT TIME ZONE 'UTC') AS DATE) AS month
           FROM commits),
f AS (SELECT identity, min(month) AS cohort_month FROM a WHERE identity IS NOT NULL GROUP BY identity),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after,
       count(*) AS n_active, any_value(cohort_size) AS cohort_size
FROM a JOIN f USING (identity) JOIN n USING (cohort_month) GROUP BY ALL
"""


def version_labels_in_messages(commits: DataFrame) -> DataFrame:
    """Every version label mentioned in a commit message, with its position."""
    found = (distinct_commits(commits)
             .select("commit_hash", "repo_id",
                     F.explode(labels_with_positions(F.col("message"))).alias("m")))
    return found.select(
        "commit_hash",
        F.col("m.position").cast("int").alias("position"),
        F.col("m.raw_label").alias("raw_label"),
        F.regexp_replace("m.raw_label", "^[vV]", "").alias("label"),
        "repo_id")


def distinct_authors_approx(commits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct author identities per repository, plus an overall row.

    A HyperLogLog sketch grows with its number of authors, so the many small
    repositories take little memory.  The overall row (``repo_id`` null) merges
    the sketches of all repositories.  ``rsd`` is the relative standard error.
    """
    ident = (commits.select("repo_id", author_identity("author_email").alias("identity"))
             .where(F.col("identity").isNotNull()))
    registers_log2 = math.ceil(2 * math.log2(1.04 / rsd))
    sketches = ident.groupBy("repo_id").agg(F.hll_sketch_agg("identity", registers_log2).alias("sketch"))
    return (sketches.rollup("repo_id").agg(F.hll_union_agg("sketch").alias("sketch"))
            .select("repo_id", F.hll_sketch_estimate("sketch").alias("n_authors")))


repo_commit_shape_job = job_of(repo_commit_shape, "repos", "commits")
clock_skew_commits_job = job_of(clock_skew_commits, "commits")
rebased_commits_job = job_of(rebased_commits, "commits")
author_identities_job = job_of(author_identities, "commits")
author_local_daily_activity_job = job_of(author_local_daily_activity, "commits")
repo_monthly_commits_job = job_of(repo_monthly_commits, "commits")
author_retention_job = job_of(author_retention, "commits")
version_labels_in_messages_job = job_of(version_labels_in_messages, "commits")
distinct_authors_approx_job = job_of(distinct_authors_approx, "commits")
