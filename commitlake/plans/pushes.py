"""Push-log reports: ref state, tags and releases, branch lifetimes, stale
pushes and push latency.

The push log is delivered at least once, so every report first collapses rows
equal in all columns.  "Last push" questions are answered with a max over a
struct ordered (pushed_at, new_hash, pusher, old_hash): Spark orders nulls
lowest inside structs, which is exactly the tie rule, and a max aggregates
map-side, so a ref with millions of pushes costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions.tags import (BRANCH_PREFIX, TAG_PREFIX, is_branch, is_tag,
                                       normalized_label, pre_release, strip_prefix,
                                       version_part)
from commitlake.functions.timecols import seconds_between
from commitlake.operators.dedup import distinct_commits, distinct_pushes
from commitlake.plans.jobs import job_of

REF_KEY = ["repo_id", "ref_name"]


def last_pushes(pushes: DataFrame) -> DataFrame:
    """The last distinct push to every (repo_id, ref_name).

    Greatest pushed_at; among pushes at that instant the greatest new_hash with
    nulls lowest (then pusher and old_hash, so the choice is deterministic).
    """
    last = F.max(F.struct("pushed_at", "new_hash", "pusher", "old_hash")).alias("last")
    return (distinct_pushes(pushes).groupBy(*REF_KEY).agg(last)
            .select(*REF_KEY, "last.pushed_at", "last.new_hash", "last.pusher", "last.old_hash"))


_LAST_PUSH_SQL = """
last_push AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY repo_id, ref_name
        ORDER BY pushed_at DESC, new_hash DESC NULLS LAST, pusher DESC,
                 old_hash DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM ref_updates)) WHERE rn = 1)
"""


def current_refs(pushes: DataFrame) -> DataFrame:
    """Where every ref points after its last push; deleted refs left out."""
    return (last_pushes(pushes).where(F.col("new_hash").isNotNull())
            .select(*REF_KEY, F.col("new_hash").alias("head_hash"), "pushed_at", "pusher"))


CURRENT_REFS_SQL = f"""
WITH {_LAST_PUSH_SQL}
SELECT repo_id, ref_name, new_hash AS head_hash, pushed_at, pusher
FROM last_push WHERE new_hash IS NOT NULL
"""


def branch_heads(pushes: DataFrame) -> DataFrame:
    """Current head commit of every branch that still exists."""
    return (current_refs(pushes).where(is_branch(F.col("ref_name")))
            .select(*REF_KEY, "head_hash"))


def branch_lifetimes(pushes: DataFrame) -> DataFrame:
    """Per branch: pushes, pushers, first and last push, and whether it is deleted."""
    branch_pushes = distinct_pushes(pushes).where(is_branch(F.col("ref_name")))
    return (branch_pushes.groupBy(*REF_KEY).agg(
        F.count(F.lit(1)).alias("n_pushes"),
        F.countDistinct("pusher").alias("n_pushers"),
        F.min("pushed_at").alias("first_push_at"),
        F.max("pushed_at").alias("last_push_at"),
        F.max(F.struct("pushed_at", "new_hash", "pusher", "old_hash")).alias("last"))
        .select(*REF_KEY, strip_prefix(F.col("ref_name"), BRANCH_PREFIX).alias("branch"),
                "n_pushes", "n_pushers", "first_push_at", "last_push_at",
                F.col("last.new_hash").isNull().alias("deleted")))


BRANCH_LIFETIMES_SQL = f"""
WITH {_LAST_PUSH_SQL},
b AS (SELECT DISTINCT * FROM ref_updates WHERE starts_with(ref_name, 'refs/heads/'))
SELECT b.repo_id, b.ref_name, substr(b.ref_name, 12) AS branch,
       CAST(count(*) AS BIGINT) AS n_pushes, CAST(count(DISTINCT b.pusher) AS BIGINT) AS n_pushers,
       min(b.pushed_at) AS first_push_at, max(b.pushed_at) AS last_push_at,
       any_value(l.new_hash IS NULL) AS deleted
FROM b JOIN last_push l ON l.repo_id = b.repo_id AND l.ref_name = b.ref_name
GROUP BY b.repo_id, b.ref_name
"""


def normalized_tags(pushes: DataFrame) -> DataFrame:
    """One row per repository and normalised tag label, with its first commit."""
    tags = (distinct_pushes(pushes)
            .where(is_tag(F.col("ref_name")) & F.col("new_hash").isNotNull())
            .withColumn("raw_label", strip_prefix(F.col("ref_name"), TAG_PREFIX))
            .withColumn("label", normalized_label(F.col("raw_label"))))
    per_label = tags.groupBy("repo_id", "label").agg(
        F.countDistinct("raw_label").alias("n_spellings"),
        F.min(F.struct("pushed_at", "new_hash")).alias("first"))
    label = F.col("label")
    return per_label.select(
        "repo_id", "label", "n_spellings",
        F.col("first.pushed_at").alias("first_pushed_at"),
        F.col("first.new_hash").alias("commit_hash"),
        version_part(label, 0).alias("major"),
        version_part(label, 1).alias("minor"),
        version_part(label, 2).alias("patch"),
        pre_release(label).alias("pre_release"))


def _part_sql(i: int) -> str:
    p = f"string_split(split_part(label, '-', 1), '.')[{i}]"
    return f"CASE WHEN regexp_full_match({p}, '[0-9]+') THEN TRY_CAST({p} AS INTEGER) END"


_NORMALIZED_TAGS_CTE = f"""
t AS (SELECT DISTINCT * FROM ref_updates
      WHERE starts_with(ref_name, 'refs/tags/') AND new_hash IS NOT NULL),
l AS (SELECT *, substr(ref_name, 11) AS raw_label,
             lower(regexp_replace(substr(ref_name, 11), '^[vV]', '')) AS label FROM t),
g AS (SELECT repo_id, label, CAST(count(DISTINCT raw_label) AS BIGINT) AS n_spellings,
             min(pushed_at) AS first_pushed_at,
             arg_min(new_hash, (pushed_at, new_hash)) AS commit_hash
      FROM l GROUP BY repo_id, label),
nt AS (SELECT repo_id, label, n_spellings, first_pushed_at, commit_hash,
              {_part_sql(1)} AS major, {_part_sql(2)} AS minor, {_part_sql(3)} AS patch,
              CASE WHEN strpos(label, '-') > 0 THEN substr(label, strpos(label, '-') + 1) END
                  AS pre_release
       FROM g)
"""

NORMALIZED_TAGS_SQL = f"WITH {_NORMALIZED_TAGS_CTE} SELECT * FROM nt"


def latest_release(pushes: DataFrame) -> DataFrame:
    """The highest released version of each repository."""
    order = F.struct(
        "major", "minor", "patch", F.col("pre_release").isNull().alias("final"),
        "pre_release", "label", "commit_hash")
    return (normalized_tags(pushes).where(F.col("major").isNotNull())
            .groupBy("repo_id").agg(F.max(order).alias("top"))
            .select("repo_id", "top.label", "top.major", "top.minor", "top.patch",
                    "top.commit_hash"))


LATEST_RELEASE_SQL = f"""
WITH {_NORMALIZED_TAGS_CTE}
SELECT repo_id, label, major, minor, patch, commit_hash FROM (
  SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY
      major DESC, minor DESC NULLS LAST, patch DESC NULLS LAST,
      (pre_release IS NULL) DESC, pre_release DESC, label DESC) AS rn
  FROM nt WHERE major IS NOT NULL) WHERE rn = 1
"""


def stale_base_pushes(pushes: DataFrame) -> DataFrame:
    """Pushes whose stated old value is not what the previous push left.

    Pushes are grouped per (ref, pushed_at) instant.  The previous instant of
    a ref is found in two levels so that a ref with a huge push history is
    never ordered in one task: within a UTC day by a window partitioned by
    (ref, day), and for the first instant of a day from the last instant of
    the ref's previous active day, taken from a table with one row per
    (ref, day) -- bounded by the time span, not by the number of pushes.
    """
    day = F.floor(F.unix_micros("pushed_at") / F.lit(86_400_000_000)).alias("day")
    instants = (distinct_pushes(pushes).groupBy(*REF_KEY, "pushed_at").agg(
        F.collect_set("old_hash").alias("olds"),
        F.collect_set("new_hash").alias("news"),
        F.max("new_hash").alias("max_new"))
        .withColumn("day", day))
    in_day = Window.partitionBy(*REF_KEY, "day").orderBy("pushed_at")
    local = (instants
             .withColumn("prev", F.lag(F.struct("news", "max_new")).over(in_day)))
    tails = (instants.groupBy(*REF_KEY, "day")
             .agg(F.max(F.struct("pushed_at", "news", "max_new")).alias("last")))
    by_day = Window.partitionBy(*REF_KEY).orderBy("day")
    carried = tails.select(*REF_KEY, "day", F.lag("last").over(by_day).alias("before"))
    with_prev = (local.join(carried, [*REF_KEY, "day"])
                 .withColumn("prev_news", F.coalesce(F.col("prev.news"), F.col("before.news")))
                 .withColumn("previous_new_hash",
                             F.when(F.col("prev").isNotNull(), F.col("prev.max_new"))
                             .otherwise(F.col("before.max_new")))
                 .where(F.col("prev").isNotNull() | F.col("before").isNotNull()))
    return (with_prev.select(*REF_KEY, "pushed_at", F.explode("olds").alias("old_hash"),
                             "prev_news", "previous_new_hash")
            .where(~F.array_contains("prev_news", F.col("old_hash")))
            .select(*REF_KEY, "pushed_at", "old_hash", "previous_new_hash"))


STALE_BASE_PUSHES_SQL = """
WITH d AS (SELECT DISTINCT * FROM ref_updates),
i AS (SELECT repo_id, ref_name, pushed_at, max(new_hash) AS max_new,
             list(new_hash) FILTER (WHERE new_hash IS NOT NULL) AS news
      FROM d GROUP BY repo_id, ref_name, pushed_at),
p AS (SELECT *, lag(news) OVER w AS prev_news, lag(max_new) OVER w AS previous_new_hash,
             lag(pushed_at) OVER w AS prev_at
      FROM i WINDOW w AS (PARTITION BY repo_id, ref_name ORDER BY pushed_at))
SELECT DISTINCT d.repo_id, d.ref_name, d.pushed_at, d.old_hash, p.previous_new_hash
FROM d JOIN p ON p.repo_id = d.repo_id AND p.ref_name = d.ref_name AND p.pushed_at = d.pushed_at
WHERE d.old_hash IS NOT NULL AND p.prev_at IS NOT NULL
  AND NOT list_contains(coalesce(p.prev_news, []), d.old_hash)
"""


def push_latencies(pushes: DataFrame, commits: DataFrame) -> DataFrame:
    """Per distinct push whose new_hash is a known commit: seconds it waited."""
    commit_times = distinct_commits(commits).select(
        F.col("commit_hash").alias("new_hash"), "committed_at")
    return (distinct_pushes(pushes).where(F.col("new_hash").isNotNull())
            .join(commit_times, "new_hash")
            .select("repo_id", seconds_between("committed_at", "pushed_at").alias("latency")))


def push_latency_quantiles(pushes: DataFrame, commits: DataFrame,
                           accuracy: int = 10_000) -> DataFrame:
    """Per repository: pushes and the median, 90th and 99th percentile latency.

    Quantiles come from mergeable sketches built map-side (rank error at most
    1/accuracy of the count), so a huge repository never gathers its
    latencies in one place.
    """
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return (push_latencies(pushes, commits).groupBy("repo_id")
            .agg(F.count(F.lit(1)).alias("n_pushes"), q.alias("q"))
            .select("repo_id", "n_pushes", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


current_refs_job = job_of(current_refs, "ref_updates")
branch_lifetimes_job = job_of(branch_lifetimes, "ref_updates")
normalized_tags_job = job_of(normalized_tags, "ref_updates")
latest_release_job = job_of(latest_release, "ref_updates")
stale_base_pushes_job = job_of(stale_base_pushes, "ref_updates")
push_latency_quantiles_job = job_of(push_latency_quantiles, "ref_updates", "commits")
