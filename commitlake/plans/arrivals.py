"""When commits came to the server, and which ones its refs have lost again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitlake.functions.timecols import whole_seconds_between
from commitlake.operators.chains import ChainIndex
from commitlake.operators.dedup import distinct_commits
from commitlake.operators.graph import CommitGraph
from commitlake.plans.ancestry import _GRAPH_CTE
from commitlake.plans.jobs import job_of


def commit_arrivals(commits: DataFrame, pushes: DataFrame) -> DataFrame:
    """The push that first brought each commit, and how long the commit had waited.

    A push brings the commit it names and all that is reachable from it.  Of pushes at
    the same time the least ref name counts, then the least pusher.
    """
    chains = ChainIndex(CommitGraph(commits))
    brought = pushes.where("new_hash IS NOT NULL").select(
        F.col("new_hash").alias("commit_hash"), F.struct("pushed_at", "ref_name", "pusher").alias("value"))
    first = chains.least_reaching(brought)
    return (chains.graph.commits.join(first, "commit_hash")
            .select("commit_hash", "repo_id", F.col("value.pushed_at").alias("arrived_at"),
                    "value.ref_name", "value.pusher",
                    whole_seconds_between("committed_at", F.col("value.pushed_at")).alias("wait_seconds")))


COMMIT_ARRIVALS_SQL = f"""
WITH RECURSIVE {_GRAPH_CTE},
r(start, node) AS (
  SELECT DISTINCT new_hash, new_hash FROM ref_updates WHERE new_hash IN (SELECT commit_hash FROM c)
  UNION
  SELECT r.start, e.parent FROM r JOIN e ON e.commit_hash = r.node),
f AS (SELECT r.node, min((p.pushed_at, p.ref_name, p.pusher)) AS v
      FROM r JOIN ref_updates p ON p.new_hash = r.start GROUP BY r.node)
SELECT c.commit_hash, c.repo_id, v[1] AS arrived_at, v[2] AS ref_name, v[3] AS pusher,
       CAST((epoch_us(v[1]) - epoch_us(c.committed_at)) // 1000000 AS BIGINT) AS wait_seconds
FROM c JOIN f ON f.node = c.commit_hash
"""


def _ref_values(pushes: DataFrame) -> DataFrame:
    """What every ref held in turn: its commit and, unless it still does, the push that ended it.

    Of several pushes to a ref at one instant the greatest commit hash counts, nulls
    lowest; a value is ended by the next instant's push.  Instants are ordered within a day, and across
    days by each day's first, so a busy ref is not ordered in one task.
    """
    ref = ["repo_id", "ref_name"]
    held = (pushes.groupBy(*ref, "pushed_at", "new_hash").agg(F.min("pusher").alias("pusher"))
            .groupBy(*ref, "pushed_at").agg(F.max(F.struct("new_hash", "pusher")).alias("top"))
            .select(*ref, F.to_date("pushed_at").alias("day"), "pushed_at", "top.new_hash",
                    F.struct("pushed_at", "top.pusher").alias("push")))
    days = held.groupBy(*ref, "day").agg(F.min("push").alias("first"))
    days = days.select(*ref, "day", F.lead("first").over(
        Window.partitionBy(*ref).orderBy("day")).alias("next_day"))
    following = F.lead("push").over(Window.partitionBy(*ref, "day").orderBy("pushed_at"))
    return (held.withColumn("following", following).join(days, [*ref, "day"])
            .select(*ref, F.col("new_hash").alias("commit_hash"),
                    F.coalesce("following", "next_day").alias("ended")))


def lost_commits(commits: DataFrame, pushes: DataFrame) -> DataFrame:
    """Commits that some ref once held and none holds now, with the push that dropped them last."""
    chains = ChainIndex(CommitGraph(commits))
    values = _ref_values(pushes).where("commit_hash IS NOT NULL")
    # A value still held counts as ended latest of all; of the others the latest end is wanted.
    recent = F.struct(F.when(F.col("ended").isNull(), F.lit(-2**63)).otherwise(
        -F.unix_micros("ended.pushed_at")).alias("order"), "ref_name", "ended.pusher")
    last = chains.least_reaching(values.select("commit_hash", recent.alias("value")))
    facts = distinct_commits(commits).select("commit_hash", "repo_id", "committed_at", "message")
    return (facts.join(last.where(F.col("value.order") > -2**63), "commit_hash")
            .select(*facts.columns, F.timestamp_micros(-F.col("value.order")).alias("lost_at"),
                    "value.ref_name", "value.pusher"))


LOST_COMMITS_SQL = f"""
WITH RECURSIVE {_GRAPH_CTE},
i AS (SELECT repo_id, ref_name, pushed_at, new_hash, min(pusher) AS pusher FROM ref_updates GROUP BY ALL),
h AS (SELECT * FROM i QUALIFY row_number() OVER (
        PARTITION BY repo_id, ref_name, pushed_at ORDER BY new_hash DESC NULLS LAST) = 1),
v AS (SELECT *, lead(pushed_at) OVER w AS lost_at, lead(pusher) OVER w AS lost_by FROM h
      WINDOW w AS (PARTITION BY repo_id, ref_name ORDER BY pushed_at)),
r(start, node) AS (
  SELECT DISTINCT new_hash, new_hash FROM v WHERE new_hash IN (SELECT commit_hash FROM c)
  UNION
  SELECT r.start, e.parent FROM r JOIN e ON e.commit_hash = r.node),
k AS (SELECT r.node, v.lost_at, v.ref_name, v.lost_by FROM r JOIN v ON v.new_hash = r.start),
l AS (SELECT * FROM k WHERE node NOT IN (SELECT node FROM k WHERE lost_at IS NULL)
      QUALIFY row_number() OVER (PARTITION BY node ORDER BY lost_at DESC, ref_name, lost_by) = 1),
m AS (SELECT DISTINCT commit_hash, message FROM commits)
SELECT c.commit_hash, c.repo_id, c.committed_at, m.message, l.lost_at, l.ref_name, l.lost_by AS pusher
FROM c JOIN l ON l.node = c.commit_hash JOIN m ON m.commit_hash = c.commit_hash
"""


commit_arrivals_job = job_of(commit_arrivals, "commits", "ref_updates")
lost_commits_job = job_of(lost_commits, "commits", "ref_updates")
