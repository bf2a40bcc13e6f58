"""What releases consist of: the commits each one adds, and its verified source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlake.operators.chains import ChainIndex
from commitlake.operators.dedup import VERSION_KEY, distinct_commits
from commitlake.operators.graph import CommitGraph
from commitlake.plans.ancestry import _GRAPH_CTE, _TREE_CTE, head_tree_decisions
from commitlake.plans.content import _CONTENT_CTE, version_contents
from commitlake.plans.jobs import job_of
from commitlake.plans.pushes import _NORMALIZED_TAGS_CTE, normalized_tags
from commitlake.session import cut_lineage, scratch_path
from commitlake.sources import read_export


def releases(pushes: DataFrame, commits: DataFrame) -> DataFrame:
    """Version labels whose commit is exported, each with the release just below it.

    Returns repo_id, label, commit_hash, previous_label and previous_commit.  A
    final release comes after its pre-releases.  Labels are ordered within a major version, and a major's
    first release follows the last one of the major before.
    """
    known = commits.select("commit_hash").distinct()
    labels = normalized_tags(pushes).where("major IS NOT NULL").join(known, "commit_hash").withColumn(
        "order", F.struct("minor", "patch", F.col("pre_release").isNull().alias("final"), "pre_release", "label"))
    last = labels.groupBy("repo_id", "major").agg(F.max(F.struct("order", "label", "commit_hash")).alias("last"))
    earlier = last.select("repo_id", "major", F.lag("last").over(
        Window.partitionBy("repo_id").orderBy("major")).alias("earlier"))
    below = F.lag(F.struct("order", "label", "commit_hash")).over(
        Window.partitionBy("repo_id", "major").orderBy("order"))
    return (labels.withColumn("below", below).join(earlier, ["repo_id", "major"])
            .withColumn("below", F.coalesce("below", "earlier"))
            .select("repo_id", "label", "commit_hash", F.col("below.label").alias("previous_label"),
                    F.col("below.commit_hash").alias("previous_commit")))


def tag_release_notes(pushes: DataFrame, commits: DataFrame) -> DataFrame:
    """The commits that each release adds to the release before it, with their messages.

    Both histories are entry points into chains, so their difference is a range of
    each chain, and only the commits in these ranges are read.
    """
    chains = ChainIndex(CommitGraph(commits))
    found = cut_lineage(releases(pushes, commits), "releases")
    histories = chains.histories(found.select(F.col("commit_hash").alias("release"), "commit_hash").distinct(),
                                 "release")
    steps = found.select(F.col("commit_hash").alias("release"), "previous_commit").distinct()
    before = histories.select(F.col("release").alias("previous_commit"), "chain", F.col("high").alias("shared"))
    lowest = chains.places.groupBy("chain").agg(F.min("depth").alias("lowest"))
    new = (steps.join(histories, "release").join(before, ["previous_commit", "chain"], "left")
           .join(lowest, "chain"))
    added = chains.commits_between(
        new, F.greatest(F.col("lowest"), F.coalesce("shared", F.lit(0)) + 1), F.col("high"))
    facts = distinct_commits(commits).select("commit_hash", "committed_at", "message")
    same_step = (found["commit_hash"] == added["release"]) & found["previous_commit"].eqNullSafe(
        added["previous_commit"])
    return (found.join(added, same_step).select("repo_id", "label", "previous_label", added["commit_hash"])
            .join(facts, "commit_hash")
            .select("repo_id", "label", "previous_label", "commit_hash", "committed_at", "message"))


_RELEASES_CTE = f"""
{_NORMALIZED_TAGS_CTE},
rl AS (SELECT repo_id, label, commit_hash, lag(label) OVER w AS previous_label,
              lag(commit_hash) OVER w AS previous_commit
       FROM nt WHERE major IS NOT NULL AND commit_hash IN (SELECT commit_hash FROM c)
       WINDOW w AS (PARTITION BY repo_id ORDER BY major, minor NULLS FIRST, patch NULLS FIRST,
                    pre_release IS NULL, pre_release, label))
"""

TAG_RELEASE_NOTES_SQL = f"""
WITH RECURSIVE {_GRAPH_CTE}, {_RELEASES_CTE},
r(head, node) AS (
  SELECT DISTINCT commit_hash, commit_hash FROM rl
  UNION
  SELECT r.head, e.parent FROM r JOIN e ON e.commit_hash = r.node),
m AS (SELECT DISTINCT commit_hash, committed_at, message FROM commits)
SELECT rl.repo_id, rl.label, rl.previous_label, m.commit_hash, m.committed_at, m.message
FROM rl JOIN r ON r.head = rl.commit_hash JOIN m ON m.commit_hash = r.node
WHERE NOT EXISTS (SELECT 1 FROM r p WHERE p.head = rl.previous_commit AND p.node = r.node)
"""


def release_archives(pushes: DataFrame, commits: DataFrame, changes: DataFrame, lines: DataFrame,
                     out_dir: str) -> DataFrame:
    """Write the verified files of every release under ``out_dir`` and return them.

    ``archive`` has one row per file whose rebuilt content has the recorded id.
    ``quarantine`` has the others, with a reason; the rest of their release
    stays.  Each version is rebuilt and checked once, however many releases hold it.
    """
    found = cut_lineage(releases(pushes, commits).select("repo_id", "label", "commit_hash"), "releases")
    heads = found.select(F.col("commit_hash").alias("head_hash")).distinct().withColumns(
        {"repo_id": F.lit(None).cast("long"), "ref_name": F.lit(None).cast("string")})
    tree = cut_lineage(head_tree_decisions(heads, changes, commits).select(
        "head_hash", "path", F.col("blob_hash").alias("recorded"), "version_commit"), "release-trees")
    wanted = tree.select(F.col("version_commit").alias("commit_hash"), "path", "recorded").distinct()
    rebuilt = version_contents(lines.join(wanted, VERSION_KEY, "left_semi")).select(
        *VERSION_KEY, "content", "blob_hash")
    reason = (F.when(F.col("blob_hash").isNull(), "no_lines")
              .when(F.col("recorded").isNull(), "no_recorded_id")
              .when(F.col("recorded") != F.col("blob_hash"), "content_differs"))
    checked = cut_lineage(
        wanted.join(rebuilt, VERSION_KEY, "left").withColumn("reason", reason)
        .withColumn("content", F.when(F.col("reason").isNull(), F.col("content")))
        .withColumnRenamed("commit_hash", "version_commit"), "release-files")
    files = found.join(tree.withColumnRenamed("head_hash", "commit_hash"), "commit_hash")
    version, place = ["version_commit", "path"], ["repo_id", "label", "commit_hash", "path"]
    bad = checked.where("reason IS NOT NULL").select(*version, "blob_hash", "reason")
    (files.join(bad, version).select(*place, F.col("recorded").alias("recorded_hash"), "blob_hash", "reason")
     .write.parquet(f"{out_dir}/quarantine"))
    good = checked.where("reason IS NULL").select(*version, "blob_hash", "content")
    files.join(good, version).select(*place, "blob_hash", "content").write.parquet(f"{out_dir}/archive")
    return lines.sparkSession.read.parquet(f"{out_dir}/archive")


RELEASE_ARCHIVES_SQL = f"""
WITH RECURSIVE {_GRAPH_CTE}, {_RELEASES_CTE},
heads AS (SELECT DISTINCT commit_hash AS head_hash FROM rl), {_TREE_CTE.replace(
    "ev.blob_hash,", "ev.blob_hash, ev.node,", 1)},
{_CONTENT_CTE}
SELECT rl.repo_id, rl.label, rl.commit_hash, d.path, vh.blob_hash, vh.content
FROM rl JOIN d ON d.head = rl.commit_hash AND d.rn = 1 AND d.present
JOIN vh ON vh.commit_hash = d.node AND vh.path = d.path AND vh.blob_hash = d.blob_hash
"""


tag_release_notes_job = job_of(tag_release_notes, "ref_updates", "commits")


def release_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all releases under a new folder of the shared checkpoint root."""
    tables = ("ref_updates", "commits", "file_changes", "file_lines")
    return release_archives(*(read_export(spark, data_dir, t) for t in tables),
                            scratch_path(spark, "release-archives"))
