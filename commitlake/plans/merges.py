"""Trial merges of every branch into its repository's default branch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.operators.chains import ChainIndex
from commitlake.operators.dedup import VERSION_KEY
from commitlake.operators.diff import merge_udf
from commitlake.operators.graph import CommitGraph
from commitlake.plans.ancestry import (_BRANCH_HEADS_CTE, _GRAPH_CTE, _MERGE_BASES_CTE, _TREE_CTE,
                                       head_tree_decisions, merge_bases)
from commitlake.plans.content import file_versions
from commitlake.plans.jobs import job_of
from commitlake.session import cut_lineage

SIDES = ("base", "target", "branch")


def trial_merges(repos: DataFrame, pushes: DataFrame, commits: DataFrame, changes: DataFrame,
                 lines: DataFrame) -> DataFrame:
    """The files that merging each branch into the default branch would give.

    ``source`` says whose content results: that of the target, of the branch, or of both.
    Where both sides changed a file since their common ancestor, ``merged_text`` joins their
    changes and marks regions changed differently.  A file deleted by one side and changed by the
    other stays, as a conflict.  If a version's lines are missing, the file is a conflict without text.

    Texts are read only for files that both sides changed, and merged once for equal versions.
    """
    targets = repos.where("default_branch IS NOT NULL").select(
        "repo_id", F.concat(F.lit("refs/heads/"), "default_branch").alias("ref_name")).distinct()
    chains = ChainIndex(CommitGraph(commits))
    into_a = F.col("ref_name") == F.col("ref_a")
    pairs = cut_lineage(
        merge_bases(pushes, commits, targets, chains).where(F.size("base_hashes") > 0).join(targets, "repo_id").select(
            "repo_id", F.when(into_a, F.col("ref_b")).otherwise(F.col("ref_a")).alias("ref_name"),
            F.col("base_hashes")[0].alias("base"),
            F.when(into_a, F.col("head_a")).otherwise(F.col("head_b")).alias("target"),
            F.when(into_a, F.col("head_b")).otherwise(F.col("head_a")).alias("branch")), "merged-branches")

    read = pairs.select("repo_id", "ref_name", F.col("base").alias("base_hash"), F.explode(F.array(*(
        F.struct(F.lit(side).alias("side"), F.col(side).alias("head_hash")) for side in SIDES))).alias("at")).select(
        "repo_id", "ref_name", "base_hash", "at.*")
    heads = read.select("head_hash").distinct().withColumns(
        {"repo_id": F.lit(None).cast("long"), "ref_name": F.lit(None).cast("string")})
    tree = head_tree_decisions(heads, changes, commits, chains).select(
        "head_hash", "path", F.struct("blob_hash", "version_commit").alias("file")).where("file.blob_hash IS NOT NULL")
    files = read.join(tree, "head_hash").groupBy("repo_id", "ref_name", "base_hash", "path").agg(
        *(F.max(F.when(F.col("side") == side, F.col("file"))).alias(side) for side in SIDES))
    base, target, branch = (F.col(f"{side}.blob_hash") for side in SIDES)
    files = cut_lineage(files.withColumn("source", F.when(
        target.eqNullSafe(branch) | branch.eqNullSafe(base), "target").when(
        target.eqNullSafe(base), "branch").otherwise("both")), "merged-files")

    edited = (F.col("source") == "both") & target.isNotNull() & branch.isNotNull()
    commits_of = [F.col(f"{side}.version_commit").alias(side) for side in SIDES]
    edits = cut_lineage(files.where(edited).select("path", *commits_of).distinct(), "edits")
    versions = edits.select("path", *SIDES, F.explode(F.array(*(
        F.struct(F.lit(side).alias("side"), F.col(side).alias("commit_hash")) for side in SIDES))).alias("at")).select(
        "path", *SIDES, "at.*")
    texts = file_versions(lines.join(versions.select(*VERSION_KEY).distinct(), VERSION_KEY, "left_semi"))
    held = versions.join(texts.select(*VERSION_KEY, "lines"), VERSION_KEY, "left").groupBy("path", *SIDES).agg(
        *(F.max(F.when(F.col("side") == side, F.col("lines"))).alias(f"{side}_lines") for side in SIDES))
    no_lines = F.when(F.col("base").isNull(), F.array().cast("array<string>"))
    merged = held.select("path", *SIDES, merge_udf(
        F.coalesce("base_lines", no_lines), "target_lines", "branch_lines").alias("merge"))

    place = ["repo_id", "ref_name", "path", "base_hash", "source"]
    result = F.when(F.col("source") == "target", target).when(F.col("source") == "branch", branch).otherwise(
        F.coalesce(target, branch))
    whole = files.where(~edited).select(
        *place, result.alias("blob_hash"), F.lit(None).cast("string").alias("merged_text"),
        (F.col("source") == "both").alias("conflict")).where("blob_hash IS NOT NULL")
    same = [F.col(f"f.{side}.version_commit").eqNullSafe(F.col(f"m.{side}")) for side in SIDES]
    joined = files.where(edited).alias("f").join(merged.alias("m"), [F.col("f.path") == F.col("m.path"), *same])
    return whole.unionByName(joined.select(
        *(F.col(f"f.{c}").alias(c) for c in place), F.lit(None).cast("string").alias("blob_hash"),
        "m.merge.merged_text", "m.merge.conflict"))


# Everything but the merged texts and the conflicts found in them.
TRIAL_MERGE_SOURCES_SQL = f"""
WITH RECURSIVE {_GRAPH_CTE}, {_BRANCH_HEADS_CTE.replace("heads AS", "branches AS")},
{_MERGE_BASES_CTE.replace("heads", "branches")},
tg AS (SELECT DISTINCT repo_id, 'refs/heads/' || default_branch AS target FROM repos),
b1 AS (SELECT head_a, head_b, min(base_hash) AS base_hash FROM bases GROUP BY ALL),
pb AS (SELECT p.repo_id, CASE WHEN target = ref_a THEN ref_b ELSE ref_a END AS ref_name, base_hash,
              CASE WHEN target = ref_a THEN head_a ELSE head_b END AS ours,
              CASE WHEN target = ref_a THEN head_b ELSE head_a END AS theirs
       FROM pairs p JOIN tg ON tg.repo_id = p.repo_id AND target IN (ref_a, ref_b)
       JOIN b1 USING (head_a, head_b)),
heads AS (SELECT base_hash AS head_hash FROM pb UNION SELECT ours FROM pb UNION SELECT theirs FROM pb),
{_TREE_CTE},
t AS (SELECT head, path, blob_hash FROM d WHERE rn = 1 AND present),
k AS (SELECT DISTINCT pb.*, t.path FROM pb JOIN t ON t.head IN (base_hash, ours, theirs)),
s AS (SELECT k.*, a.blob_hash AS a, b.blob_hash AS b,
             CASE WHEN a.blob_hash IS NOT DISTINCT FROM b.blob_hash
                    OR b.blob_hash IS NOT DISTINCT FROM o.blob_hash THEN 'target'
                  WHEN a.blob_hash IS NOT DISTINCT FROM o.blob_hash THEN 'branch' ELSE 'both' END AS source
      FROM k LEFT JOIN t o ON o.head = base_hash AND o.path = k.path
      LEFT JOIN t a ON a.head = ours AND a.path = k.path
      LEFT JOIN t b ON b.head = theirs AND b.path = k.path)
SELECT repo_id, ref_name, path, base_hash, source,
       CASE source WHEN 'target' THEN a WHEN 'branch' THEN b
            ELSE CASE WHEN a IS NULL OR b IS NULL THEN coalesce(a, b) END END AS blob_hash
FROM s WHERE CASE source WHEN 'target' THEN a WHEN 'branch' THEN b ELSE coalesce(a, b) END IS NOT NULL
"""

trial_merges_job = job_of(trial_merges, "repos", "ref_updates", "commits", "file_changes", "file_lines")
