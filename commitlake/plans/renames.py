"""Rename lineage: the current name of every file ever added.

A rename or deletion concerns the file that its commit found under the old name.
That is the file which the nearest earlier commit on the first-parent chain put
there by adding or renaming it, whatever the clocks said.  If the chain never held
the name, or had given it up, the file came with a merge and is looked for in merged
history, without what the chain had before it gave up the name.
Every rename thus has one source, and chains of renames are resolved by pointer
jumping: n renames take about log2(n) rounds of evenly keyed joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.operators.chains import ChainIndex
from commitlake.operators.graph import CommitGraph
from commitlake.plans.changes import changes_with_commit
from commitlake.plans.jobs import job_of
from commitlake.session import cut_lineage


def _file_id(commit: str, path: str):
    return F.concat_ws("\u0000", commit, path)


def _sources(moves: DataFrame, writes: DataFrame, graph: CommitGraph) -> DataFrame:
    """(qid, source): the commit that gave each moved file the name it had before.

    ``moves`` has qid, commit_hash and name (before the move), ``writes`` path, node and
    gives for every commit that gave a name or took it away.
    """
    parent = graph.parents.where("idx = 0").select("commit_hash", F.col("parent").alias("start"))
    asked = moves.join(parent, "commit_hash").select("qid", "start", F.col("name").alias("path"))
    chains = ChainIndex(graph)
    nearest = chains.nearest_writer(asked, writes.select("path", "node")).withColumnRenamed("writer", "node")
    near = cut_lineage(asked.join(nearest, "qid", "left").join(writes, ["path", "node"], "left"),
                       "rename-sources")
    merged = chains.last_merged_writer(
        near.where("NOT coalesce(gives, false)").select("qid", "start", "path", F.col("node").alias("after")),
        writes.where("gives").select("path", "node"))
    return near.where("gives").select("qid", F.col("node").alias("source")).union(merged)


def rename_lineage(changes: DataFrame, commits: DataFrame) -> DataFrame:
    """One row per added file: its current path, renames followed, and whether it is gone.

    Where branches renamed a file differently, the rename committed last counts.
    ``deleted`` tells whether any branch deleted the file under its current path.
    """
    graph = CommitGraph(commits)
    ch = cut_lineage(changes_with_commit(changes, commits).select(
        "repo_id", "commit_hash", "path", "change_type", "old_path",
        F.col("committed_at").alias("at"), _file_id("commit_hash", "path").alias("eid")), "changes")
    renames = ch.where((F.col("change_type") == "R") & F.col("old_path").isNotNull())
    moves = (renames.withColumn("name", F.col("old_path"))
             .unionByName(ch.where("change_type = 'D'").withColumn("name", F.col("path"))))
    given = F.col("change_type") != "D"
    named = ch.where(F.col("change_type").isin("A", "R", "D")).select("path", "commit_hash", given)
    writes = (named.union(renames.select("old_path", "commit_hash", F.lit(False))).toDF("path", "node", "gives")
              .groupBy("path", "node").agg(F.max("gives").alias("gives")))
    sources = _sources(moves.select(F.col("eid").alias("qid"), "commit_hash", "name"), writes, graph)
    moved = cut_lineage(
        moves.join(sources.withColumnRenamed("qid", "eid"), "eid")
        .select(_file_id("source", "name").alias("from_eid"), "eid", "at", "change_type"), "moves")
    after = (moved.where("change_type = 'R'").groupBy(F.col("from_eid").alias("eid"))
             .agg(F.max(F.struct("at", "eid")).alias("next"))
             .select("eid", F.col("next.eid").alias("next_eid")))

    # Per name given to a file: the last name reached, renames taken, and what comes next.
    state = cut_lineage(
        ch.where(F.col("change_type").isin("A", "R")).join(after, "eid", "left")
        .select("eid", F.col("eid").alias("last"), F.lit(0).cast("long").alias("hops"), "next_eid"),
        "rename-state")
    rounds = renames.count().bit_length()  # enough for one chain of all renames
    while rounds and not state.where("next_eid IS NOT NULL").isEmpty():
        ahead = state.select(F.col("eid").alias("next_eid"), F.col("last").alias("a_last"),
                             F.col("hops").alias("a_hops"), F.col("next_eid").alias("a_next"))
        state = cut_lineage(state.join(ahead, "next_eid", "left").select(
            "eid", F.coalesce("a_last", "last").alias("last"),
            F.when(F.col("a_last").isNull(), F.col("hops"))
            .otherwise(F.col("hops") + F.col("a_hops") + 1).alias("hops"),
            F.col("a_next").alias("next_eid")), "rename-state")
        rounds -= 1
    names = ch.select(F.col("eid").alias("last"), F.col("path").alias("current_path"),
                      F.col("at").alias("renamed_at"))
    gone = (moved.where("change_type = 'D'").select(F.col("from_eid").alias("last")).distinct()
            .withColumn("deleted", F.lit(True)))
    return (ch.where("change_type = 'A'").join(state, "eid").join(names, "last")
            .join(gone, "last", "left")
            .select("repo_id", "path", F.col("commit_hash").alias("added_in"),
                    F.col("at").alias("added_at"), "current_path", F.col("hops").alias("n_renames"),
                    F.when(F.col("hops") > 0, F.col("renamed_at")).alias("last_renamed_at"),
                    F.coalesce("deleted", F.lit(False)).alias("deleted")))


rename_lineage_job = job_of(rename_lineage, "file_changes", "commits")
