"""Commits that make the same change, such as cherry-picked, rebased or copied work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.operators.chains import ChainIndex
from commitlake.operators.dedup import VERSION_KEY, distinct_lines
from commitlake.operators.graph import CommitGraph
from commitlake.plans.ancestry import _GRAPH_CTE, _TREE_CTE, tree_events
from commitlake.plans.jobs import job_of
from commitlake.session import cut_lineage

SUMS = [f"s{i}" for i in range(8)]


def line_sums(lines: DataFrame) -> DataFrame:
    """(commit_hash, path, s0 to s7): the digests of a version's lines, added up.

    A digest covers the path and the text, and its eight parts are summed up as numbers of their own.  So
    what a change adds and takes away follows from the sums of both versions, whatever the
    order of their lines, and no line has to be compared with another.
    """
    digest = F.sha2(F.concat(F.octet_length("path").cast("string"), F.lit(":"), "path",
                             F.coalesce(F.concat(F.lit("="), "text"), F.lit(""))), 256)
    parts = distinct_lines(lines).select(*VERSION_KEY, digest.alias("digest")).select(
        *VERSION_KEY, *(F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long").alias(s)
                        for i, s in enumerate(SUMS)))
    return parts.groupBy(*VERSION_KEY).agg(*(F.sum(s).alias(s) for s in SUMS))


def changed_versions(changes: DataFrame, graph: CommitGraph) -> DataFrame:
    """The file versions on both sides of each change of a commit with at most one parent.

    Returns node, sign (1 after the commit, -1 before it) and the version as
    commit_hash and path.  An absent file has no row.
    """
    # An earlier merge may have decided what a path held, so all commits' events count before.
    history = cut_lineage(tree_events(changes).groupBy("node", "path").agg(
        F.min(F.struct("kind", "present")).alias("d")).select("node", "path", "d.present"), "tree-events")
    single = graph.commits.where(F.size("parent_hashes") < 2).select(F.col("commit_hash").alias("node"))
    after = history.where("present").join(single, "node", "left_semi").select(
        "node", F.lit(1).alias("sign"), F.col("node").alias("commit_hash"), "path")
    parents = graph.commits.where(F.size("parent_hashes") == 1).select(
        F.col("commit_hash").alias("node"), F.col("parent_hashes")[0].alias("start"))
    asked = history.select("node", "path").join(parents, "node").select(
        F.struct("node", "path").alias("qid"), "start", "path")
    earlier = ChainIndex(graph).nearest_writer(asked, history.select("path", "node"))
    before = earlier.select("qid.*", F.col("writer").alias("commit_hash")).join(
        history.where("present").select(F.col("node").alias("commit_hash"), "path"), VERSION_KEY, "left_semi")
    return after.unionByName(before.select("node", F.lit(-1).alias("sign"), *VERSION_KEY))


def copied_commits(commits: DataFrame, changes: DataFrame, lines: DataFrame) -> DataFrame:
    """Commits whose change equals another commit's, in any repository.

    A change is, for each path, which line texts became more or less frequent and by
    how many.  Merges, commits that change no line, and commits with a version
    whose lines were not exported are left out.  ``first_hash`` is the
    earliest commit with the same change.
    """
    graph = CommitGraph(commits)
    difference = (changed_versions(changes, graph).join(line_sums(lines), VERSION_KEY, "left")
                  .groupBy("node").agg(*(F.sum(F.col("sign") * F.col(s)).alias(s) for s in SUMS),
                                       F.count_if(F.col(SUMS[0]).isNull()).alias("n_missing"))
                  .where("n_missing = 0").where(" OR ".join(f"{s} <> 0" for s in SUMS)))
    change = cut_lineage(
        difference.select("node", F.unhex(F.sha2(F.concat_ws(",", *SUMS), 256)).alias("change"))
        .join(graph.commits.select(F.col("commit_hash").alias("node"), "repo_id", "committed_at"), "node"),
        "commit-changes")
    same = (change.groupBy("change")
            .agg(F.count("*").alias("n_commits"), F.min(F.struct("committed_at", "node")).alias("first"))
            .where("n_commits > 1"))
    return change.join(same, "change").select(
        F.col("node").alias("commit_hash"), "repo_id", F.col("first.node").alias("first_hash"), "n_commits")


COPIED_COMMITS_SQL = f"""
WITH RECURSIVE {_GRAPH_CTE},
heads AS (SELECT commit_hash AS head_hash FROM c), {_TREE_CTE.replace(
    "ev.blob_hash,", "ev.blob_hash, ev.node,", 1)},
t AS (SELECT head, path, node FROM d WHERE rn = 1 AND present),
touched AS (SELECT node AS commit_hash, path FROM ev
            WHERE node IN (SELECT commit_hash FROM c WHERE len(parent_hashes) < 2)
            GROUP BY ALL),
sides AS (SELECT k.commit_hash, k.path, t.node, 1 AS sign
          FROM touched k JOIN t ON t.head = k.commit_hash AND t.path = k.path
          UNION ALL
          SELECT k.commit_hash, k.path, t.node, -1
          FROM touched k JOIN fp ON fp.commit_hash = k.commit_hash
          JOIN t ON t.head = fp.parent AND t.path = k.path),
dl AS (SELECT DISTINCT commit_hash, path, line_no, text FROM file_lines),
incomplete AS (SELECT s.commit_hash FROM sides s
               ANTI JOIN dl ON dl.commit_hash = s.node AND dl.path = s.path),
delta AS (SELECT s.commit_hash, s.path, dl.text, sum(sign) AS n
          FROM sides s JOIN dl ON dl.commit_hash = s.node AND dl.path = s.path
          GROUP BY ALL HAVING sum(sign) <> 0),
changed AS (SELECT commit_hash, list((path, text, n) ORDER BY path, text) AS change FROM delta
            WHERE commit_hash NOT IN (SELECT commit_hash FROM incomplete) GROUP BY commit_hash),
same AS (SELECT change, count(*) AS n_commits, min((committed_at, commit_hash)) AS first
         FROM changed JOIN c USING (commit_hash) GROUP BY change HAVING count(*) > 1)
SELECT c.commit_hash, c.repo_id, same.first[2] AS first_hash, same.n_commits
FROM changed JOIN same USING (change) JOIN c USING (commit_hash)
"""

copied_commits_job = job_of(copied_commits, "commits", "file_changes", "file_lines")
