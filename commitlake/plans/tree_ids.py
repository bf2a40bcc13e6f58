"""Content ids of whole trees, as the version-control tool computes them.

A directory's id covers the names and ids of what lies directly inside, so equal
directories have equal ids wherever they occur.  A commit gives new ids only to the
directories above the files it changes.  So these are the rows of the job, one per
commit and directory touched, and all other directories keep the id of the nearest
commit that touched them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.operators.chains import ChainIndex
from commitlake.operators.graph import CommitGraph
from commitlake.plans.ancestry import tree_events
from commitlake.plans.jobs import job_of
from commitlake.session import cut_lineage

EMPTY_TREE = "4b825dc642cb6eb9a060e54bf8d69288fbee4904"  # the id of a directory without entries
PLACE = ["chain", "depth"]  # of the commit that wrote something
AT = ["at_chain", "at_depth"]  # of the commit whose contents are asked for


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def parent_directory(path: Column) -> Column:
    return path.substr(F.lit(1), F.length(path) - F.length(base_name(path)) - 1)


def directories_above(path: Column) -> Column:
    """``path``, a directory, and all directories that hold it, the top one included."""
    parts = F.filter(F.split(path, "/"), lambda part: part != "")
    return F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def level(directory: Column) -> Column:
    return F.when(directory == "", 0).otherwise(F.size(F.split(directory, "/")))


def tree_id(entries: Column) -> Column:
    """Id of a directory whose ``entries`` are structs of name, inner (a directory?) and id (binary).

    They are ordered by name, with a slash at the end of a directory's.
    """
    ordered = F.array_sort(F.transform(entries, lambda e: F.struct(
        F.concat(e["name"], F.when(e["inner"], "/").otherwise("")).alias("order"),
        F.concat(F.when(e["inner"], "40000 ").otherwise("100644 "), e["name"], F.lit("\u0000")).alias("head"),
        e["id"].alias("id"))))
    body = F.unhex(F.array_join(F.transform(ordered, lambda e: F.concat(
        F.hex(F.encode(e["head"], "UTF-8")), F.hex(e["id"]))), ""))
    head = F.concat(F.lit("tree "), F.octet_length(body).cast("string"), F.lit("\u0000"))
    return F.sha1(F.concat(F.encode(head, "UTF-8"), body))


def _file_events(changes: DataFrame, chains: ChainIndex) -> DataFrame:
    """What each known commit does to paths: (root, chain, depth, path, directory, id, present), without repeats.

    ``id`` is null for files that the tool could not store.  Those with an empty part
    in their path count as lying in the top directory, whose id is then null.
    """
    known = chains.numbered_places.select(F.col("commit_hash").alias("node"), "root", "chain", "depth")
    decided = (tree_events(changes).join(known, "node").groupBy("node", "root", "chain", "depth", "path")
               .agg(F.min(F.struct("kind", "present", "blob_hash")).alias("d")))
    whole = ~F.array_contains(F.split("path", "/"), "")
    sound = whole & F.col("d.blob_hash").rlike(r"\A[0-9a-f]{40}\z")
    return cut_lineage(decided.select(
        "root", "chain", "depth", "path", F.when(whole, parent_directory(F.col("path"))).otherwise("").alias("directory"),
        F.when(sound, F.unhex("d.blob_hash")).alias("id"), "d.present"), "file-events")


def commit_tree_ids(commits: DataFrame, changes: DataFrame) -> DataFrame:
    """Each commit's id of its complete contents, and its number of files.

    Equal ids mean equal files, across branches and repositories.  The id is null
    where the tool could not store the tree: a file without a proper content id, a
    path with an empty part, or a path that is a file and a directory at once.

    One search finds, for every directory touched, the commit that last wrote each of
    its entries.  Ids are then formed from the deepest directories upwards, one join a
    level.  The entries of one directory form one row, as its id covers them all.

    Every commit is named by its place in a chain, and every path by a number p; d is the
    number of the directory that holds it.
    """
    chains = ChainIndex(CommitGraph(commits))
    files = _file_events(changes, chains)
    above = files.select("directory").distinct().select("directory", F.explode(
        directories_above(F.col("directory"))).alias("path"))
    top = commits.sparkSession.range(1).select(F.lit("").alias("path"))
    numbers = cut_lineage(
        files.select(F.lit(False).alias("inner"), "path").distinct()
        .unionByName(above.select("path").union(top).distinct().withColumn("inner", F.lit(True)))
        .withColumn("p", F.monotonically_increasing_id()), "paths")
    directories = numbers.where("inner").select("path", "p")
    holders = directories.select(F.col("path").alias("directory"), F.col("p").alias("d"))
    # The top directory lies in none.
    inner = cut_lineage(
        directories.withColumn("directory", F.when(F.col("path") != "", parent_directory(F.col("path"))))
        .join(holders, "directory", "left")
        .select("p", "d", base_name(F.col("path")).alias("name"), level(F.col("path")).alias("level")), "directories")
    files = cut_lineage(
        files.join(numbers.where("NOT inner").select("path", "p"), "path").join(holders, "directory").select(
            *PLACE, "root", "p", "d", base_name(F.col("path")).alias("name"), "id", "present"), "numbered-files")
    upwards = above.join(holders, "directory").join(directories, "path").select("d", "p")
    touched = cut_lineage(files.select("root", *PLACE, "d").distinct().join(upwards, "d").drop("d").distinct(),
                          "touched-directories")

    # A directory may hold whatever any commit with the same first ancestor wrote there.
    entries = files.select("root", "d", "p").distinct().withColumn("level", F.lit(None).cast("int")).unionByName(
        touched.select("root", "p").distinct().join(inner.where("d IS NOT NULL"), "p").select("root", "d", "p", "level"))
    at = [F.col(c).alias(a) for c, a in zip(PLACE, AT)]
    asked = touched.withColumnRenamed("p", "d").join(entries, ["root", "d"]).select(*PLACE, *at, "p", "level")
    tops = chains.places.crossJoin(inner.where("d IS NULL").select("p", "level")).select(*PLACE, *at, "p", "level")
    found = cut_lineage(asked.unionByName(tops), "entries")
    found = chains.nearest_writes(found, files.select("p", *PLACE).unionByName(touched.select("p", *PLACE)))

    held = cut_lineage(
        found.where("level IS NULL").join(files.where("present").drop("root"), ["p", *PLACE])
        .join(inner.select(F.col("p").alias("d"), F.col("level").alias("holder_level")), "d")
        .select(*AT, "d", "holder_level", "name", F.lit(False).alias("inner"), "id",
                F.lit(1).cast("long").alias("n_files")), "held-files")
    ids = files.select("p", *PLACE, "d", "name", "id", F.lit(0).cast("long").alias("n_files")).limit(0)
    for n in range(inner.agg(F.max("level")).first()[0], -1, -1):
        below = found.where(F.col("level") == n + 1).join(ids, ["p", *PLACE]).select(
            *AT, "d", "name", F.lit(True).alias("inner"), "id", "n_files")
        storable = (F.count("id") == F.count("*")) & (F.size(F.collect_set("name")) == F.count("*"))
        ids = cut_lineage(
            held.where(F.col("holder_level") == n).drop("holder_level").unionByName(below).groupBy(*AT, "d")
            .agg(F.when(storable, F.unhex(tree_id(F.collect_list(F.struct("name", "inner", "id"))))).alias("id"),
                 F.sum("n_files").alias("n_files"))
            .withColumnsRenamed({"at_chain": "chain", "at_depth": "depth", "d": "p"}).join(inner.drop("level"), "p"),
            "tree-ids")
    whole = found.where("level = 0").join(ids, ["p", *PLACE]).select(
        F.col("at_chain").alias("chain"), F.col("at_depth").alias("depth"), "id", "n_files")
    return (chains.places.join(whole, PLACE, "left")
            .join(chains.graph.commits.select("commit_hash", "repo_id"), "commit_hash")
            .select("commit_hash", "repo_id",
                    F.when(F.col("n_files").isNull(), EMPTY_TREE).otherwise(F.lower(F.hex("id"))).alias("tree_id"),
                    F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files")))


commit_tree_ids_job = job_of(commit_tree_ids, "commits", "file_changes")
