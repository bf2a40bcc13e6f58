"""Histories as entry points into chains of commits.

First parents form trees.  Each tree is cut into chains: a commit belongs to the chain of
its deepest descendant along first parents, and its place there is its depth.  Whoever
reaches a commit reaches everything below it on its chain, so a whole history is one
entry point, a depth, for each chain it touches, and not a list of commits.  Chains hang together by
links: the first parent of a chain's lowest commit, and the other parents of merges.

Two things travel along links: entry points with a label (which commits does this
head reach?) and the least value of whoever reaches a commit.  A round crosses all
links at once, so their number follows the nesting of merges and not the length of histories.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitlake.operators.graph import CommitGraph
from commitlake.session import cut_lineage

BUCKET_BITS = 12  # depths are ordered 4,096 at a time, so that no task orders a long chain


def each_depth(rows: DataFrame, low: Column, high: Column) -> DataFrame:
    """One row for every ``depth`` from ``low`` to ``high``; none if ``low`` is greater."""
    first, last = F.shiftright(low, BUCKET_BITS), F.shiftright(high, BUCKET_BITS)
    start = F.shiftleft(F.col("_block"), BUCKET_BITS)
    return (rows.withColumns({"_low": low, "_high": high}).where("_low <= _high")
            .withColumn("_block", F.explode(F.sequence(first, last)))
            .withColumn("depth", F.explode(F.sequence(
                F.greatest("_low", start), F.least("_high", start + (1 << BUCKET_BITS) - 1))))
            .drop("_low", "_high", "_block"))


class ChainIndex:
    """Chains and links of a commit graph.  Commits on a cycle of first parents are left out."""

    def __init__(self, graph: CommitGraph):
        self.graph = graph

    @property
    def numbered_places(self) -> DataFrame:
        """``places`` with the number c of each commit and the root of its first parents."""
        return self.graph.descents.withColumnRenamed("tip", "chain")

    @property
    def places(self) -> DataFrame:
        """(commit_hash, chain, depth): a chain is named by the number of its deepest commit."""
        return self.numbered_places.select("commit_hash", "chain", "depth")

    @cached_property
    def crossings(self) -> DataFrame:
        """(chain, depth, to_chain, to_depth, idx) for each edge that leads to another chain."""
        place = self.numbered_places.select("c", "chain", "depth")
        return cut_lineage(
            self.graph.numbered_edges.select("c", "p", "idx").join(place, "c")
            .join(place.toDF("p", "to_chain", "to_depth"), "p")
            .where("chain <> to_chain").drop("c", "p"), "crossings")

    @cached_property
    def links(self) -> DataFrame:
        """(chain, depth, to_chain, to_depth): whoever has the first place has the second too."""
        return cut_lineage(self.crossings.groupBy("chain", "depth", "to_chain")
                           .agg(F.max("to_depth").alias("to_depth")), "links")

    @cached_property
    def totals(self) -> DataFrame:
        """(chain, depth, n_commits, n_merges): how many a chain holds up to each depth."""
        merges = self.graph.numbered.select("c", (F.size("parent_hashes") >= 2).cast("long").alias("merge"))
        rows = self.numbered_places.select("c", "chain", "depth").join(merges, "c").select(
            "chain", "depth", F.shiftright("depth", BUCKET_BITS).alias("bucket"), "merge")
        earlier = Window.partitionBy("chain").orderBy("bucket")
        buckets = rows.groupBy("chain", "bucket").agg(F.count("*").alias("n"), F.sum("merge").alias("m"))
        buckets = buckets.select("chain", "bucket", *((F.sum(c).over(earlier) - F.col(c)).alias(c) for c in "nm"))
        here = Window.partitionBy("chain", "bucket").orderBy("depth")
        return cut_lineage(
            rows.withColumns({"n_here": F.count("*").over(here), "m_here": F.sum("merge").over(here)})
            .join(buckets, ["chain", "bucket"])
            .select("chain", "depth", (F.col("n") + F.col("n_here")).alias("n_commits"),
                    (F.col("m") + F.col("m_here")).alias("n_merges")), "chain-totals")

    @property
    def feet(self) -> DataFrame:
        """(chain, to_chain, to_depth): where a chain's first parents go on."""
        return self.crossings.where("idx = 0").select("chain", "to_chain", "to_depth")

    @cached_property
    def tall(self) -> DataFrame:
        """(chain): the chains that reach over several buckets of depths, whether counted up or down."""
        def bucket(depth: Column) -> Column:
            return F.shiftright(depth, BUCKET_BITS)

        low, high = F.col("low"), F.col("high")
        return cut_lineage(
            self.numbered_places.groupBy("chain").agg(F.min("depth").alias("low"), F.max("depth").alias("high"))
            .where((bucket(low) < bucket(high)) | (bucket(-high) < bucket(-low))).select("chain"), "tall-chains")

    def least_from_above(self, events: DataFrame, points: DataFrame, keys: tuple[str, ...] = ("chain",)) -> DataFrame:
        """``points`` with ``value``: the least of the events with the same keys at their depth or deeper.

        ``events`` has the keys, depth and value (any orderable type), ``points`` the keys and
        depth.  The value is null for points below no event.  Only on tall chains can an event
        lie in another bucket than the points below it.
        """
        bucket = F.shiftright("depth", BUCKET_BITS)
        point = F.struct(*[c for c in points.columns if c not in (*keys, "depth")])
        both = (events.select(*keys, "depth", "value", F.lit(None).alias("point"))
                .unionByName(points.select(*keys, "depth", F.lit(None).alias("value"), point.alias("point")))
                .withColumn("bucket", bucket))
        deeper = (Window.partitionBy(*keys).orderBy(F.desc("bucket"))
                  .rowsBetween(Window.unboundedPreceding, -1))
        beyond = (both.join(self.tall, "chain", "left_semi").groupBy(*keys, "bucket").agg(F.min("value").alias("value"))
                  .select(*keys, "bucket", F.min("value").over(deeper).alias("beyond")).where("beyond IS NOT NULL"))
        # The default frame takes in all rows of the same depth.
        within = Window.partitionBy(*keys, "bucket").orderBy(F.desc("depth"))
        return (both.withColumn("here", F.min("value").over(within)).where("point IS NOT NULL")
                .join(beyond, [*keys, "bucket"], "left")
                .select(*keys, "depth", "point.*", F.least("here", "beyond").alias("value")))

    def nearest_writes(self, points: DataFrame, writes: DataFrame) -> DataFrame:
        """``points`` moved to the nearest write of ``p`` at their place or among its first-parent ancestors.

        Both have p (the number of a path), chain and depth.  Each round looks along the chain of
        every open point at once and moves those without a write on to the chain below.  Points
        without any write are left out.
        """
        # Depths are negated, as the nearest write lies below a start and not above.
        events = writes.select("p", "chain", (-F.col("depth")).alias("depth")).withColumn("value", F.col("depth"))
        open_, found = points.withColumn("depth", -F.col("depth")), []
        while True:
            looked = cut_lineage(self.least_from_above(events, open_, ("chain", "p")).drop("depth"), "writers")
            found.append(looked.where("value IS NOT NULL").withColumn("depth", -F.col("value")).drop("value"))
            open_ = cut_lineage(looked.where("value IS NULL").drop("value").join(self.feet, "chain").drop("chain")
                                .withColumnsRenamed({"to_chain": "chain", "to_depth": "depth"})
                                .withColumn("depth", -F.col("depth")), "open-queries")
            if open_.isEmpty():
                return reduce(DataFrame.unionByName, found)

    def nearest_writer(self, queries: DataFrame, writes: DataFrame) -> DataFrame:
        """(qid, writer): the nearest first-parent ancestor, or the start itself, that wrote a path.

        ``queries`` has qid, start (a commit) and path, ``writes`` path and node.  Queries
        without a writer are left out.
        """
        # Every round handles all open queries, so queries and paths have numbers, q and p.
        paths = cut_lineage(writes.select("path").distinct().withColumn(
            "p", F.monotonically_increasing_id()), "paths")
        asked = cut_lineage(queries.select("qid", "start", "path").withColumn(
            "q", F.monotonically_increasing_id()), "queries")
        events = cut_lineage(
            writes.join(self.places, writes["node"] == F.col("commit_hash")).join(paths, "path")
            .select("p", "chain", "depth").distinct(), "writes")
        points = cut_lineage(asked.select("q", "start", "path").join(paths, "path").join(
            self.places, F.col("start") == F.col("commit_hash")).select("q", "p", "chain", "depth"), "open-queries")
        return (self.nearest_writes(points, events).join(self.places, ["chain", "depth"])
                .join(asked.select("q", "qid"), "q").select("qid", F.col("commit_hash").alias("writer")))

    def last_merged_writer(self, queries: DataFrame, writes: DataFrame) -> DataFrame:
        """(qid, writer): the writer of highest generation in all history, merged branches included.

        Columns are those of ``nearest_writer``, and queries may have ``after``, a commit
        whose own history is left out.
        """
        starts = queries.select(F.col("start").alias("commit_hash"))
        if "after" in queries.columns:
            starts = starts.union(queries.select("after").where("after IS NOT NULL"))
        reached = self.histories(starts.distinct().withColumn("from", F.col("commit_hash")), "from")
        placed = self.places.join(self.graph.generations, "commit_hash").withColumnRenamed("commit_hash", "node")
        events = writes.distinct().join(placed, "node")
        found = (queries.join(reached.withColumnRenamed("from", "start"), "start")
                 .join(events, ["path", "chain"]).where("depth <= high").drop("high"))
        if "after" in queries.columns:
            known = reached.withColumnRenamed("from", "after")
            found = found.join(known, ["after", "chain"], "left").where("high IS NULL OR depth > high")
        return (found.groupBy("qid").agg(F.max(F.struct("gen", "node")).alias("last"))
                .select("qid", F.col("last.node").alias("writer")))

    def histories(self, starts: DataFrame, label: str) -> DataFrame:
        """(label, chain, high): all that each label's commits reach, the commits included.

        ``starts`` has the label and commit_hash; commits not in the graph have
        no history.  Each round follows only the links that the last one opened.
        """
        first = (starts.select(label, "commit_hash").join(self.places, "commit_hash")
                 .groupBy(label, "chain").agg(F.max("depth").alias("high"))
                 .withColumn("low", F.lit(0).cast("long")))
        state = cut_lineage(first, "histories")
        while True:
            opened = state.where("high > low").join(self.links, "chain").where(
                "depth > low AND depth <= high")
            if opened.isEmpty():
                return state.drop("low")
            reached = opened.select(label, F.col("to_chain").alias("chain"), F.col("to_depth").alias("high"),
                                    F.lit(0).cast("long").alias("low"))
            state = cut_lineage(
                state.select(label, "chain", "high", F.col("high").alias("low")).unionByName(reached)
                .groupBy(label, "chain").agg(F.max("high").alias("high"), F.max("low").alias("low")),
                "histories")

    def commits_between(self, ranges: DataFrame, low: Column, high: Column) -> DataFrame:
        """``ranges`` (with chain) repeated for each commit_hash of the chain from ``low`` to ``high``."""
        return each_depth(ranges, low, high).join(self.places, ["chain", "depth"]).drop("chain", "depth")

    def least_reaching(self, values: DataFrame) -> DataFrame:
        """(commit_hash, value): the least value of all commits from which one is reached.

        ``values`` has commit_hash and value (any orderable type).  Only the least
        value is kept anywhere, so nothing grows with the number of values times
        that of commits.
        """
        own = cut_lineage(values.join(self.places, "commit_hash").groupBy("chain", "depth")
                          .agg(F.min("value").alias("value")), "values")
        events, state = own, None
        while True:
            carried = self.least_from_above(events, self.links).where("value IS NOT NULL").select(
                F.col("to_chain").alias("chain"), F.col("to_depth").alias("depth"), "value")
            events = cut_lineage(own.unionByName(carried).groupBy("chain", "depth").agg(
                F.min("value").alias("value")), "values")
            now = events.agg(F.count("*"), F.sum(F.xxhash64("chain", "depth", "value").cast("decimal(38,0)"))).first()
            if now == state:
                return self.least_from_above(events, self.places).where("value IS NOT NULL").select(
                    "commit_hash", "value")
            state = now
