"""Depth, root and deepest descendant of every commit along first parents, slice by slice.

First parents form trees.  Commits are cut into slices of a bounded number of rows, and a
tree falls into one part for each stretch of it in a slice.  Within a slice everything is
settled at once.  Then only the tops of parts hang together, which are few where
slices follow repositories and time, and joins repeat over them alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.session import cut_lineage

SLICE_ROWS = 50_000
PART = "c long, p long, top long, steps long, far long, tip long"


def settle_parts(rows: pd.DataFrame) -> pd.DataFrame:
    """The top of each commit's part, the steps up to it, and the deepest descendant in the part.

    ``rows`` has c, its first parent p (-1: none) and a descendant known before, ``tip``, that
    lies ``far`` steps below the top (-1: none).  Commits whose parents go round in a circle are left out.
    """
    rows = rows.sort_values(["c", "p"]).drop_duplicates("c", keep="last")
    c, p = rows["c"].to_numpy(), rows["p"].to_numpy()
    parent = np.searchsorted(c, p).clip(max=len(c) - 1)
    inside = c[parent] == p
    top, steps = np.where(inside, parent, np.arange(len(c))), inside.astype("int64")
    for _ in range(len(c).bit_length()):
        steps, top = steps + steps[top], top[top]
    ends = ~inside[top]
    deepest = [max(own, known) for own, known in zip(zip(steps.tolist(), c.tolist()), zip(rows["far"], rows["tip"]))]
    below = np.flatnonzero(ends & inside)
    below = below[np.argsort(-steps[below])]
    for i, up in zip(below.tolist(), parent[below].tolist()):
        deepest[up] = max(deepest[up], deepest[i])
    far, tip = np.array(deepest, dtype="int64").T
    return pd.DataFrame({"c": c, "p": p, "top": c[top], "steps": steps, "far": far, "tip": tip})[ends]


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = list(batches)
    if sum(map(len, rows)):
        yield settle_parts(pd.concat(rows))


def first_parent_trees(parents: DataFrame) -> DataFrame:
    """(c, depth, root, tip) for each commit c; those on or above a circle are left out.

    ``parents`` has c and p, the numbers of a commit and its first parent, and a row with -1 as p for each
    commit.  Near numbers should belong to near commits.
    """
    n_slices = max(1, -(-parents.where("p < 0").count() // SLICE_ROWS))
    none = F.lit(-1).cast("long")
    parts = cut_lineage(parents.select("c", "p", none.alias("far"), none.alias("tip"))
                        .repartitionByRange(n_slices, "c").mapInPandas(_settle, PART)
                        .withColumn("slice", F.spark_partition_id()), "tree-parts")
    tops = parts.where("c = top AND p >= 0")
    if tops.isEmpty():
        return parts.select("c", (F.col("steps") + 1).alias("depth"), F.col("top").alias("root"), "tip")
    # Each part above another one: ``up`` is the top of the part that it hangs on, ``w`` steps away.
    hung = cut_lineage(tops.select("top", "p", "far", "tip").join(
        parts.select(F.col("c").alias("p"), F.col("top").alias("up"), (F.col("steps") + 1).alias("w")), "p", "left"),
        "hung-parts")
    hops = [hung.select("top", "up", "w")]
    for _ in range(hung.count().bit_length()):
        further = hops[-1].toDF("up", "next", "more")
        step = hops[-1].join(further, "up", "left")
        if step.where("next IS NOT NULL").isEmpty():
            break
        hops.append(cut_lineage(step.select("top", F.coalesce("next", "up").alias("up"), (
            F.col("w") + F.coalesce("more", F.lit(0))).alias("w")), "hops"))
    # What still leads to a hung part goes round in a circle.
    open_ = hops[-1].join(hung.select(F.col("top").alias("up"), F.lit(True).alias("circle")), "up", "left")
    above = cut_lineage(open_.select("top", F.col("up").alias("root"), F.col("w").alias("above"), (
        F.col("up").isNotNull() & F.col("circle").isNull()).alias("ends")), "part-depths")

    deepest = hung.join(above.where("ends"), "top").select("top", F.struct(
        (F.col("far") + F.col("above")).alias("far"), "tip").alias("deepest"))
    for hop in hops:
        # So far a part knows those up to 2^k parts above it; they know theirs.
        deepest = cut_lineage(deepest.unionByName(deepest.join(hop, "top").select(F.col("up").alias("top"), "deepest"))
                              .groupBy("top").agg(F.max("deepest").alias("deepest")), "part-tips")
    entries = (hung.join(deepest, "top").select(F.col("p").alias("c"), F.col("up").alias("top"), "deepest")
               .join(above.select("top", "above"), "top", "left").groupBy("c").agg(F.max(F.struct(
                   (F.col("deepest.far") - F.coalesce("above", F.lit(0))).alias("far"), "deepest.tip")).alias("more")))
    entered = hung.select(F.col("up").alias("top")).where("top IS NOT NULL").distinct()
    again = (parts.join(entered, "top", "left_semi").join(entries, "c", "left")
             .withColumn("most", F.greatest(F.struct("far", "tip"), "more"))
             .select("slice", "c", F.when(F.col("c") == F.col("top"), -1).otherwise(F.col("p")).alias("p"), "most.*")
             .repartition(n_slices, "slice").select("c", "p", "far", "tip").mapInPandas(_settle, PART))
    return (parts.drop("slice").join(entered, "top", "left_anti").unionByName(again).join(above, "top", "left")
            .where("ends IS NULL OR ends")
            .select("c", (F.col("steps") + 1 + F.coalesce("above", F.lit(0))).alias("depth"),
                    F.coalesce("root", "top").alias("root"), "tip"))
