"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.session import cut_lineage


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie neighbours of each node to its least neighbour instead.

    With ``larger_only`` a node hands over its larger neighbours, else itself
    and its smaller ones.  Minima are aggregated before the shuffle and joined
    back, so a node with very many links is not gathered in one task.
    """
    if larger_only:
        ends = links.union(links.select("low", "high")).toDF("node", "other")
    else:
        ends = links.toDF("node", "other")
    least = ends.groupBy("node").agg(F.min("other").alias("least"))
    tied = ends.join(least, "node")
    least = F.least("node", "least")
    if larger_only:
        return tied.where("other > node").select(F.col("other").alias("high"), least.alias("low"))
    moved = tied.where("other > least").select(F.col("other").alias("high"), "least")
    return moved.union(ends.groupBy("node").agg(F.min("other"))).toDF("high", "low")


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (its least node) for every node of ``links``.

    ``links`` has two columns of one orderable type.  Rows with a null or with
    equal ends are ignored; an empty table gives an empty one.  Rounds run until
    nothing changes; their number grows with the logarithm of the components'
    size.
    """
    a, b = links.columns
    links = cut_lineage(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                        .distinct(), "links")
    state = None
    while True:
        links = cut_lineage(_stars(_stars(links, True).distinct(), False).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (links.toDF("node", "component")
            .union(links.select("low", "low").distinct()))
