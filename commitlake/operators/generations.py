"""Generation numbers of a commit graph, settled slice by slice.

The generation of a commit is ``max(b, generation(to) + w, ...)`` over its open parents
``to``; ``b`` stems from parents already settled.  Commits are ordered by repository and
time and cut into slices of a bounded number of rows.  Within a slice such rules are put
into one another, however often its branches cross, until they lead only to commits of
other slices.  The next round needs just the commits that other slices lead to, which
are few, and so on until one slice holds them all.  The others follow at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.session import cut_lineage

SLICE_ROWS = 50_000
MOST_OPEN = 16  # commits a rule may lead to before others refer to its own commit instead


def settle_slice(rules: dict[str, tuple[int, dict[str, int]]]) -> dict[str, tuple[int, dict[str, int]]]:
    """Put the rules {commit: (b, {to: w})} of one slice into one another.

    Commits on a cycle within the slice, and those above one, keep their rules.
    """
    waiting = {c: sum(to in rules for to in leads) for c, (_, leads) in rules.items()}
    above: dict[str, list[str]] = {}
    for c, (_, leads) in rules.items():
        for to in leads:
            if to in rules:
                above.setdefault(to, []).append(c)
    ready, settled, seen = [c for c, n in waiting.items() if not n], dict(rules), {}
    while ready:
        c = ready.pop()
        b, leads = rules[c]
        merged: dict[str, int] = {}
        for to, w in leads.items():
            least, further = seen.get(to, (0, {to: 0}))
            b = max(b, least + w)
            for end, more in further.items():
                merged[end] = max(merged.get(end, 0), w + more)
        settled[c] = b, merged
        seen[c] = settled[c] if len(merged) <= MOST_OPEN else (b, {c: 0})
        for child in above.get(c, ()):
            waiting[child] -= 1
            if not waiting[child]:
                ready.append(child)
    return settled


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = pd.concat([pd.DataFrame({"node": []}), *batches])
    if len(rows):
        settled = settle_slice({c: (b, dict(zip(to, w))) for c, b, to, w in
                                zip(rows["node"], rows["b"], rows["to"], rows["w"])})
        found = [settled[c] for c in rows["node"]]
        yield rows.assign(b=[b for b, _ in found], to=[list(leads) for _, leads in found],
                          w=[list(leads.values()) for _, leads in found])


def _with_known(rules: DataFrame, known: DataFrame) -> DataFrame:
    """The rules after the generations (node, gen) of some commits they lead to are known."""
    leads = rules.withColumn("lead", F.explode(F.arrays_zip("to", "w"))).select(
        *[c for c in rules.columns if c not in ("to", "w")], "lead.to", "lead.w")
    still = F.col("gen").isNull()
    return (leads.join(known.withColumnRenamed("node", "to"), "to", "left")
            .groupBy(*[c for c in rules.columns if c not in ("b", "to", "w")])
            .agg(F.greatest(F.max("b"), F.max(F.col("gen") + F.col("w"))).alias("b"),
                 F.collect_list(F.when(still, F.struct("to", "w"))).alias("open"))
            .withColumns({"to": F.col("open.to"), "w": F.col("open.w")}).drop("open"))


def generation_numbers(commits: DataFrame, edges: DataFrame) -> DataFrame:
    """(commit_hash, gen): 1 for commits without present parents, else 1 + the greatest of theirs.

    ``edges`` has commit_hash and parent.  ``commits`` has one row per commit_hash; where it has
    repo_id and committed_at, slices follow them, which keeps parents near their children.
    Commits on a cycle, or with one among their ancestors, have no generation and are left out.
    """
    order = [c for c in ("repo_id", "committed_at") if c in commits.columns]
    parents = edges.groupBy("commit_hash").agg(F.collect_set("parent").alias("to"))
    rules = commits.select("commit_hash", *order).join(parents, "commit_hash", "left").select(
        F.col("commit_hash").alias("node"), *order, F.lit(1).cast("long").alias("b"),
        F.coalesce("to", F.array().cast("array<string>")).alias("to"))
    rules = cut_lineage(rules.withColumn("w", F.transform("to", lambda _: F.lit(1).cast("long"))), "rules")
    known, later = None, []
    while rows := rules.count():
        slices = rules.repartitionByRange(-(-rows // SLICE_ROWS), *order, "node")
        settled = cut_lineage(slices.mapInPandas(_settle, rules.schema), "slices")
        fresh = settled.where(F.size("to") == 0).select("node", F.col("b").alias("gen"))
        if fresh.isEmpty():
            break  # nothing but cycles
        known = fresh if known is None else known.unionByName(fresh)
        rest = settled.where(F.size("to") > 0)
        needed = rest.select(F.explode("to").alias("node")).distinct()
        later.append(rest.join(needed, "node", "left_anti"))
        rules = cut_lineage(_with_known(rest.join(needed, "node", "left_semi"), fresh), "rules")
    if known is None:
        return commits.select("commit_hash", F.lit(1).cast("long").alias("gen")).limit(0)
    for rest in reversed(later):
        if not rest.isEmpty():
            known = cut_lineage(known.unionByName(
                _with_known(rest, known).where(F.size("to") == 0).select("node", F.col("b").alias("gen"))),
                "generations")
    return known.withColumnRenamed("node", "commit_hash")
