"""The tree and its proofs against a plain computation."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from commitlake.llm import manifest


def joined(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> list[list[str]]:
    rows = [nodes]
    while len(rows[-1]) > 1:
        rows.append([joined(*rows[-1][i:i + 2]) for i in range(0, len(rows[-1]), 2)])
    return rows


def reference(leaves: list[tuple]) -> dict[tuple, tuple]:
    """(group, doc_id): subroot, root, proof digest."""
    groups = defaultdict(list)
    for group, doc, leaf in leaves:
        groups[group].append((doc is not None, doc, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[g])]) for g in names]
    top, want = tree([t[-1][0] for t in trees]), {}
    for n, group in enumerate(names):
        for i, (_, doc, _) in enumerate(sorted(groups[group])):
            siblings = []
            for rows, at in ((trees[n], i), (top, n)):
                for row in rows[:-1]:
                    siblings += row[at ^ 1:(at ^ 1) + 1]
                    at >>= 1
            want[group, doc] = trees[n][-1][0], top[-1][0], joined(*siblings)
    return want


def audited(spark, leaves: list[tuple]):
    table = spark.createDataFrame(leaves, "group string, doc_id long, leaf string, presented string")
    return manifest.audit(table.withColumn("root", F.lit("clash")).repartition(3)).collect()


@pytest.mark.parametrize("spread", [1, 70_001, 2**40])
def test_proofs_equal_a_plain_tree(spark, spread):
    sizes = {"one": 1, "two": 2, "": 5, "é": 513, "many": 1100, None: 3}
    leaves = [(group, spread * (7 * i - 20), joined(str(group), str(i)))
              for group, n in sizes.items() for i in range(n)]
    leaves += [("two", None, joined("no id"))]
    want = reference(leaves)
    named = {leaf: (group, doc) for group, doc, leaf in leaves}
    wrong = {leaf for *_, leaf in leaves[::7]}
    got = audited(spark, [(g, d, leaf, joined(leaf) if leaf in wrong else leaf) for g, d, leaf in leaves])
    assert len(got) == len(leaves)
    for r in got:
        assert (r.subroot, r.root, r.proof_sha256) == want[named[r.leaf]]
        assert r.verified == (r.folded_root == r.root) == (r.leaf not in wrong)


def test_repeated_ids(spark):
    a, b = sorted([joined("a"), joined("b")])
    got = audited(spark, [("x", 1, a, a), ("x", 1, a, a), ("x", 1, b, b), ("x", 2, b, b)])
    assert sorted((r.doc_id, r.leaf, r.verified) for r in got) == [
        (1, a, True), (1, a, True), (1, b, False), (2, b, True)]
    assert {r.root for r in got} == {joined(a, b)}


def test_row_digest_and_empty_table(spark):
    row = spark.sql("SELECT 12L AS n, CAST(NULL AS string) AS none, 'éx' AS text")
    assert row.select(manifest.row_digest(*map(F.col, row.columns))).first()[0] == joined("2:12-3:éx")
    assert audited(spark, []) == []
