"""Commit-graph operator on a hand-made history with merges of merges, an
absent parent, a second root and repeated rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from commitlake.operators import generations, trees
from commitlake.operators.generations import generation_numbers, settle_slice

# Made-up history for the test.  Parents are listed first-parent first;
# "X" is not in the export.
PARENTS = {
    "A": [], "B": ["A"], "C": ["B"], "D": ["A"], "E": ["C", "D"], "F": ["E", "X"],
    "G": ["D"], "H": ["F", "G"], "R": [], "S": ["R", "H"],
}
GENERATION = {"A": 1, "B": 2, "C": 3, "D": 2, "E": 4, "F": 5, "G": 3, "H": 6, "R": 1, "S": 7}
DEPTH = {"A": 1, "B": 2, "C": 3, "D": 2, "E": 4, "F": 5, "G": 3, "H": 6, "R": 1, "S": 2}


def _h(name: str) -> str:
    return (name.encode().hex() * 40)[:40]


def _names(rows, col):
    back = {_h(c): c for c in PARENTS}
    return {back[r["commit_hash"]]: r[col] for r in rows}


@pytest.mark.parametrize("rows", [7, 50_000])
def test_trees_across_slices_against_plain_search(spark, monkeypatch, rows):
    """Made-up first parents: four trees with forks, and two circles with something above each."""
    monkeypatch.setattr(trees, "SLICE_ROWS", rows)
    rng = random.Random(3)
    parent = {c: rng.randint(max(0, c - 9), c - 1) if c % 40 else -1 for c in range(160)}
    parent |= {160: 210, 210: 160, 211: 210, 171: 211, 200: 201, 201: 202, 202: 200, 203: 201}
    want, tips = {}, {}
    for c in range(160):
        line = [c]
        while parent[line[-1]] >= 0:
            line.append(parent[line[-1]])
        want[c] = len(line), line[-1]
        for above in line:
            tips[above] = max(tips.get(above, (0, 0)), (len(line), c))
    rows = [(c, -1) for c in parent] + [(c, p) for c, p in parent.items() if p >= 0]
    found = trees.first_parent_trees(spark.createDataFrame(rows, "c long, p long")).collect()
    assert len(found) == 160
    assert {r.c: (r.depth, r.root, r.tip) for r in found} == {c: (*w, tips[c][1]) for c, w in want.items()}


@pytest.mark.parametrize("rows", [7, 50_000])
def test_generations_with_crossing_branches_and_cycles(spark, monkeypatch, rows):
    """Made-up graph: two branches that merge into each other, a cycle and its descendant."""
    monkeypatch.setattr(generations, "SLICE_ROWS", rows)
    parents = {"a0": [], "b0": ["a0"], "x": ["y", "a0"], "y": ["z"], "z": ["x"], "below": ["x", "b0"],
               "p": ["q"], "q": ["p"], "twice": ["a0", "a0"]}
    for i in range(1, 8):
        parents |= {f"a{i}": [f"a{i - 1}", f"b{i - 1}"], f"b{i}": [f"b{i - 1}", f"a{i}"]}
    want = {"a0": 1, "b0": 2, "twice": 2} | {f"{s}{i}": 2 * i + (s == "b") + 1 for i in range(1, 8) for s in "ab"}
    commits = spark.createDataFrame([(c,) for c in parents], "commit_hash string")
    edges = spark.createDataFrame([(c, p) for c, ps in parents.items() for p in ps],
                                  "commit_hash string, parent string")
    assert dict(map(tuple, generation_numbers(commits, edges).collect())) == want


def test_slices_of_wide_histories_against_plain_recursion(monkeypatch):
    """Made-up history in which many old branches stay open; half of it is settled before the rest."""
    monkeypatch.setattr(generations, "MOST_OPEN", 3)
    rng = random.Random(5)
    parents = {i: rng.sample(range(i), min(i, rng.choice((1, 2, 2, 3)))) for i in range(600)}
    want = {}
    for i, ps in parents.items():
        want[i] = 1 + max((want[p] for p in ps), default=0)
    rules = {str(i): (1, {str(p): 1 for p in ps}) for i, ps in parents.items()}
    low = settle_slice({c: r for c, r in rules.items() if int(c) < 300})
    high = settle_slice({c: r for c, r in rules.items() if int(c) >= 300})
    assert {c: b for c, (b, leads) in low.items() if not leads} == {str(i): want[i] for i in range(300)}
    assert any(len(leads) > generations.MOST_OPEN for _, leads in high.values())
    assert {c: b for c, (b, _) in settle_slice(low | high).items()} == {str(i): n for i, n in want.items()}


def test_two_branches_that_cross_a_thousand_times(spark):
    """Made-up history: each of two branches merges the other after every commit."""
    parents = {"a0": [], "b0": ["a0"]}
    for i in range(1, 1000):
        parents |= {f"a{i}": [f"a{i - 1}", f"b{i - 1}"], f"b{i}": [f"b{i - 1}", f"a{i}"]}
    commits = spark.createDataFrame([(c,) for c in parents], "commit_hash string")
    edges = spark.createDataFrame([(c, p) for c, ps in parents.items() for p in ps],
                                  "commit_hash string, parent string")
    found = dict(map(tuple, generation_numbers(commits, edges).collect()))
    assert len(found) == 2000 and found["b999"] == 2000


def _reached(start: str, parents: dict) -> set[str]:
    seen, todo = set(), [start]
    while todo:
        if (c := todo.pop()) in parents and c not in seen:
            seen.add(c)
            todo += parents[c]
    return seen
