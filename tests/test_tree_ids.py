"""Tree ids against plain nested hashing of each commit's files, and against ids the tool gave."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re

import pytest

from commitlake.plans import tree_ids
from commitlake.plans.tree_ids import EMPTY_TREE, commit_tree_ids, commit_tree_ids_job
from commitlake.sources import SCHEMAS, read_export


def nested_id(files: dict[str, str | None]) -> str:
    """The id of a directory given as {path below it: content id}."""
    inner: dict[str, dict] = {}
    rows = []
    for path, blob in files.items():
        name, slash, rest = path.partition("/")
        if slash:
            inner.setdefault(name, {})[rest] = blob
        else:
            rows.append((name.encode(), b"100644 ", name.encode(), bytes.fromhex(blob)))
    rows += [(name.encode() + b"/", b"40000 ", name.encode(), bytes.fromhex(nested_id(f))) for name, f in inner.items()]
    body = b"".join(mode + name + b"\0" + blob for _, mode, name, blob in sorted(rows))
    return hashlib.sha1(b"tree %d\0" % len(body) + body).hexdigest()


def plain_tree_ids(commits, changes) -> set[tuple]:
    """Replays every commit's first parents, oldest first."""
    parents = {c.commit_hash: c.parent_hashes for c in commits}
    written: dict[str, dict] = {}
    for c in changes:
        written.setdefault(c.commit_hash, {})[c.path] = c
    trees: dict[str, dict] = {}
    for commit in parents:
        line = [commit]
        while line[-1] not in trees and parents[line[-1]] and parents[line[-1]][0] in parents:
            line.append(parents[line[-1]][0])
        for c in reversed(line):
            if c in trees:
                continue
            before = parents[c][0] if parents[c] else None
            files, new = dict(trees.get(before, {})), written.get(c, {})
            for change in new.values():
                if change.change_type == "R":
                    files.pop(change.old_path, None)
            for path, change in new.items():
                if change.change_type == "D":
                    files.pop(path, None)
                elif change.change_type in ("A", "M", "R"):
                    files[path] = change.blob_hash
            trees[c] = files
    found = set()
    for c in {c.commit_hash: c for c in commits}.values():
        files = trees[c.commit_hash]
        above = {p[:i] for p in files for i, letter in enumerate(p) if letter == "/"}
        bad = above & set(files) or any("" in p.split("/") or not re.fullmatch("[0-9a-f]{40}", b or "")
                                        for p, b in files.items())
        found.add((c.commit_hash, c.repo_id, None if bad else nested_id(files), len(files)))
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_exports_against_plain_hashing(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = commit_tree_ids_job(spark, data).collect()
    want = plain_tree_ids(*(read_export(spark, data, t).collect() for t in ("commits", "file_changes")))
    assert len(rows) == len(want) and set(map(tuple, rows)) == want


def test_ids_of_the_tool_and_trees_it_cannot_store(spark):
    """Made-up history: c1 to c8 follow one another, m merges without changes, e is empty."""
    blob = {t: hashlib.sha1(b"blob %d\0" % len(t) + t.encode()).hexdigest() for t in ("one", "two", "three")}
    steps = [
        ("c1", "src/a/x", "A", None, blob["one"]), ("c1", "src/a.txt", "A", None, blob["two"]),
        ("c1", "README", "A", None, blob["three"]),
        ("c2", "src/a/x", "D", None, None), ("c3", "src/a/x", "A", None, blob["one"]),
        ("c4", "src", "A", None, blob["one"]), ("c5", "src", "D", None, None),
        ("c6", "src//y", "A", None, blob["one"]), ("c7", "lib/y", "R", "src//y", None),
        ("c8", "src/a/x", "D", None, None), ("c8", "src/a.txt", "D", None, None), ("c8", "README", "D", None, None),
        ("c8", "lib/y", "D", None, None)]
    parents = {"e": []} | {f"c{i}": [f"c{i - 1}"] if i > 1 else ["gone"] for i in range(1, 9)} | {"m": ["c3", "c2"]}
    t0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    commits = spark.createDataFrame([(c, 1, ps, "a", None, t0, t0, 0, "") for c, ps in parents.items()],
                                    SCHEMAS["commits"])
    changes = spark.createDataFrame([(*s, 1) for s in steps + steps[:2]], SCHEMAS["file_changes"])
    rows = commit_tree_ids(commits, changes).collect()
    assert set(map(tuple, rows)) == plain_tree_ids(commits.collect(), changes.collect())
    got = {r.commit_hash: (r.tree_id, r.n_files) for r in rows}
    assert got["c1"] == got["c3"] == got["c5"] == got["m"] == ("adf394e4ff4e27c6babdf76660b72bfabc233ead", 3)
    assert got["e"] == got["c8"] == (EMPTY_TREE, 0)
    assert got["c4"] == got["c6"] == got["c7"] == (None, 4)
    none = commit_tree_ids(commits.limit(0), changes.limit(0))
    assert none.count() == 0


def test_entries_are_searched_by_number(spark, monkeypatch):
    """Entries outnumber changes by far, so none carries a hash or a path."""
    kinds, write = {}, tree_ids.cut_lineage
    monkeypatch.setattr(tree_ids, "cut_lineage",
                        lambda rows, name: kinds.update({name: {t for _, t in rows.dtypes}}) or write(rows, name))
    t0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    commits = spark.createDataFrame([("c", 1, [], "a", None, t0, t0, 0, "")], SCHEMAS["commits"])
    changes = spark.createDataFrame([], SCHEMAS["file_changes"])
    assert commit_tree_ids(commits, changes).first().tree_id == EMPTY_TREE
    assert kinds["entries"] <= {"bigint", "int"}
