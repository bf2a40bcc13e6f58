"""Rename lineage on hand-made histories, with the expected names written out."""

from __future__ import annotations

import datetime as dt

from commitlake.plans.renames import rename_lineage
from commitlake.sources import SCHEMAS

# Made-up history for the test: commit -> (parents, day of its clock, changes).
HISTORY = {
    "1": ([], 1, [("A", "a"), ("A", "m")]),
    "2": (["1"], 2, [("D", "a")]),
    "3": (["2"], 3, [("A", "a")]),
    "4": (["3"], 1, [("R", "b", "a")]),              # its clock is behind
    "5": (["4"], 5, [("R", "c", "b"), ("A", "b")]),  # the freed name is used again
    "6": (["2"], 6, [("A", "side")]),                # a side branch, parallel to 3
    "7": (["5", "6"], 7, []),
    "8": (["7"], 8, [("R", "merged", "side")]),      # a file that came with the merge
    "9": (["2"], 9, [("R", "n", "m")]),              # a parallel branch, never merged
    "10": (["8"], 10, [("D", "merged"), ("M", "c")]),
    "11": (["1"], 4, [("D", "a"), ("A", "back")]),
    "12": (["11"], 4, [("D", "back")]),              # main gives a name up,
    "13": (["1"], 4, [("A", "back")]),               # another branch has a file of that name,
    "14": (["12", "13"], 8, []),                     # and a merge brings it in
    "15": (["14"], 9, [("R", "kept", "back")]),
}


def test_names_follow_ancestry(spark):
    at = {day: dt.datetime(2020, 1, day, tzinfo=dt.timezone.utc) for day in range(1, 11)}
    commits = spark.createDataFrame(
        [(c, 1, parents, "ann", None, at[day], at[day], 0, "") for c, (parents, day, _) in HISTORY.items()],
        SCHEMAS["commits"])
    changes = spark.createDataFrame(
        [(c, path, kind, *(old or [None]), None, None)
         for c, (_, _, rows) in HISTORY.items() for kind, path, *old in rows * 2],
        SCHEMAS["file_changes"])
    got = {(r.added_in, r.path): (r.current_path, r.n_renames, r.last_renamed_at is not None, r.deleted)
           for r in rename_lineage(changes, commits).collect()}
    assert got == {
        ("1", "a"): ("a", 0, False, True),
        ("1", "m"): ("n", 1, True, False),
        ("3", "a"): ("c", 2, True, False),
        ("5", "b"): ("b", 0, False, False),
        ("6", "side"): ("merged", 1, True, True),
        ("11", "back"): ("back", 0, False, True),
        ("13", "back"): ("kept", 1, True, False),
    }
