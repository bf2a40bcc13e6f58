"""Intermediate tables go under the session's checkpoint folder."""

from __future__ import annotations

from commitlake.session import checkpoint_root, cut_lineage, scratch_path


def test_scratch_paths_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root + "/commitlake/x-")


def test_cut_lineage_round_trips_rows(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k")
    cut = cut_lineage(df, "roundtrip")
    assert sorted(tuple(r) for r in cut.collect()) == sorted(tuple(r) for r in df.collect())
    assert "commitlake/roundtrip-" in cut.inputFiles()[0]
