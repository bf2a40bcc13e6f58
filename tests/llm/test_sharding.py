"""Jump hashing: whole, balanced, stable when shards are added."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from commitlake.llm.sharding import jump_shard, shard_documents
from tests.llm.rows import documents, text_rows


def test_shards_of_odd_rows(spark):
    rows = text_rows() + [(None, "no id", ""), (1, "repeated id", "")]
    got = shard_documents(documents(spark, rows), shards=5, bucket_rows=4).collect()
    assert len(got) == len(rows)
    want = Counter((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t, _ in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == want
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert 0 <= r.shard < 5 and r.grown_shard in (r.shard, 5)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in got if r.doc_id == 1}) == 1


def test_growth_moves_only_the_needed_fraction(spark):
    keys = spark.range(200_000).select(*(jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 8, 9)))
    rows = keys.collect()
    assert {r.s1 for r in rows} == {0}
    sizes = Counter(r.s8 for r in rows)
    assert len(sizes) == 8 and max(sizes.values()) < 1.1 * min(sizes.values())
    moved = [r.s9 for r in rows if r.s9 != r.s8]
    assert set(moved) == {8} and abs(len(moved) - 200_000 / 9) < 1000


def test_empty_table(spark):
    assert shard_documents(documents(spark, [])).count() == 0
