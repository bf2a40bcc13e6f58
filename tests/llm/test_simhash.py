"""Fingerprints, Golay keys and groups against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from commitlake.llm import simhash
from commitlake.llm.components import connected_components
from tests.llm.rows import WORDS, documents, text_rows


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\\x20\\x09-\\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(marks: dict[int, int]) -> dict[int, int]:
    """Least doc_id reachable over links of at most three bits, by search."""
    least = {}
    for doc in sorted(marks):
        todo = [doc] if doc not in least else []
        while todo:
            at = todo.pop()
            if at not in least:
                least[at] = doc
                todo += [d for d in marks if d not in least and (marks[at] ^ marks[d]).bit_count() <= 3]
    return least


def test_groups_of_odd_rows(spark):
    rng, rows = random.Random(3), text_rows()
    long = rng.choices(WORDS, k=3000)
    for i in range(40):  # near copies: one word changed
        changed = [*long]
        changed[rng.randrange(3000)] = f"new{i}"
        rows.append((1000 + i, " ".join(changed), ""))
    marks = {d: plain_fingerprint(t) for d, t, _ in rows}
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == marks
    assert {r.doc_id: r.component_id for r in got} == groups(marks)
    assert len(got) == len(rows)


def test_keys_meet_within_three_bits():
    rng = np.random.default_rng(4)
    marks = rng.integers(0, 1 << 63, 3000)
    changed = marks.copy()
    for _ in range(3):
        changed ^= np.int64(1) << rng.integers(0, 63, 3000)
    one, two = [set(zip(*map(np.ndarray.tolist, simhash.fingerprint_keys(m)))) for m in (marks, changed)]
    assert {row for row, _ in one & two} == set(range(3000))
    assert len(one) <= 24 * 3000


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 300), (200, 300), (200, 200), (None, 5)]
    links += [(500, i) for i in range(501, 560)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    want = {i: 0 for i in range(41)} | {100: 100, 200: 100, 300: 100} | {i: 500 for i in range(500, 560)}
    assert {r.node: r.component for r in got.collect()} == want
    assert got.count() == len(want)


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
    one = simhash.near_duplicates(documents(spark, [(7, None, "")])).select("component_id", F.col("fingerprint"))
    assert [tuple(r) for r in one.collect()] == [(7, 0)]
