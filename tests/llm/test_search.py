"""Benchmark leaks and nearest neighbours against direct answers."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, strategies as st

from commitlake.llm import decontamination, neighbours
from tests.llm.rows import documents, text_rows

COMMON = "the of a and in to is was for on".split()


def sentence(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(COMMON) if rng.random() < 0.4 else f"w{rng.randrange(3000)}" for _ in range(n)]


def test_leaks_are_found_word_for_word_and_reworded(spark):
    rng = random.Random(2)
    items = [sentence(rng, rng.randint(12, 60)) for _ in range(30)] + [sentence(rng, 200)]
    benchmark = [(i, " ".join(w[:-5]) + "? " + " ".join(w[-5:]) + ".") for i, w in enumerate(items)]
    benchmark += [(100, None), (101, ""), (102, "too short"), (0, benchmark[0][1])]
    rows, want = [], set()
    for doc in range(300):
        words = sentence(rng, rng.choice([40, 300, 3000]))
        if doc % 10 == 0:  # the item inside, every third of them with a fifth of the words changed
            item = doc // 10
            leak = [f"x{i}" if doc % 30 == 0 and i % 5 == 2 and i < len(items[item]) - 5 else w
                    for i, w in enumerate(items[item])]
            at = rng.randrange(len(words))
            words[at:at] = " ".join(leak).title().replace(" ", ", ").split(" ")
            want.add((doc, item))
        rows.append((doc, " ".join(words), ""))
    rows += [(1000 + d, t, s) for d, t, s in text_rows()]
    table = spark.createDataFrame(benchmark, "item_id long, text string")
    got = decontamination.benchmark_leaks(documents(spark, rows), table).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert decontamination.benchmark_leaks(documents(spark, rows), table.where("false")).count() == 0
    assert decontamination.benchmark_leaks(documents(spark, []), table).count() == 0


def test_short_and_unspaced_items_are_found(spark):
    """Made-up items: of one to four words, and in scripts that write no spaces."""
    poem = "春眠不觉晓处处闻啼鸟夜来风雨声花落知多少"
    items = ["Yes", "forty two", "is it so?", "a b a c", poem, "これは短い質問です", "..."]
    rows = ["well, yes.", "two forty two", "it is so, is it", "x a b a b a c", f"前文{poem}后文", "これは短い質問ですか",
            "yesterday", "forty or two", "a b a", poem[::-1], "质问", None, ""]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.benchmark_leaks(documents(spark, [(i, r, "") for i, r in enumerate(rows)]), table)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(i, i) for i in (0, 1, 3, 4, 5)}


def test_every_item_of_a_large_benchmark_is_found(spark):
    rng = random.Random(3)
    items = [sentence(rng, rng.randint(20, 60)) for _ in range(1100)]
    rows = [(i, " ".join(sentence(rng, 60) + item + sentence(rng, 60)), "") for i, item in enumerate(items)]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = decontamination.benchmark_leaks(documents(spark, rows), table).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(1100)]


def test_a_passage_that_a_third_of_the_documents_hold_is_found(spark):
    rng = random.Random(4)
    items = [[f"i{i}x{j}" for j in range(25)] for i in range(30)]
    rows = [(d, " ".join(sentence(rng, 100) + (items[0] if d % 3 == 0 else []) + sentence(rng, 100)), "")
            for d in range(600)]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = decontamination.benchmark_leaks(documents(spark, rows), table).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(d, 0) for d in range(0, 600, 3)]


@given(st.lists(st.integers(0, 5), min_size=1, max_size=30), st.lists(st.integers(0, 5), max_size=30))
def test_common_words_is_the_longest_common_subsequence(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
    assert decontamination.common_words(a, b) == table[-1, -1]


@pytest.mark.parametrize("query_rows", [neighbours.QUERY_ROWS, 40])
def test_neighbours(spark, monkeypatch, query_rows):
    monkeypatch.setattr(neighbours, "QUERY_ROWS", query_rows)
    rng = np.random.default_rng(6)
    found = rng.standard_normal((3000, 16)) * rng.uniform(0.5, 1.5, (3000, 1))
    found[100:400] = found[100]  # one very common vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(found)]
    odd = [(5000, None, "x"), (5020, [0.0] * 16, "x"), (5040, [float("nan")] * 16, "x"),
           (5060, [None] * 16, "x"), (5080, [float("inf")] * 16, "x"), (None, [1.0] * 16, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10, leaf_rows=200).collect()
    near: dict[int, list] = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        near.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert near.keys() == set(range(0, 3000, 20))
    hits = 0
    for query, rows in near.items():
        score = found @ found[query]
        best = [i for i in np.lexsort((np.arange(3000), -np.round(score, 9))) if i != query][:10]
        assert [r for r, _, _ in rows] == list(range(1, 11)) and query not in [v for _, v, _ in rows]
        np.testing.assert_allclose([s for _, _, s in rows], score[[v for _, v, _ in rows]], rtol=1e-12)
        hits += len(set(best) & {v for _, v, _ in rows})
    assert hits / (10 * len(near)) >= 0.9
    assert neighbours.nearest_neighbours(table.where("false"), table.where("false")).count() == 0
    few = table.where("vec_id < 3")
    assert neighbours.nearest_neighbours(few, few).count() == 6


def test_a_row_repeated_often_hides_no_neighbours(spark):
    vectors = np.random.default_rng(7).standard_normal((60, 8))
    vectors[1:4] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + [rows[0]] * 30, "vec_id long, embedding array<double>")
    near: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id IN (2, 9)"), k=5).collect():
        near.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    for query in (2, 9):
        score = np.round(vectors @ vectors[query], 9)
        best = [int(i) for i in np.lexsort((np.arange(60), -score)) if i != query][:5]
        assert sorted(near[query]) == list(enumerate(best, 1))
