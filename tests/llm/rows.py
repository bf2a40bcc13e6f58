"""Small tables for the text operators; all texts are made up for the tests."""

from __future__ import annotations

import random

WORDS = "river stone the of Market light and a window under Seven copper, bird. wheel it's 42".split()

ODD_TEXTS = [None, "", " ", "\n", "word", "two words", "  lead and trail  ", "a  b   c", "tab\tnew\n\nline \n x",
             "é é ß ſ İ 日本語 😀", "  no-break 　 wide", "<|endoftext|> inside <|startoftext|>",
             "▁mark ▁", "nul\x00 and \x02 here", "don't we'll", "!" * 300, "x" * 5000]


def text_rows(n: int = 60, seed: int = 5) -> list[tuple]:
    """(doc_id, text, size): random texts, the odd ones, repeats and a very long text."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(n)]
    texts += ODD_TEXTS + texts[:5] + [" ".join(rng.choices(WORDS, k=30_000))]
    return [(3 * i + 1, t, f"extra {i}") for i, t in enumerate(texts)]


def documents(spark, rows=None):
    """The rows as a table, with extra columns named like the operators' own."""
    rows = text_rows() if rows is None else rows
    return spark.createDataFrame(rows, "doc_id long, text string, size string").selectExpr(
        "*", "'clash' AS n_tokens", "'clash' AS fingerprint", "'clash' AS length", "'clash' AS shard")
