"""Quality of texts by a factorisation machine.

Features are hashed words, statistics of the text's structure and its length.
All pairs of features interact through low-rank factors; the square of a sum
less the sum of squares gives their total in time linear in the features.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.llm.labelled import labelled_sample

BUCKETS = 1 << 14
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SYMBOLS = b"#$%&*+/<=>@[\\]^_{|}~"
STOPS = b".,;:!?"
WHITE = b" \t\n\r"


def structure(raw: bytes, words: Counter[bytes]) -> list[float]:
    """Shares and logarithms that describe how a text is built."""
    size, total = max(1, len(raw)), max(1, words.total())
    shares = [1 - len(raw.translate(None, c)) / size for c in (UPPER, DIGITS, SYMBOLS, STOPS, WHITE)]
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [*(math.sqrt(s) for s in shares),
            len(words) / total, max(words.values(), default=0) / total,
            len(set(lines)) / max(1, len(lines)), math.log1p(size / max(1, len(lines))),
            math.log1p(size / total), math.log1p(total), math.log1p(size)]


def features(text: str) -> tuple[list[int], list[float]]:
    """Buckets of the distinct words, and the structure statistics."""
    raw = text.encode("utf-8", "surrogatepass")
    words = Counter(raw.lower().split())
    return list({zlib.crc32(w) % BUCKETS for w in words}), structure(raw, words)


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray  # feature
    factors: np.ndarray  # feature, rank
    mean: np.ndarray  # of the structure statistics
    spread: np.ndarray

    def values(self, words: list[int], stats: list[float]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers and values; the words of a text together have length 1."""
        scaled = np.clip((np.array(stats) - self.mean) / self.spread, -4, 4)
        at = np.concatenate([np.array(words, np.int64), BUCKETS + np.arange(len(scaled))])
        return at, np.concatenate([np.full(len(words), 1 / math.sqrt(max(1, len(words)))), scaled])

    def score(self, text: str) -> float:
        at, x = self.values(*features(text))
        parts = self.factors[at] * x[:, None]
        pairs = (parts.sum(axis=0) ** 2 - (parts ** 2).sum(axis=0)).sum() / 2
        z = self.bias + self.linear[at] @ x + pairs
        return 1 / (1 + math.exp(-min(max(z, -30), 30)))


def fit(rows: list[tuple[list[int], list[float], int]], rank: int = 6, epochs: int = 12,
        batch: int = 128, rate: float = 0.05, penalty: float = 1e-4, seed: int = 3) -> FactorisationMachine:
    """Minimise the log loss over ``rows`` of (words, statistics, label) by Adagrad."""
    rng = np.random.default_rng(seed)
    stats = np.array([r[1] for r in rows])
    n = BUCKETS + stats.shape[1]
    labels = np.array([r[2] for r in rows], float)
    share = min(max(labels.mean(), 1e-3), 1 - 1e-3)
    model = FactorisationMachine(math.log(share / (1 - share)), np.zeros(n),
                                 rng.normal(0, 0.01, (n, rank)), stats.mean(axis=0),
                                 stats.std(axis=0) + 1e-6)
    data = [model.values(words, s) for words, s, _ in rows]
    square_l, square_f = np.full(n, 1e-6), np.full((n, rank), 1e-6)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for i in range(0, len(order), batch):
            chosen = order[i:i + batch]
            at, x = (np.concatenate(c) for c in zip(*(data[j] for j in chosen)))
            sizes = np.array([len(data[j][0]) for j in chosen])
            starts, row = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(chosen)), sizes)
            parts = model.factors[at] * x[:, None]
            sums = np.add.reduceat(parts, starts)
            pairs = (sums ** 2 - np.add.reduceat(parts ** 2, starts)).sum(axis=1) / 2
            z = model.bias + np.add.reduceat(model.linear[at] * x, starts) + pairs
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[chosen]) / len(chosen)
            used, place = np.unique(at, return_inverse=True)
            step_l = np.bincount(place, error[row] * x) + penalty * model.linear[used]
            each = (error[row] * x)[:, None] * (sums[row] - parts)
            step_f = np.column_stack([np.bincount(place, c) for c in each.T])
            step_f += penalty * model.factors[used]
            square_l[used] += step_l ** 2
            square_f[used] += step_f ** 2
            model.linear[used] -= rate * step_l / np.sqrt(square_l[used])
            model.factors[used] -= rate * step_f / np.sqrt(square_f[used])
            model.bias -= rate * error.sum()
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", folds: int = 5,
                  held_out: int = 0, sample_rows: int = 8_000) -> FactorisationMachine:
    """Fit on at most ``sample_rows`` labelled documents outside fold ``held_out``.

    Without any labelled document every text scores one half.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, stats = zip(*map(features, batch["text"])) if len(batch) else ((), ())
            yield pd.DataFrame({"words": words, "stats": stats, "label": batch["label"]})

    sample = labelled_sample(docs, labels, label, folds, held_out, sample_rows)
    rows = sample.mapInPandas(extract, "words array<int>, stats array<double>, label int").toPandas()
    if rows.empty:
        n = len(structure(b"", Counter()))
        return FactorisationMachine(0.0, np.zeros(BUCKETS + n), np.zeros((BUCKETS + n, 1)),
                                    np.zeros(n), np.ones(n))
    return fit(list(rows.itertuples(index=False, name=None)))


def quality(text: Column, model: FactorisationMachine) -> Column:
    """Score of a text column, 0 to 1; a null text scores like an empty one."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(F.coalesce(text, F.lit("")))
