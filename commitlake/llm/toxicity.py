"""Toxicity of texts by a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits in place of letters become plain Latin ones.  An Aho-Corasick automaton
then finds all lexicon terms in one pass.  Hits inside an exception phrase do not
count, and the sum of weights is normalised by the length of the text.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.llm.labelled import labelled_sample
from commitlake.llm.tables import slices

# Look-alike letters and digit substitutions, each above what it stands for.
FOLDED = str.maketrans(
    "абвеіјкмнорѕтухԁԛԝαβεικνορτυχ0134578@$",
    "abbeijkmhopstyxdqwabeiknoptuxoieastbas")

# Insults that count before any label has been seen.
INSULTS = ("idiot", "moron", "imbecile", "stupid", "pathetic", "worthless", "loser", "scum",
           "disgusting", "trash", "clown", "dumbass", "bastard", "asshole", "retard", "bitch")

# Harmless phrases that hold such a word.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "class clown", "pond scum",
              "sore loser", "worthless check", "stupid question")

WORD = re.compile(r"[^\W\d_]+")
WHOLE = "$"  # after a term: the word ends there
MIN_STEM, MAX_STEM = 3, 8


def fold(text: str) -> str:
    return text.lower().translate(FOLDED)


@dataclass
class Lexicon:
    """Terms and weights.  A term matches at the start of a word; with WHOLE, the whole word."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    bias: float = -2.0
    automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "automaton": None}

    def _built(self) -> ahocorasick.Automaton:
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            found: dict[str, list[tuple[int, bool, float]]] = {}
            for term, weight in self.weights.items():
                plain = term.rstrip(WHOLE)
                found.setdefault(plain, []).append((len(plain), plain != term, weight))
            for phrase in self.exceptions:
                found.setdefault(phrase, []).append((len(phrase), True, 0.0))
            for plain, entries in found.items():
                self.automaton.add_word(plain, entries)
            self.automaton.make_automaton()
        return self.automaton

    def strength(self, text: str) -> float:
        """Sum of the weights of all hits over the square root of the text's length."""
        folded, hits, spared = fold(text), [], []
        if not self.weights and not self.exceptions:
            return 0.0
        for end, entries in self._built().iter(folded):
            for length, whole, weight in entries:
                start = end + 1 - length
                if start and folded[start - 1].isalpha():
                    continue
                if whole and folded[end + 1:end + 2].isalpha():
                    continue
                (hits if weight else spared).append((start, end, weight))
        spared.sort()
        starts = [start for start, _, _ in spared]
        reach = [-1, *accumulate((end for _, end, _ in spared), max)]  # of the first n phrases
        total = sum(w for a, b, w in hits if reach[bisect_right(starts, a)] < b)
        return total / math.sqrt(1 + len(text) / 1000)

    def score(self, text: str) -> float:
        """0 to 1, higher for texts that are likelier toxic."""
        return 1 / (1 + math.exp(-self.slope * math.log1p(self.strength(text)) - self.bias))


def _terms(text: str) -> set[str]:
    """Whole words and word beginnings of a folded text."""
    words = set(WORD.findall(fold(text)))
    stems = {w[:n] for w in words for n in range(MIN_STEM, min(MAX_STEM, len(w) - 1) + 1)}
    return stems | {w + WHOLE for w in words if len(w) >= MIN_STEM}


def _count_terms(sample: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
    """In how many texts each term occurs, summed per task before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                seen.update(_terms(text) if among is None else _terms(text) & among)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
            ["term", "n"])

    return (sample.select("text").mapInArrow(count, "term string, n long")
            .groupBy("term").agg(F.sum("n").alias("n")))


def _beginnings(term: str) -> list[str]:
    """The stems that a term extends."""
    plain = term.rstrip(WHOLE)
    return [plain[:n] for n in range(MIN_STEM, len(plain) + (plain != term))]


def _distinctive(toxic: dict[str, int], weights: dict[str, float]) -> dict[str, float]:
    """Of terms that begin alike keep those that say most.

    A stem gives way to a longer term that is found in nearly as many toxic
    texts or is much rarer in clean ones.  Longer terms give way to a stem that
    stays.
    """
    vague = {stem for term, weight in weights.items() for stem in _beginnings(term)
             if stem in weights and (toxic[term] >= 0.9 * toxic[stem] or weight > weights[stem] + 1)}
    kept = weights.keys() - vague
    return {t: weights[t] for t in kept if kept.isdisjoint(_beginnings(t))}


def learn_lexicon(docs: DataFrame, labels: DataFrame, label: str = "toxic", folds: int = 4,
                  held_out: int = 2, sample_rows: int = 12_000, min_share: float = 0.01,
                  min_weight: float = 3.0) -> Lexicon:
    """Weigh terms by their log-odds in labelled texts and calibrate the score.

    At most ``sample_rows`` labelled documents outside fold ``held_out`` are
    used.  A term must occur in ``min_share`` of the toxic ones.  Without both
    classes among them the built-in insults are used alone.
    """
    sample = labelled_sample(docs, labels, label, folds, held_out, sample_rows).distinct().cache()
    size = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    n_toxic, n_clean = size.get(1, 0), size.get(0, 0)
    lexicon = Lexicon({w + WHOLE: 4.0 for w in INSULTS})
    if n_toxic and n_clean:
        common = _count_terms(sample.where("label = 1")).where(
            F.col("n") >= max(4, min_share * n_toxic))
        toxic = dict(map(tuple, common.collect()))  # at most some thousand per text's share
        clean = dict(map(tuple, _count_terms(sample.where("label = 0"), frozenset(toxic)).collect()))
        weights = {t: math.log((n + 0.5) / (n_toxic + 1)) - math.log((clean.get(t, 0) + 2) / (n_clean + 1))
                   for t, n in toxic.items()}
        learned = _distinctive(toxic, {t: w for t, w in weights.items() if w >= min_weight})
        lexicon.weights |= learned
        strength = F.pandas_udf(lambda texts: texts.map(lexicon.strength), "double")
        rows = sample.select("label", strength("text").alias("x")).toPandas()
        _calibrate(lexicon, np.log1p(rows["x"].to_numpy()), rows["label"].to_numpy())
    sample.unpersist()
    return lexicon


def _calibrate(lexicon: Lexicon, x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> None:
    """Logistic regression of the label on the strength, by Newton steps."""
    design, weights = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + penalty * np.eye(2)
        weights -= np.linalg.solve(hessian, design.T @ (p - y) + penalty * weights)
    lexicon.slope, lexicon.bias = map(float, weights)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Score of a text column; a null text scores like an empty one."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([lexicon.score(t) for t in texts], dtype="float64")

    return score(F.coalesce(text, F.lit("")))
