"""Toxicity and quality on texts with made-up labels; insults are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from commitlake.llm import quality, toxicity
from commitlake.llm.labelled import fold_of
from tests.llm.rows import ODD_TEXTS, WORDS, documents


@pytest.fixture(scope="module")
def labelled(spark):
    """Toxic texts hold a word that begins with "grubal"; poor ones shout."""
    rng, rows, labels = random.Random(9), [], []
    for i in range(800):
        words = rng.choices(WORDS, k=rng.randint(20, 80))
        toxic, poor = i % 4 == 0, i % 5 == 0
        if toxic:
            words[rng.randrange(len(words))] = "Grubal" + rng.choice(["o", "ek", "us", "in"])
        text = " ".join(words)
        rows.append((i, text.upper().replace(" ", "!! ") if poor else text, ""))
        labels.append((i, int(not poor), int(toxic)))
    rows += [(10_000 + i, t, "") for i, t in enumerate(ODD_TEXTS)]
    labels += [(10_000, None, None), (99_999, 1, 1)]
    return documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def held_out_accuracy(docs, labels, score, label: str, folds: int, held_out: int) -> float:
    scored = docs.select("doc_id", score.alias("score"))
    assert scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert scored.count() == docs.count()
    return (scored.join(labels.where(F.col(label).isNotNull()), "doc_id")
            .where(fold_of(F.col("doc_id"), folds) == held_out)
            .agg(F.avg(((F.col("score") >= 0.3).cast("int") == F.col(label)).cast("int"))).first()[0])


def test_toxicity_learns_stems(labelled):
    docs, labels = labelled
    lexicon = toxicity.learn_lexicon(docs, labels)
    assert "grubal" in lexicon.weights
    score = toxicity.toxicity(F.col("text"), lexicon)
    assert held_out_accuracy(docs, labels, score, "toxic", 4, 2) >= 0.98


def test_folding_exceptions_and_length():
    lexicon = toxicity.Lexicon({w + "$": 4.0 for w in toxicity.INSULTS})
    assert lexicon.strength("You 1D10T, you ѕtupіd l0ser") == pytest.approx(12, rel=0.05)
    assert lexicon.strength("the trash can by the clown fish") == 0
    assert lexicon.strength("trashy idiotic restupid") == 0
    assert 0 < lexicon.strength("idiot " + "word " * 5000) < lexicon.strength("idiot " + "word " * 50)
    assert lexicon.score("") < 0.3 < lexicon.score("what an idiot and a moron")


def test_quality_is_learned(labelled):
    docs, labels = labelled
    model = quality.learn_quality(docs, labels)
    score = quality.quality(F.col("text"), model)
    assert held_out_accuracy(docs, labels, score, "quality", 5, 0) >= 0.97


def test_pairs_in_linear_time_equal_the_double_sum():
    rng = np.random.default_rng(1)
    n = quality.BUCKETS + len(quality.structure(b"", quality.Counter()))
    model = quality.FactorisationMachine(0.1, rng.normal(0, 0.1, n), rng.normal(0, 0.1, (n, 3)),
                                         np.zeros(n - quality.BUCKETS), np.ones(n - quality.BUCKETS))
    at, x = model.values(*quality.features("Some words, some 42 more!"))
    z = model.bias + model.linear[at] @ x + sum(
        model.factors[at[i]] @ model.factors[at[j]] * x[i] * x[j] for i in range(len(at)) for j in range(i))
    assert model.score("Some words, some 42 more!") == pytest.approx(1 / (1 + np.exp(-z)))


def test_without_labels(spark, labelled):
    docs, labels = labelled
    none = labels.where("false")
    assert set(toxicity.learn_lexicon(docs, none).weights) == {w + "$" for w in toxicity.INSULTS}
    assert quality.learn_quality(docs, none).score("any text") == 0.5
    lexicon = toxicity.learn_lexicon(documents(spark, []), none)
    assert documents(spark, []).select(toxicity.toxicity(F.col("text"), lexicon)).count() == 0
