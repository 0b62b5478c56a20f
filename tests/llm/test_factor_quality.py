"""Factorisation machine against the sum over all feature pairs, and accuracy on held-out documents."""

import itertools

import numpy as np

from wattlake.llm import factor_quality


def test_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    machine = factor_quality.Machine(0.3, rng.normal(size=200), rng.normal(0, 0.3, (200, 4)))
    rows = [(rng.choice(200, n, replace=False), rng.random(n)) for n in (1, 2, 17)]
    for (at, values), found in zip(rows, machine.score(rows)):
        logit = machine.bias + (machine.weights[at] * values).sum() + sum(
            machine.factors[at[i]] @ machine.factors[at[j]] * values[i] * values[j]
            for i, j in itertools.combinations(range(len(at)), 2))
        assert abs(found - 1 / (1 + np.exp(-logit))) < 1e-9


def test_learns_what_only_pairs_tell():
    """Two made-up words are good together or both missing, and bad alone."""
    words = np.random.default_rng(2).integers(0, 2, (4000, 2))
    rows = [(np.flatnonzero([1, a, b]) + 5, np.ones(1 + a + b, dtype=np.float32)) for a, b in words]
    good = (words[:, 0] == words[:, 1]).astype(np.float32)
    machine = factor_quality.fit(rows[:3000], good[:3000])
    assert ((machine.score(rows[3000:]) > 0.5) == good[3000:]).all()


def test_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = factor_quality.document_scores(spark, sf001).join(labels, "doc_id").filter("held_out").collect()
    right = [r.predicted == r.quality for r in rows]
    assert len(rows) > 50 and sum(right) >= 0.95 * len(right)


def test_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows = factor_quality.document_scores(spark, odd).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    made = spark.createDataFrame(
        [(1, None, None, 9.0), (2, "", float("nan"), 9.0), (2, "word " * 50_000, -4.0, 9.0), (None, "a b", 1e300, None)],
        "doc_id long, text string, n_chars double, quality_score double")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 1), (2, 1)], "doc_id long, quality int")
    machine = factor_quality.train(made, labels, ("n_chars",))
    scores = [r.quality_score for r in factor_quality.score(made, machine, ("n_chars",)).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert factor_quality.score(made.limit(0), factor_quality.train(made.limit(0), labels.limit(0))).count() == 0
