"""Fits on examples that are gathered, and on examples that stay on the executors."""

import numpy as np
import pytest

from leadtally.llm import examples
from leadtally.llm.examples import TrainingExamples
from leadtally.llm.logistic import PRIOR_LABEL, fit_logistic
from leadtally.llm.terms import mine_terms
from tests.support.tables import make_df

EXAMPLE_SCHEMA = "features array<int>, label double"


@pytest.fixture(
    params=[examples.MAX_GATHERED_ENTRIES, -1],
    ids=["gathered", "on the executors"],
    autouse=True,
)
def either_way(request, monkeypatch):
    monkeypatch.setattr(examples, "MAX_GATHERED_ENTRIES", request.param)


def label_sums(training_set, n_features):
    return training_set.total(
        lambda block: block.per_feature(block.labels, n_features), n_features
    ).tolist()


def test_label_sums_include_duplicates_and_ignore_examples_without_features(spark):
    rows = [([0, 2], 1.0), ([0, 2], 1.0), ([2], 0.5), ([], 1.0), ([1], 0.0)]
    assert label_sums(TrainingExamples(make_df(spark, EXAMPLE_SCHEMA, rows)), 4) == [
        2,
        0,
        2.5,
        0,
    ]
    assert label_sums(
        TrainingExamples(make_df(spark, EXAMPLE_SCHEMA, []), at_most=5), 2
    ) == [0, 0]


def test_example_limit_is_exact(spark):
    df = make_df(spark, EXAMPLE_SCHEMA, [([n], 1.0) for n in range(30)])
    assert sum(label_sums(TrainingExamples(df, at_most=7), 30)) == 7


def test_logistic_fit_matches_reference_gradient_descent(spark):
    rng = np.random.default_rng(1)
    features = rng.random((200, 2)) < 0.4
    labels = (rng.random(200) < 0.3 + 0.4 * features[:, 0]).astype(float)
    rows = [
        (np.flatnonzero(row).tolist(), label)
        for row, label in zip(features, labels.tolist())
    ]
    model = fit_logistic(make_df(spark, EXAMPLE_SCHEMA, rows), 3, penalty=2.0)

    design = np.vstack([np.column_stack([features, np.ones(200)]), [0, 0, 1]])
    targets = np.append(labels, PRIOR_LABEL)
    weights = np.zeros(3)
    for _ in range(2000):
        weights -= 0.01 * (
            design.T @ (1 / (1 + np.exp(-design @ weights)) - targets)
            + [2, 2, 0] * weights
        )
    assert [*model.weights, model.intercept] == pytest.approx(
        [*weights[:2], 0, weights[2]], abs=1e-3
    )


def test_term_mining_selects_one_term_per_positive_group(spark):
    rows = (
        [("aa bb", 1)] * 12
        + [("aa", 1)] * 3
        + [("cc", 1)] * 9
        + [("dd", 0)] * 200
        + [(None, 0)]
    )
    mined_terms = mine_terms(
        make_df(spark, "text string, label double", rows), 24 / 225, 7.0
    )
    assert mined_terms == {"aa": True, "bb": False, "cc": True}
