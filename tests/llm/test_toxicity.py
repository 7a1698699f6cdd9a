"""Test the label model on voters of known accuracy and the classifier on held-out data. Toxic text is synthetic."""

import fnmatch
import random
from dataclasses import replace

import numpy as np
import pytest

from leadtally.llm import jobs
from leadtally.llm.ballots import fit_label_model_from_votes, posterior_probability
from leadtally.llm.label_model import fit_label_model
from leadtally.llm.logistic import LinearModel
from leadtally.llm.terms import mine_terms
from leadtally.llm.toxicity import drop_toxic, fit_toxicity
from leadtally.llm.toxicity_voters import LEXICONS, PATTERNS, Voters
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.brute_force import roc_auc
from tests.support.tables import make_df, read_rows, values

LABEL_SCHEMA = "doc_id bigint, toxic int"
RARE_WORDS = [f"w{n}" for n in range(5000)]
LONG_TOXIC_TEXT = " ".join([*RARE_WORDS, "idiot"])


def scores(spark, model, texts):
    return [
        score
        for _, score in values(
            make_documents(spark, texts).withColumn("score", model.score("text")),
            "doc_id",
            "score",
        )
    ]


def test_estimates_voter_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(200_000) < 0.2
    tpr = np.array([0.8, 0.6, 0.5, 0.4, 0.1])
    fpr = np.array([0.01, 0.02, 0.1, 0.01, 0.1])
    votes = rng.random((len(y_true), 5)) < np.where(y_true[:, None], tpr, fpr)
    correlated_votes = votes[:, 2] ^ (rng.random(len(y_true)) < 0.01)
    patterns, counts = np.unique(
        np.column_stack([votes, correlated_votes]).astype(int),
        axis=0,
        return_counts=True,
    )

    model = fit_label_model(patterns, counts, 0 * counts, 0 * counts)
    assert model.positive_share == pytest.approx(0.2, abs=0.01)
    assert model.accuracies[:5] == pytest.approx(
        0.2 * tpr / (0.2 * tpr + 0.8 * fpr), abs=0.02
    )
    assert model.correlations[2, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.02
    assert model.posterior(np.array([[0, 0, 1, 0, 0, 1]]))[0] < 0.1


def test_distributed_fit_matches_local_fit(spark):
    rng = np.random.default_rng(2)
    y_true = rng.random(3000) < 0.2
    votes = (
        rng.random((len(y_true), 40)) < np.where(y_true[:, None], 0.3, 0.02)
    ).astype(int)
    expected = fit_label_model(votes, *np.outer([1, 0, 0], np.ones(len(votes))))

    rows = [(n, np.flatnonzero(row).tolist(), None) for n, row in enumerate(votes)]
    votes_df = make_df(spark, "n int, votes array<int>, label double", rows).coalesce(2)
    model = fit_label_model_from_votes(votes_df, 40, local_cells=40 * 100)
    assert model.accuracies == pytest.approx(expected.accuracies, abs=1e-3)
    posteriors = [
        p
        for _, p in values(
            votes_df.withColumn("chance", posterior_probability(model)), "n", "chance"
        )
    ]
    assert posteriors == pytest.approx(expected.posterior(votes), abs=0.01)


def test_voters_match_whole_words_and_patterns(spark):
    voters = Voters(LEXICONS, PATTERNS)
    texts = ["What an IDIOT!", "idiotic trashcan", "Shut up, (scum)", None]
    vote_rows = values(
        make_documents(spark, texts).withColumn("votes", voters.votes("text")),
        "doc_id",
        "votes",
    )
    matched_voters = [
        [voters.names[voter] for voter in votes] for _, votes in vote_rows
    ]
    assert matched_voters == [["stupidity"], [], ["contempt", "dismissal"], []]


def test_classifier_learns_out_of_lexicon_word_without_labels(spark):
    rng = random.Random(1)
    toxic_terms = ["idiot", "loser", "bastard", "shut up"]
    texts = [
        " ".join(
            [
                generate_text(40, n),
                *([] if n % 5 else ["grobnak", *rng.sample(toxic_terms, 2)]),
            ]
        )
        for n in range(400)
    ]
    model = fit_toxicity(make_documents(spark, texts), make_df(spark, LABEL_SCHEMA, []))
    clean_score, new_word_score, toxic_score = scores(
        spark,
        model,
        [
            generate_text(40, 999),
            f"{generate_text(40, 999)} grobnak",
            "idiot loser bastard",
        ],
    )
    assert clean_score < 0.05 and new_word_score > 5 * clean_score and toxic_score > 0.9


def test_learns_new_language_from_labels_and_tolerates_edge_cases(spark):
    rows = [
        (
            n,
            generate_text(40, n)
            + (f" grobnak{'aeiou'[n // 5 % 5]} GROBNAK." if n % 5 == 0 else ""),
        )
        for n in range(300)
    ]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, start=301),
        (None, "no id"),
        rows[1],
        (400, f"{generate_text(100_000, 1)} grobnak grobnaky"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows + edge_cases),
        "label votes score content",
    )
    labels = [(n, int(n % 5 == 0)) for n in range(120)] + [
        (0, 1),
        (1, 1),
        (121, None),
        (None, 1),
        (9999, 1),
    ]

    filtered_df = drop_toxic(
        docs_df,
        fit_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, labels), max_examples=250),
    )
    assert filtered_df.columns == docs_df.columns
    assert set(values(docs_df, "doc_id")) - set(values(filtered_df, "doc_id")) == {
        *range(0, 300, 5),
        400,
    }


def test_incidental_words_in_duplicated_toxic_text_are_not_required_terms(spark):
    rows = [(f"{generate_text(30, n)} grobnak", 1) for n in range(20)] + [
        (generate_text(30, n), 0) for n in range(20, 400)
    ]
    examples_df = make_df(
        spark,
        "text string, label double",
        rows + [("harmless bystander grobnak", 1)] * 50,
    )
    terms = mine_terms(examples_df, 70 / 450, 7.0)
    assert "bystander" in terms and {
        term for term, required in terms.items() if required
    } == {"grobn*", "grobnak"}


def fit_with_toxic_rows(spark, toxic_rows):
    rows = [
        (n, generate_text(30, n) + (" zrobnak" if n < 20 else "")) for n in range(400)
    ] + toxic_rows
    docs_df = make_df(spark, "doc_id bigint, text string", rows).coalesce(2)
    return fit_toxicity(
        docs_df,
        make_df(spark, LABEL_SCHEMA, [(n, int(not 20 <= n < 400)) for n, _ in rows]),
    )


def test_duplicates_of_long_toxic_text_do_not_change_model(spark):
    duplicates = [(n, LONG_TOXIC_TEXT) for n in range(400, 450)] + [
        (400, LONG_TOXIC_TEXT)
    ] * 30
    model = fit_with_toxic_rows(spark, duplicates)
    baseline = fit_with_toxic_rows(spark, duplicates[:1])
    toxic_score, clean_score = scores(
        spark, model, [f"{generate_text(30, 999)} zrobnak", " ".join(RARE_WORDS)]
    )
    assert toxic_score > 0.9 and clean_score < 0.1
    assert (model.terms, model.classifier) == (baseline.terms, baseline.classifier)


def test_near_duplicates_of_long_toxic_text_do_not_displace_terms(spark):
    model = fit_with_toxic_rows(
        spark, [(n, f"{LONG_TOXIC_TEXT} {n}") for n in range(400, 450)]
    )
    assert "zrobnak" in model.terms and not set(RARE_WORDS) & set(model.terms)
    assert any(
        "zrobnak" in terms
        for name, terms in model.voters.lexicons.items()
        if name.startswith("strong")
    )
    toxic_score, *clean_scores = scores(
        spark,
        model,
        [
            f"{generate_text(30, 999)} zrobnak",
            generate_text(30, 999),
            " ".join(RARE_WORDS),
        ],
    )
    assert toxic_score > 0.9 and max(clean_scores) < 0.1


def test_fits_with_seventy_voters_and_scores_match_reference(spark):
    rng = random.Random(1)
    words = [f"grob{n}" for n in range(70)]
    texts = [
        " ".join([generate_text(30, n), *([] if n % 4 else rng.choices(words, k=12))])
        for n in range(400)
    ]
    voters = Voters({word: [word] for word in words}, PATTERNS)
    model = fit_toxicity(
        make_documents(spark, texts), make_df(spark, LABEL_SCHEMA, []), voters
    )

    def reference_score(text):
        term_counts = (
            min(len(fnmatch.filter(text.split(), term)), 3) for term in model.terms
        )
        weights = (
            model.classifier.weights[3 * i + j]
            for i, count in enumerate(term_counts)
            for j in range(count)
        )
        return 1 / (1 + np.exp(-model.classifier.intercept - sum(weights)))

    assert [score >= 0.5 for score in scores(spark, model, texts)] == [
        n % 4 == 0 for n in range(400)
    ]
    assert scores(spark, model, texts) == pytest.approx(
        list(map(reference_score, texts))
    )
    zero_weight_model = replace(
        model, classifier=LinearModel(0.0, (0.0,) * len(model.classifier.weights))
    )
    assert drop_toxic(make_documents(spark, texts), zero_weight_model).isEmpty()


def test_empty_training_set_scores_all_texts_as_non_toxic(spark):
    model = fit_toxicity(make_documents(spark, []), make_df(spark, LABEL_SCHEMA, []))
    assert all(0 < score < 0.5 for score in scores(spark, model, [None, "", "idiot"]))


def test_held_out_auc_and_accuracy_exceed_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out = dict(
        values(
            jobs.toxicity_scores(spark, data_dir).filter("held_out"), "doc_id", "score"
        )
    )
    labels = [
        label for label in read_rows(data_dir, "labels") if label["doc_id"] in held_out
    ]
    labeled_scores = [
        (label["toxic"] == 1, held_out[label["doc_id"]]) for label in labels
    ]
    assert roc_auc(labeled_scores) > 0.95
    assert np.mean([toxic == (score >= 0.5) for toxic, score in labeled_scores]) > 0.97
