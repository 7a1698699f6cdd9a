"""Toxicity scoring with weak supervision.

Lexicon and pattern voters (labelling functions) run on every document. A generative label model estimates their
accuracies and correlations from their agreement, and converts each vote pattern into a posterior label. A linear
classifier over terms is then trained on those labels, so it generalizes to words that no voter covers. Manual labels
are optional: they anchor the label model and supply extra lexicons for languages that the built-in ones do not cover.
"""

from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.llm.ballots import fit_label_model_from_votes, posterior_probability
from leadtally.llm.families import compute_lsh_bands, find_lsh_duplicates
from leadtally.llm.frames import distinct_rows
from leadtally.llm.label_model import LabelModel
from leadtally.llm.logistic import MAX_EXAMPLES, LinearModel, fit_logistic
from leadtally.llm.terms import (
    count_vocabulary_terms,
    mine_terms,
    select_predictive_terms,
)
from leadtally.llm.toxicity_voters import LEXICONS, PATTERNS, Voters
from leadtally.operators.joins import semi_join
from leadtally.scratch import stage

THRESHOLD = 0.5
MIN_EVIDENCE = 7.0
MAX_TERM_COUNT = 3
PENALTY = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier, its vocabulary, and the voters and label model used to train it."""

    terms: list[str]
    classifier: LinearModel
    voters: Voters
    label_model: LabelModel

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability, based only on the full text. Null or empty text is scored with no terms."""
        return self.classifier.probability(_features(text, self.terms))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    voters: Voters = Voters(LEXICONS, PATTERNS),
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on the ``text`` of all documents and on ``labels`` (``doc_id``, ``toxic``), which may be empty.

    Exact and near duplicates count as one text, and every term with enough evidence is used. The label model is fitted
    on the votes for all deduplicated texts. The manually labelled texts and the classifier's training set are each
    capped at ``max_examples``, sampled by a hash of each text's lowest ID. Null labels and IDs with conflicting labels
    are treated as unlabelled. A text takes the majority label of its labelled duplicates, or none on a tie. Rows with a
    null ID receive votes but are not used as training examples. Other columns are ignored. With no training data, every
    text scores below the threshold.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    bands = compute_lsh_bands(texts)
    manual_labels = stage(_aggregate_manual_labels(texts, labels))
    manual_duplicates = find_lsh_duplicates(
        semi_join(bands, manual_labels, ["content"])
    )
    gold, gold_rate = _sample_labelled_ids(
        manual_labels.join(manual_duplicates, "content", "left_anti"), max_examples
    )
    voters = voters.with_mined_lexicons(
        mine_terms(_get_training_examples(texts, gold), gold_rate, MIN_EVIDENCE)
    )

    doc_votes = texts.select("doc_id", "content", voters.votes("text").alias("votes"))
    distinct_votes = doc_votes.groupBy("content", "votes").agg(
        F.min("doc_id").alias("doc_id")
    )
    staged_votes = stage(distinct_votes.join(gold.drop("doc_id"), "content", "left"))
    unlabelled = staged_votes.filter("label IS NULL").join(
        find_lsh_duplicates(bands), "content", "left_anti"
    )
    votes = staged_votes.filter("label IS NOT NULL").unionByName(unlabelled)
    label_model = fit_label_model_from_votes(votes, len(voters.names))
    labelled = votes.select(
        "doc_id",
        "content",
        F.coalesce("label", posterior_probability(label_model)).alias("label"),
    )
    train_ids, train_positive_rate = _sample_labelled_ids(labelled, max_examples)
    examples = _get_training_examples(texts, train_ids)

    predictive_terms = select_predictive_terms(
        examples, train_positive_rate, MIN_EVIDENCE
    )
    terms = sorted(
        {
            *predictive_terms,
            *(term for lexicon in voters.lexicons.values() for term in lexicon),
        }
    )
    train_df = examples.select(_features("text", terms).alias("features"), "label")
    classifier = fit_logistic(
        train_df, MAX_TERM_COUNT * len(terms), PENALTY, max_examples
    )
    return ToxicityModel(terms, classifier, voters, label_model)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def _features(text: Column | str, terms: list[str]) -> Column:
    """Encode a term's first few occurrences as separate features, since repeated use is a stronger signal."""

    def to_feature_indices(term_count: Column) -> Column:
        start = term_count["term"] * MAX_TERM_COUNT
        return F.sequence(
            start, start + F.least(term_count["times"], F.lit(MAX_TERM_COUNT)) - 1
        )

    return F.flatten(
        F.transform(count_vocabulary_terms(text, terms), to_feature_indices)
    )


def _aggregate_manual_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the lowest labelled ``doc_id`` and the majority ``label`` for each labelled ``content`` hash."""
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("toxic").alias("label"))
    )
    labelled = texts.select("doc_id", "content").join(
        doc_labels.filter("label IN (0, 1)"), "doc_id"
    )
    toxic_rates = labelled.groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.avg("label").alias("share")
    )
    return toxic_rates.filter("share != 0.5").select(
        "doc_id", "content", F.rint("share").alias("label")
    )


def _get_training_examples(texts: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the ``text`` and ``label`` of each sampled row, deduplicating documents repeated under the same ID."""
    return distinct_rows(
        texts.join(sample, ["doc_id", "content"]).select("text", "label")
    )


def _sample_labelled_ids(df: DataFrame, limit: int) -> tuple[DataFrame, float]:
    """Return up to ``limit`` labelled IDs, with a broadcast hint to avoid shuffling text, and their mean label."""
    sample = (
        df.filter("doc_id IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), *df.columns)
        .limit(limit)
        .toArrow()
    )
    return (
        F.broadcast(df.sparkSession.createDataFrame(sample)),
        pc.mean(sample["label"]).as_py() or 0.0,
    )
