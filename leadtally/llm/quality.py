"""Quality filtering: basic count heuristics, followed by per-language perplexity bounds.

Text with unusually low perplexity for its language is a list, a template or repetitive noise; text with unusually high
perplexity is markup, gibberish or in another language. A model assigns high probability to its own training data, so
training uses all texts whose basic counts look like prose, and each language is split by hash into two folds, each
scored by the model trained on the other. Exact and near duplicates count once in both the models and the bounds, so a
duplicate cluster can neither leak across folds nor dominate its language's statistics.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtally.llm.families import compute_lsh_bands, find_lsh_duplicates
from leadtally.llm.frames import distinct_rows, row_key, stage_keys
from leadtally.llm.language_model import ORDER, fit_kneser_ney
from leadtally.llm.text_statistics import FIELDS, batch_statistics, text_statistics
from leadtally.operators.joins import broadcast_if_small, lookup
from leadtally.operators.summaries import summarize
from leadtally.scratch import stage


@dataclass(frozen=True)
class QualityRules:
    """The quality thresholds that a document must meet.

    A document with more than ``prose_symbol_percent`` symbols per hundred words is scored but excluded from training.
    A language's bounds are based on the median log perplexity of its distinct training texts. They extend
    ``spreads_below`` and ``spreads_above`` times the median absolute deviation, which is clamped between ``min_spread``
    and ``max_spread``; the upper bound is capped at ``max_perplexity``. The median and deviation are both shrunk toward
    their mean over all languages, with a weight of ``pooled_docs`` pseudo-observations. This barely affects a large
    language, and stops a small sample from determining its own bounds. The only text in a language has no held-out
    model to score it, and fails.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    prose_symbol_percent: int = 10
    order: int = ORDER
    spreads_below: float = 10.0
    spreads_above: float = 12.0
    min_spread: float = 0.05
    max_spread: float = 0.1
    max_perplexity: float = 64.0
    pooled_docs: float = 3.0

    def base_failed(
        self, counts: Column | Mapping[str, np.ndarray]
    ) -> Column | np.ndarray:
        """Return whether a text with these counts is too short or too repetitive."""
        n_words = counts["n_words"]
        return (n_words < self.min_words) | (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * n_words
        )

    def is_prose(
        self, counts: Column | Mapping[str, np.ndarray]
    ) -> Column | np.ndarray:
        """Return whether a text with these counts passes the basic rules and the symbol-to-word ratio limit."""
        return ~self.base_failed(counts) & (
            100 * counts["n_symbols"] <= self.prose_symbol_percent * counts["n_words"]
        )

    def are_prose(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the texts in a batch that are eligible for training."""
        return self.is_prose(batch_statistics(texts))


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Evaluate the quality rules for every row, using its full ``text`` and its ``lang``.

    Returns ``doc_id``, the counts from :func:`text_statistics`, ``base_failed``, ``kept``, the per-byte ``perplexity``
    and the bounds ``min_perplexity`` and ``max_perplexity``; other columns are dropped. A null or empty text fails the
    basic rules. A null language is treated as a separate language. Thresholds are inclusive, and duplicate rows, with
    or without an id, get the same result.
    """
    return _evaluate_quality_rules(docs, rules).drop("key")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their columns."""
    rejected = stage_keys(
        _evaluate_quality_rules(docs, rules).filter("NOT kept").select("key").distinct()
    )
    return docs.join(
        rejected, row_key(docs, "text", "lang") == rejected["key"], "left_anti"
    )


def _evaluate_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    texts = docs.select(
        row_key(docs, "text", "lang").alias("key"),
        F.xxhash64("lang").alias("language"),
        "text",
    )
    near_duplicates = find_lsh_duplicates(compute_lsh_bands(texts))
    texts = lookup(
        texts.withColumn("content", F.xxhash64("text")), near_duplicates, ["content"]
    )
    fold = F.pmod(F.coalesce("first", "content"), F.lit(2))
    deduplicated = distinct_rows(texts.filter("first IS NULL").drop("key"))
    training_texts = deduplicated.select(
        "text", F.xxhash64("language", fold).alias("model_id")
    )
    models = fit_kneser_ney(training_texts, rules.order, teaches=rules.are_prose)
    scoring_texts = texts.withColumns(
        {
            "model_id": F.xxhash64("language", 1 - fold),
            "counts": text_statistics("text"),
        }
    )
    scored = stage(
        models.score(scoring_texts).withColumn(
            "base_failed", rules.base_failed(F.col("counts"))
        )
    )

    reference_docs = scored.filter(rules.is_prose(F.col("counts")) & F.isnull("first"))
    bounds = _compute_perplexity_bounds(
        reference_docs, scored.select("language").distinct(), rules
    )
    in_bounds = F.col("log_perplexity").between(F.col("band.low"), F.col("band.high"))
    return lookup(scored, broadcast_if_small(bounds), ["language"]).select(
        "key",
        "key.doc_id",
        *(f"counts.{name}" for name in FIELDS),
        "base_failed",
        (~F.col("base_failed") & in_bounds).alias("kept"),
        F.exp("log_perplexity").alias("perplexity"),
        F.exp("band.low").alias("min_perplexity"),
        F.exp("band.high").alias("max_perplexity"),
    )


def _compute_perplexity_bounds(
    reference_docs: DataFrame, languages: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute the lower and upper log perplexity bounds for each language.

    Rounding leaves a few thousand distinct values, so exact medians use bounded memory for any language.
    """
    rounded_score = (F.rint(F.col("log_perplexity") * 1000) / 1000).alias("level")
    histogram = (
        reference_docs.select("language", "content", rounded_score)
        .distinct()
        .groupBy("language", "level")
        .count()
    )
    median = F.percentile("level", 0.5, F.col("count")).over(
        Window.partitionBy("language")
    )
    mad = F.percentile(F.abs(F.col("level") - F.col("centre")), 0.5, F.col("count"))
    clamped_mad = F.greatest(
        F.least(mad, F.lit(rules.max_spread)), F.lit(rules.min_spread)
    )
    language_stats = stage(
        summarize(
            histogram.withColumn("centre", median),
            ["language", "centre"],
            spread=clamped_mad,
            docs=F.sum("count"),
        )
    )

    totals = [F.col(name) * F.col("docs") for name in ("centre", "spread")]
    pooled_means = language_stats.agg(
        *(F.sum(total) / F.sum("docs") for total in totals)
    ).first()
    centre, spread = (
        F.try_divide(
            F.zeroifnull(total) + rules.pooled_docs * F.lit(mean),
            F.zeroifnull("docs") + rules.pooled_docs,
        )
        for total, mean in zip(totals, pooled_means, strict=True)
    )
    low = F.greatest(centre - rules.spreads_below * spread, F.lit(0.0))
    high = F.least(
        centre + rules.spreads_above * spread, F.lit(log(rules.max_perplexity))
    )
    bounds = F.struct(low.alias("low"), high.alias("high"))
    return languages.join(language_stats, "language", "left").select(
        "language", bounds.alias("band")
    )
