"""Tests for text statistics, the Kneser-Ney model against a textbook implementation, and perplexity bounds."""

import random
from collections import Counter, defaultdict
from math import log
from statistics import median
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from leadtally.llm import jobs
from leadtally.llm.language_model import fit_kneser_ney
from leadtally.llm.quality import QualityRules, assess_quality, drop_low_quality
from leadtally.llm.text_statistics import FIELDS, text_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support.tables import make_df, read_rows, values

OTHER_SYLLABLES = ["chu", "daw", "fyx", "gip", "hoj", "quo", "wy"]


def reference_statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def ngrams(text, order):
    padded = b"\xff" * (order - 1) + (text or "").encode() + b"\xfe"
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def fit_reference_model(texts, order):
    grams_by_context = defaultdict(dict)
    discounts = {}
    counts = Counter(gram for text in texts for gram in ngrams(text, order))
    for n in range(order, 0, -1):
        count_freqs = Counter(counts.values())
        for k in (1, 2, 3):
            estimate = (
                count_freqs[k]
                and count_freqs[1]
                and k
                - (k + 1)
                * count_freqs[1]
                / (count_freqs[1] + 2 * count_freqs[2])
                * count_freqs[k + 1]
                / count_freqs[k]
            )
            discounts[n, k] = estimate if 0 < estimate < k else k / 2
        for gram, count in counts.items():
            grams_by_context[gram[:-1]][gram] = (count, discounts[n, min(count, 3)])
        counts = Counter(gram[1:] for gram in counts)

    def probability(gram):
        lower_order_prob = probability(gram[1:]) if len(gram) > 1 else 1 / 256
        if not (context_grams := grams_by_context.get(gram[:-1])):
            return lower_order_prob
        count, discount = context_grams.get(gram, (0, 0))
        total_count, total_discount = map(
            sum, zip(*context_grams.values(), strict=True)
        )
        return (count - discount + total_discount * lower_order_prob) / total_count

    return probability


def test_text_statistics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c x a b c",
        "a b",
        "c a b",
        "a a a a",
        "x\n \n \nx\nx \n<#|>",
        generate_text(200_000, 1),
    ]
    stats = (
        make_documents(spark, texts)
        .select("doc_id", text_statistics("text").alias("it"))
        .select("doc_id", "it.*")
    )
    assert values(stats, "doc_id", *FIELDS) == [
        (n, *reference_statistics(text)) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(("order", "broadcast"), [(5, 10**6), (4, 300), (2, 0)])
def test_perplexity_matches_reference_regardless_of_broadcast_limit(
    spark, order, broadcast
):
    train_texts = {
        "one": [*EDGE_CASE_TEXTS, generate_text(400, 1)],
        "two": [generate_text(300, 2, OTHER_SYLLABLES)],
        "none": [],
    }
    eval_texts = [
        *EDGE_CASE_TEXTS[:9],
        generate_text(60, 3),
        generate_text(60, 4, OTHER_SYLLABLES),
    ]

    def make_corpus_df(texts_by_model):
        rows = [
            (name, n, text)
            for name, texts in texts_by_model.items()
            for n, text in enumerate(texts)
        ]
        return make_df(spark, "name string, n int, text string", rows).withColumn(
            "model_id", F.xxhash64("name")
        )

    scored = fit_kneser_ney(make_corpus_df(train_texts), order, broadcast).score(
        make_corpus_df(dict.fromkeys(train_texts, eval_texts))
    )
    models = {
        name: fit_reference_model(texts, order) for name, texts in train_texts.items()
    }
    assert sum(
        models["one"](b"keli"[5 - order :] + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)
    actual = values(scored, "name", "n", "log_perplexity")
    assert len(actual) == len(train_texts) * len(eval_texts)
    for name, n, log_perplexity in actual:
        log_probs = [log(models[name](gram)) for gram in ngrams(eval_texts[n], order)]
        assert log_perplexity == pytest.approx(
            -sum(log_probs) / len(log_probs), abs=1e-5
        )


def test_drops_high_and_low_perplexity_outliers_per_language(spark):
    rng = random.Random(1)
    stock_phrases = [
        " ".join(generate_gibberish(seed, " ").split()[:7]) for seed in range(10, 20)
    ]
    boilerplate = " ".join(stock_phrases)
    good = [
        ("aa", f"{generate_text(200, seed)} {stock_phrases[seed % 10]}")
        for seed in range(100, 200)
    ]
    good += [("aa", generate_text(50, 1)), ("aa", generate_text(40_000, 2))]
    good += [(None, generate_text(200, seed, OTHER_SYLLABLES)) for seed in range(40)]
    bad = [
        ("aa", generate_text(49, 3)),
        ("aa", " ".join([generate_text(30, 4)] * 3)),
        (
            "aa",
            " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(100)),
        ),
        ("aa", generate_text(100, 5, OTHER_SYLLABLES)),
        (None, generate_text(100, 6)),
        ("rare", None),
        ("rare", generate_text(80, 8)),
        ("aa", ""),
        *(
            ("aa", f"{boilerplate} {generate_text(1, seed)}")
            for seed in range(300, 320)
        ),
    ]
    rows = [(n, *row) for n, row in enumerate([*good, *bad])]
    rows += [rows[0], rows[-1], (None, *good[1]), (None, *bad[0])]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, lang string, text string", rows),
        "key kept counts row",
    )
    filtered = drop_low_quality(docs, QualityRules(order=7, spreads_below=5))
    assert filtered.columns == docs.columns
    assert values(filtered, "doc_id") == [0, *range(len(good)), None]


def generate_gibberish(seed, separator):
    # Simulate low-quality text with random letters.
    rng = random.Random(seed)
    return separator.join(
        "".join(rng.choices(ascii_lowercase, k=6)) for _ in range(100)
    )


def default_verdicts(spark, texts):
    verdicts = assess_quality(
        make_documents(spark, texts).withColumn("lang", F.lit("aa"))
    )
    return values(
        verdicts,
        "doc_id",
        "kept",
        "base_failed",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )


@pytest.mark.parametrize("separator", [" | ", " "])
def test_verdicts_unchanged_when_one_third_of_language_is_duplicate_gibberish(
    spark, separator
):
    texts = [
        *(generate_text(200, seed) for seed in range(100)),
        generate_gibberish(1, " "),
        generate_gibberish(2, separator),
    ]
    actual = default_verdicts(spark, texts + texts[-1:] * 50)
    assert [(kept, base_failed) for _, kept, base_failed, *_ in actual] == [
        (True, False)
    ] * 100 + [(False, False)] * 52
    assert actual[: len(texts)] == default_verdicts(spark, texts)


def test_rejects_distinct_gibberish_making_up_one_third_of_language(spark):
    texts = [
        *(generate_text(200, seed) for seed in range(100)),
        *(generate_gibberish(seed, " ") for seed in range(50)),
    ]
    assert [
        doc_id for doc_id, kept, *_ in default_verdicts(spark, texts) if kept
    ] == list(range(100))


def test_rejects_gibberish_with_many_near_duplicates(spark):
    texts = [
        *(generate_text(200, seed) for seed in range(100)),
        *(f"{generate_gibberish(1, ' ')} end{n}" for n in range(150)),
    ]
    assert [
        doc_id for doc_id, kept, *_ in default_verdicts(spark, texts) if kept
    ] == list(range(100))


def test_perplexity_bounds_use_same_formula_for_every_language(spark):
    sizes = {"large": 100, "ten": 10, "nine": 9, "two": 2, "one": 1}
    rows = [
        (n, lang, generate_text(200, 1000 * size + n))
        for lang, size in sizes.items()
        for n in range(1, size)
    ]
    rows += [
        (0, lang, generate_gibberish(size, " ")) for lang, size in sizes.items()
    ] + [(0, "no prose", generate_gibberish(0, " | "))]
    docs = make_df(
        spark,
        "doc_id string, lang string, text string",
        [(f"{row[1]}/{row[0]}", *row[1:]) for row in rows],
    )
    actual = {row.doc_id: row for row in assess_quality(docs).collect()}
    assert not any(actual[f"{lang}/0"].kept for lang in (*sizes, "no prose"))
    assert all(actual[f"{lang}/{n}"].kept for n, lang, _ in rows if n and lang != "two")

    stats_by_lang = {"no prose": (0, 0.0, 0.0)}
    for lang, size in sizes.items():
        log_perplexities = [
            round(log(actual[f"{lang}/{n}"].perplexity), 3) for n in range(size)
        ]
        stats_by_lang[lang] = (
            size,
            median(log_perplexities),
            min(
                max(
                    median(abs(x - median(log_perplexities)) for x in log_perplexities),
                    0.05,
                ),
                0.1,
            ),
        )
    pooled_stats = [
        sum(stats[0] * stats[i] for stats in stats_by_lang.values())
        / sum(sizes.values())
        for i in (1, 2)
    ]
    for lang, (size, *stats) in stats_by_lang.items():
        centre, spread = (
            (size * stat + 3 * mean) / (size + 3)
            for stat, mean in zip(stats, pooled_stats, strict=True)
        )
        bounds = log(actual[f"{lang}/0"].min_perplexity), log(
            actual[f"{lang}/0"].max_perplexity
        )
        assert bounds == pytest.approx(
            (max(centre - 10 * spread, 0), min(centre + 12 * spread, log(64))), abs=1e-6
        )


def test_empty_input_returns_no_verdicts(spark):
    assert (
        assess_quality(
            make_df(spark, "doc_id bigint, lang string, text string", [])
        ).collect()
        == []
    )


def test_verdicts_agree_with_sample_labels(spark, sample_dir):
    kept_by_id = dict(
        values(
            jobs.quality_assessments(spark, sample_dir).filter("NOT base_failed"),
            "doc_id",
            "kept",
        )
    )
    confusion_matrix = Counter(
        (row["quality"], kept_by_id.get(row["doc_id"]))
        for row in read_rows(sample_dir, "labels")
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
