"""Tests for main-text extraction and URL classification. The pages and URLs are synthetic."""

import re
from collections import Counter
from html import unescape
from math import exp

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadtally.errors import InputError
from leadtally.llm import jobs
from leadtally.llm.decision_tree import Split, fit_tree
from leadtally.llm.html_examples import generate_labelled_pages
from leadtally.llm.html_extraction import fit_block_tree, extract_main_text
from leadtally.llm.logistic import LinearModel
from leadtally.llm.url_examples import build_labelled_urls
from leadtally.llm.url_filters import NUM_BUCKETS, fit_url_model, classify_urls
from tests.llm.corpora import lower_ascii, with_conflicting_columns
from tests.llm.page_layouts import (
    CHATTER,
    FIRST,
    MENU,
    MISLEADING_PAGES,
    SECOND,
    NON_SEMANTIC_PAGES,
)
from tests.support.plans import get_physical_plan
from tests.support.tables import make_df, read_rows, values


@pytest.fixture(scope="module")
def extract(spark):
    tree = fit_block_tree(generate_labelled_pages(spark))

    def extract_texts(*pages):
        df = with_conflicting_columns(
            make_df(spark, "page_id int, html string", list(enumerate(pages))),
            "text words",
        )
        return [
            text
            for _, text in values(
                df.withColumn("text", extract_main_text("html", tree)),
                "page_id",
                "text",
            )
        ]

    return extract_texts


@pytest.fixture(scope="module")
def judge(spark):
    model = fit_url_model(build_labelled_urls(spark))

    def classify(urls, rules, *columns):
        pages = with_conflicting_columns(
            make_df(spark, "page_id int, url string", list(enumerate(urls))),
            "host rule score",
        )
        return [
            row[1:]
            for row in values(classify_urls(pages, model, rules), "page_id", *columns)
        ]

    return classify


def test_tree_splits_at_label_boundary():
    features = {"noise": np.array([1.0, 2, 1, 2]), "words": np.array([1.0, 3, 9, 20])}
    assert fit_tree(features, np.array([False, False, True, True]), 3) == Split(
        "words", 6, False, True
    )
    assert fit_tree({"words": np.empty(0)}, np.empty(0, bool), 3) is False


def test_extracts_article_from_unseen_layouts(extract):
    article = f"<h1>A new bridge opens today</h1><p>{FIRST}</p><p>{SECOND}</p>"
    pages = [
        f"<body class='has-sidebar'><header>Site{MENU}</header><article>{article}</article><footer>{CHATTER}</footer>",
        f"<p class=cookie_notice>{CHATTER}<main>{article}<div id=reader-comments><p>{CHATTER}</div></main>",
        f"<article>{article}<form><p>{CHATTER}<button>Send</button></form><aside>{CHATTER}</aside></article><p>{CHATTER}",
        f"<div>{MENU}</div><div>{article}</div><div>{MENU}</div><div>All rights reserved</div>",
    ]
    assert extract(*pages) == [f"A new bridge opens today {FIRST} {SECOND}"] * len(
        pages
    )


def test_extracts_article_despite_misleading_markup_and_duplicate_pages(extract):
    assert (
        extract(*MISLEADING_PAGES, *MISLEADING_PAGES)
        == [*MISLEADING_PAGES.values()] * 2
    )


def test_word_recall_and_precision_on_held_out_non_semantic_layouts(extract):
    actual, expected = (
        [Counter(text.split()) for text in texts]
        for texts in (extract(*NON_SEMANTIC_PAGES), NON_SEMANTIC_PAGES.values())
    )
    true_positives = sum(
        (actual_words & expected_words).total()
        for actual_words, expected_words in zip(actual, expected, strict=True)
    )
    assert true_positives / sum(words.total() for words in expected) > 0.99
    assert true_positives / sum(words.total() for words in actual) > 0.88


def test_empty_training_set_extracts_no_content_and_blocks_no_urls(spark):
    assert fit_block_tree(make_df(spark, "html string, main_text string", [])) is False
    model = fit_url_model(make_df(spark, "url string, unwanted int", []))
    assert values(
        classify_urls(
            make_df(spark, "url string", [("http://casino.test/",)]), model, {}
        ),
        "verdict",
    ) == ["allow"]


def test_blocks_url_with_score_at_threshold(spark):
    zero_weight_model = LinearModel(0.0, (0.0,) * NUM_BUCKETS)
    predictions = classify_urls(
        make_df(spark, "url string", [("http://a.test/",)]), zero_weight_model, {}
    )
    assert values(predictions, "score", "verdict") == [(0.5, "block")]


def test_decodes_entities_and_strips_markup(extract):
    page = """<title>No</title><style>p{}</style><article><p>Fish &amp;amp; ch<b>ip</b>s&#33;<br>x &lt; y &amp
        <script>var t="</p><p>no";</script><!-- <p>no --> \t z<p hidden>no</p><p title="a>b">&eacute;<p>&eacute;"""
    assert extract(page) == ["Fish &amp; chips! x < y & z é é"]


def test_extraction_handles_edge_case_pages(extract):
    malformed = [
        "<article>" + "<div>" * 20_000 + "deep",
        "</b></p><![if x]><![?]><article>stray</i><a href=",
    ]
    assert extract(None, "", "<p> </p>", MENU, *malformed) == [
        "",
        "",
        "",
        "",
        "deep",
        "stray",
    ]
    assert extract("<article>" + f"<p>{FIRST}" * 5000) == [" ".join([FIRST] * 5000)]
    assert extract() == []


def test_extracts_exact_article_from_every_sample_page(spark, data_root):
    data_dir, expected = str(data_root / "sf0.1"), []
    for page in read_rows(data_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert values(
        jobs.page_texts(spark, data_dir), "page_id", "url", "text", "n_chars"
    ) == sorted(expected)


def test_longest_matching_rule_takes_precedence(judge):
    expected = {
        "http://WWW.Example.NET/en/Page?x=/de/": (
            "www.example.net",
            "/en/Page",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "ftp://notexample.net/en/#a": ("notexample.net", "/en/", "net/"),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/"),
        "https://org/fr/a\nb://c": ("org", "/fr/a\nb://c", "org/fr/"),
        "https://example.net?/en/": ("example.net", "", None),
        "https://example.net:80/en/": ("example.net:80", "/en/", None),
        "https://ÉA.planet/": ("Éa.planet", "/", None),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    assert judge(expected, jobs.URL_RULES, "host", "path", "rule") == list(
        expected.values()
    )
    assert judge(
        ["x://a.b/cd"], {"b/cd": "allow", "a.b/": "block"}, "rule", "verdict"
    ) == [("a.b/", "block")]


def test_model_classifies_unseen_urls_unless_overridden_by_rule(judge):
    blocked_urls = [
        "http://grand-casino777.test/play",
        "https://m.cheap-pills.example.com/fr/1",
        "x://a.test/poker-bonus/",
    ]
    allowed_urls = [
        "https://harbour-library.test/hours",
        "http://qzv.example.org/de/12",
        None,
        "x://a/" + "b" * 10**5,
    ]
    assert (
        judge(blocked_urls + allowed_urls * 2, {}, "verdict")
        == [("block",)] * 3 + [("allow",)] * 8
    )
    overridden_urls = ["http://casino.org/fr/", "http://library.net/"]
    assert judge(overridden_urls, jobs.URL_RULES, "verdict") == [("allow",), ("block",)]
    assert judge([], jobs.URL_RULES, "verdict") == []


def test_rejects_rule_without_path(judge):
    with pytest.raises(InputError):
        judge([], {"example.com": "block"}, "verdict")


def test_url_filter_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    verdicts = jobs.url_filter_results(spark, sample_dir)
    assert verdicts.count() == len(read_rows(sample_dir, "pages"))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(verdicts))


def test_threshold_score_blocks_and_untrained_model_allows_all(spark):
    pages = make_df(spark, "url string", [("http://casino.test/",), (None,)])
    assert (
        values(
            classify_urls(pages, LinearModel(0.0, (0.0,) * NUM_BUCKETS), {}),
            "score",
            "verdict",
        )
        == [(0.5, "block")] * 2
    )
    untrained_model = fit_url_model(build_labelled_urls(spark).limit(0))
    assert values(classify_urls(pages, untrained_model, {}), "verdict") == ["allow"] * 2


def test_cross_validated_precision_and_recall_on_held_out_sites(spark, record_property):
    examples = build_labelled_urls(spark)
    confusion_matrix = Counter()
    for fold in range(5):
        held_out = F.crc32("site") % 5 == fold
        predictions = classify_urls(
            examples.filter(held_out), fit_url_model(examples.filter(~held_out)), {}
        )
        confusion_matrix.update(values(predictions, "unwanted", "verdict"))
    record_property("outcomes", dict(confusion_matrix))
    true_positives = confusion_matrix[1, "block"]
    assert (
        true_positives / (true_positives + confusion_matrix[0, "block"]) >= 0.85
        and true_positives / (true_positives + confusion_matrix[1, "allow"]) >= 0.5
    )


def test_url_job_matches_reference_implementation(spark, sample_dir):
    def extract_ngrams(part, text):
        normalized = re.sub(r"[\W\d_]+", ".", f".{text.lower()}.")
        return {
            (part, normalized[i : i + size])
            for size in (3, 4, 5)
            for i in range(len(normalized) - size + 1)
        }

    def rule_matches(rule, host, path):
        domain, _, path_prefix = rule.partition("/")
        return (host == domain or host.endswith(f".{domain}")) and path.startswith(
            f"/{path_prefix}"
        )

    pages = []
    for page in read_rows(sample_dir, "pages"):
        host, slash, rest = re.split("[?#]", (page["url"] or "").partition("://")[2])[
            0
        ].partition("/")
        grams = extract_ngrams("host", host) | extract_ngrams("path", slash + rest)
        pages.append((page["page_id"], lower_ascii(host), slash + rest, grams))
    distinct_grams = make_df(
        spark,
        "part string, gram string",
        list(set().union(*(grams for *_, grams in pages))),
    )
    bucket_by_gram = {
        (part, gram): hash_value % NUM_BUCKETS
        for part, gram, hash_value in distinct_grams.select(
            "*", F.hash("part", "gram")
        ).collect()
    }

    model = fit_url_model(build_labelled_urls(spark))
    expected = []
    for page_id, host, path, grams in sorted(pages):
        rule = max(
            (rule for rule in jobs.URL_RULES if rule_matches(rule, host, path)),
            key=len,
            default=None,
        )
        score = 1 / (
            1
            + exp(
                -model.intercept
                - sum(
                    model.weights[bucket]
                    for bucket in {bucket_by_gram[gram] for gram in grams}
                )
            )
        )
        verdict = jobs.URL_RULES.get(rule, "block" if score >= 0.5 else "allow")
        expected.append((page_id, host, path, rule, verdict, pytest.approx(score)))
    verdicts = jobs.url_filter_results(spark, sample_dir)
    assert values(verdicts, *verdicts.columns) == expected
