"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from leadtally.errors import InputError
from leadtally.llm import jobs, near_duplicates
from leadtally.llm.collisions import link_tile
from leadtally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_documents,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support.brute_force import find_connected_components
from tests.support.tables import assert_same_table, make_df, values


def mutate_text(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


def brute_force_groups(texts, shingle_size, percent):
    tokenized = [words_of(lower_ascii(text)) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in tokenized
    ]
    pairs = combinations(range(len(shingle_sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = {
        doc: min(group) for group in find_connected_components(edges) for doc in group
    }
    return [
        (
            doc,
            len(shingles),
            component_ids.get(doc, doc),
            component_ids.get(doc, doc) == doc,
        )
        for doc, shingles in enumerate(shingle_sets)
    ]


def make_edge_case_corpus():
    """Build texts with variants around the threshold, a chain of edits, a shared passage, and pairs at and below 85%."""
    texts = [mutate_text(generate_text(150, 1), seed % 9, seed) for seed in range(120)]
    texts.append(generate_text(200, 2))
    for seed in range(25):
        texts.append(mutate_text(texts[-1], 3, seed))
    texts += [
        f"{generate_text(80, 3)} {generate_text(5 + seed, 100 + seed)}"
        for seed in range(30)
    ]
    texts += [
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in zip("ppqq", (22, 19, 21, 18))
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "TWO\tWords",
        "É",
        "é",
        generate_text(60_000, 4),
        mutate_text(generate_text(60_000, 4), 300, 5),
    ]
    random.Random(6).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 85, block_docs=16), SimilarityConfig()],
    ids=["tiny blocks", "default"],
)
def test_groups_match_brute_force(spark, similarity):
    texts = make_edge_case_corpus()
    groups = near_duplicate_groups(
        with_conflicting_columns(
            make_documents(spark, texts), "row kept component sketch"
        ),
        similarity,
    )
    assert values(groups, *groups.columns) == brute_force_groups(
        texts, similarity.shingle_words, similarity.percent
    )


def test_link_tile_links_exactly_the_pairs_meeting_match_threshold():
    rng = random.Random(1)
    postings = [sorted(rng.sample(range(70), rng.randint(36, 48))) for _ in range(60)]
    doc_ids = list(range(60))
    tile = pa.table(
        {
            "postings": postings,
            "shingles": [[1]] * 60,
            "side": doc_ids,
            "component": doc_ids,
        }
    )
    edges = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if len({*postings[a]} & {*postings[b]}) >= 35
    ]
    component_ids = {
        doc: min(group) for group in find_connected_components(edges) for doc in group
    }
    assert 5 < len(component_ids) < 55
    assert link_tile(tile, 35, 100).tolist() == [
        component_ids.get(doc, doc) for doc in doc_ids
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(300, 1)
    rows = [
        (4, text),
        (4, text),
        (7, mutate_text(text, 1, 1)),
        (None, text),
        (8, None),
        (9, None),
        (5, "b"),
        (5, "a"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).select("text", "doc_id"),
        "kept doc count",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id", "text") == [
        (4, text),
        (5, "a"),
        (8, None),
        (9, None),
        (None, text),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_rejects_signature_too_short_for_threshold():
    with pytest.raises(InputError):
        SimilarityConfig(percent=30, coordinates=8)


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(
        "close_copy_groups", jobs.read_table(spark, sample_dir, "documents")
    )
    assert_same_table(jobs.close_copy_groups(spark, sample_dir).toArrow(), expected)


@pytest.fixture
def seated(monkeypatch):
    """Record the number of tile rows in each linking round."""

    def count_and_link(tiles, *args):
        row_counts.append(tiles.count())
        return original_link_tiles(tiles, *args)

    row_counts = []
    original_link_tiles = near_duplicates._link_tiles
    monkeypatch.setattr(near_duplicates, "_link_tiles", count_and_link)
    return row_counts


def test_template_pages_that_cannot_match_are_pruned_from_tiles(spark, seated):
    template = [f"t{pos}" for pos in range(87)]
    unique_word_counts = [0, 15, 16, *[25] * 1500]
    texts = [
        " ".join(template + [f"w{n}x{pos}" for pos in range(size)])
        for n, size in enumerate(unique_word_counts)
    ]
    groups = near_duplicate_groups(
        make_documents(spark, texts), SimilarityConfig(3, 85)
    )
    assert values(groups.filter("NOT kept"), "doc_id", "component_id") == [(1, 0)]
    assert sum(seated) < 10


def test_finds_template_page_duplicates_without_comparing_every_block(spark, seated):
    """Each page has a truncated copy, with similarity exactly 85% for even pages and just below for odd pages."""
    template = [f"t{pos}" for pos in range(130)]
    pages = [template + [f"w{page}x{pos}" for pos in range(72)] for page in range(300)]
    texts = [
        " ".join(words[:size])
        for page, words in enumerate(pages)
        for size in (202, 172 - page % 2)
    ]
    groups = near_duplicate_groups(
        make_documents(spark, texts), SimilarityConfig(3, 85, block_docs=16)
    )
    expected = brute_force_groups(texts, 3, 85)
    assert (
        values(groups, *groups.columns) == expected
        and sum(not kept for *_, kept in expected) == 150
    )
    assert seated[-1] < 5 * len(texts)
