"""Tests for splitting documents into pieces and packing them with sum-of-squares bin packing."""

import random
import struct
from collections import Counter
from math import ceil
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from leadtally.errors import InputError
from leadtally.llm import jobs
from leadtally.llm.packing import (
    assemble_sequences,
    pack_bins,
    pack,
    pack_sum_of_squares,
    tokenize_and_split,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import make_df, read_rows, values

PIECE_COLUMNS = ("doc_id", "piece", "start", "length")


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER)


def reference_pieces(tokenizer_path, rows, capacity=2048):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_gapless_sequences(placements, capacity):
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@pytest.mark.parametrize("seed", range(5))
def test_every_placement_minimises_the_sum_of_squares(seed):
    def sum_of_squares(loads):
        return sum(
            count**2 for load, count in Counter(loads.values()).items() if load < 12
        )

    lengths = random.Random(seed).choices(range(1, 13), k=150)
    loads = Counter()
    for length, chosen_bin in zip(
        lengths, pack_sum_of_squares(np.array(lengths), 12)[0], strict=True
    ):
        candidate_bins = [
            bin_id for bin_id in [*loads, "new"] if loads[bin_id] + length <= 12
        ]
        min_cost = min(
            sum_of_squares(loads + Counter({bin_id: length}))
            for bin_id in candidate_bins
        )
        loads[chosen_bin] += length
        assert sum_of_squares(loads) == min_cost


def test_pack_bins_consolidates_underfilled_bins():
    lengths = np.full(40, 3)
    bins, offsets = pack_bins(lengths, 31)
    assert count_gapless_sequences(zip(bins, offsets, lengths, strict=True), 31) == 4
    assert len(set(pack_sum_of_squares(lengths, 31)[0])) > 4


def test_rejects_item_exceeding_bin_capacity():
    with pytest.raises(InputError):
        pack_sum_of_squares(np.array([5, 13]), 12)


def test_pieces_match_reference_tokenizer_after_packing(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(30_000, 1)]
    rows = [*enumerate(texts), (5, "a"), (None, "without an id")]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows), "piece length ids"
    )
    packed = pack(
        with_conflicting_columns(
            tokenize_and_split(docs, vocabulary, capacity=64), "offset extra"
        ),
        64,
        pieces_per_shard=300,
    )

    expected = list(reference_pieces(vocabulary, rows, 64))
    assert Counter(values(packed, *PIECE_COLUMNS, "ids")) == Counter(expected)
    count_gapless_sequences(values(packed, "sequence_id", "offset", "length"), 64)
    sequences = dict(values(assemble_sequences(packed), "sequence_id", "ids"))
    assert all(
        sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids
        for row in packed.collect()
    )


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        pack(tokenize_and_split(make_documents(spark, []), vocabulary)).collect() == []
    )


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(InputError):
        tokenize_and_split(
            make_documents(spark, []), jobs.get_tokenizer_path(jobs.COUNTING_TOKENIZER)
        )


def test_sample_packs_within_one_percent_of_lower_bound(spark, sample_dir, vocabulary):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = sorted(
        (*piece, crc32(ids)) for *piece, ids in reference_pieces(vocabulary, rows)
    )
    plan = jobs.packing_plan(spark, sample_dir)
    assert values(plan, *PIECE_COLUMNS, "ids_crc32") == expected
    lower_bound = ceil(sum(piece[3] for piece in expected) / 2048)
    assert (
        count_gapless_sequences(values(plan, "sequence_id", "offset", "length"), 2048)
        <= 1.01 * lower_bound
    )


def test_assemble_sequences_handles_null_ids_duplicate_ids_and_empty_input(spark):
    schema = (
        "sequence_id bigint, offset bigint, doc_id bigint, length bigint, ids binary"
    )
    pieces = make_df(
        spark, schema, [(0, 2, 7, 1, b"c"), (0, 0, 7, 1, b"a"), (0, 1, None, 1, b"b")]
    )
    assert values(
        assemble_sequences(with_conflicting_columns(pieces, "parts")), "ids", "doc_ids"
    ) == [(b"abc", [7, None, 7])]
    assert assemble_sequences(make_df(spark, schema, [])).collect() == []
