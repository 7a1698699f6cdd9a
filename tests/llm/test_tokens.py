"""Test token counts and byte-level BPE against the reference libraries whose file formats they read."""

import json
import struct
from base64 import b64decode
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadtally.errors import InputError
from leadtally.llm import jobs
from leadtally.llm.byte_level import SPLIT_PATTERN, split_fragments
from leadtally.llm.byte_pairs import BytePairCodec, encode_piece, ids_to_bytes
from leadtally.llm.token_counts import count_merges, token_count
from leadtally.llm.word_cache import WordCache
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.plans import get_physical_plan
from tests.support.tables import make_df, read_rows, values

MULTISCRIPT_TEXT = " ".join(
    f"a{chr(code)}  {chr(code)}1'{chr(code)}s" for code in range(1, 0x3100, 3)
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    MULTISCRIPT_TEXT,
    generate_text(100_000, 1),
    "ab" * 20_000,
    " " * 5000 + "x",
]


@pytest.fixture(scope="module")
def counting_file() -> str:
    return jobs.get_tokenizer_path(jobs.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def codec(spark) -> BytePairCodec:
    return BytePairCodec(spark, jobs.get_tokenizer_path(jobs.ENCODING_RANKS))


@pytest.fixture(scope="module")
def encoding() -> tiktoken.Encoding:
    lines = Path(jobs.get_tokenizer_path(jobs.ENCODING_RANKS)).read_bytes().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text(" \n\t'sdlaZé1.,<\u00a0\u2003\u3000\x85\x1cà", max_size=12), max_size=4
    )
)
def test_fragment_pretokenization_matches_full_text(texts):
    fragments, offsets = split_fragments(pa.array(texts, pa.string()))
    for text, start, stop in zip(texts, offsets, offsets[1:], strict=False):
        pieces = [
            piece
            for part in fragments[start:stop].to_pylist()
            for piece in regex.findall(SPLIT_PATTERN, part)
        ]
        assert pieces == regex.findall(SPLIT_PATTERN, text)


def test_rank_ties_merge_leftmost_pair_first():
    assert encode_piece(b"aaab", {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3}) == [2, 3]
    assert count_merges(b"aaab", {(b"a", b"a"): 0, (b"a", b"b"): 1}) == 2


def test_cache_eviction_does_not_change_results():
    computed = []
    cache = WordCache(
        lambda words: computed.extend(words) or pa.array(map(len, words), pa.int32()),
        max_bytes=200,
    )
    for seed in range(5):
        words = ["first", *generate_text(80, seed).split()]
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))
    assert computed.count("first") == 1 and len(computed) > len(set(computed))


def test_token_counts_match_reference_on_edge_cases_and_long_texts(
    spark, counting_file
):
    tokenizer = Tokenizer.from_file(counting_file)
    docs_df = with_conflicting_columns(make_documents(spark, TEXTS), "n_tokens count")
    counts_df = docs_df.withColumn(
        "n_tokens", token_count(spark, "text", counting_file)
    )
    expected = [
        len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        for text in TEXTS
    ]
    assert values(counts_df, "doc_id", "n_tokens") == list(enumerate(expected))


def test_token_ids_match_tiktoken_and_round_trip(spark, codec, encoding):
    encoded_df = with_conflicting_columns(
        make_documents(spark, TEXTS), "ids decoded"
    ).withColumn("ids", codec.encode("text"))
    actual = values(
        encoded_df.withColumn("decoded", codec.decode("ids")),
        "doc_id",
        "ids",
        "decoded",
    )
    assert actual == [
        (n, encoding.encode_ordinary(text or ""), (text or "").encode())
        for n, text in enumerate(TEXTS)
    ]


def test_invalid_token_ids_decode_to_null(spark, codec):
    ids_df = make_df(
        spark,
        "n int, ids array<int>",
        list(enumerate([[], None, [0, None], [-1], [10**6]])),
    )
    actual = values(ids_df.withColumn("decoded", codec.decode("ids")), "n", "decoded")
    assert [decoded for _, decoded in actual] == [b"", None, None, None, None]


def test_empty_input_returns_no_rows(spark, codec, counting_file):
    columns = [
        token_count(spark, "text", counting_file),
        codec.decode(codec.encode("text")),
    ]
    assert make_documents(spark, []).select(columns).collect() == []


def test_rejects_unsupported_tokenizer(spark, counting_file, tmp_path):
    spec = json.loads(Path(counting_file).read_text(encoding="utf-8")) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(InputError):
        token_count(spark, "text", str(tmp_path / "other.json"))


def test_jobs_process_all_sample_documents_without_shuffle(
    spark, sample_dir, counting_file, encoding
):
    tokenizer = Tokenizer.from_file(counting_file)
    counts = []
    round_trips = []
    for row in read_rows(sample_dir, "documents"):
        data = row["text"].encode()
        ids = encoding.encode_ordinary(row["text"])
        n_tokens = len(tokenizer.encode(row["text"], add_special_tokens=False).ids)
        counts.append((row["doc_id"], len(data), n_tokens, n_tokens > 512))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        round_trips.append(
            (
                row["doc_id"],
                len(ids),
                sha256(packed).hexdigest(),
                sha256(data).hexdigest(),
            )
        )
    for job, expected in (
        (jobs.document_token_counts, counts),
        (jobs.encoding_round_trips, round_trips),
    ):
        result_df = job(spark, sample_dir)
        assert values(result_df, *result_df.columns) == sorted(expected)
        assert "Exchange" not in get_physical_plan(result_df)


def test_round_trip_encodes_each_text_once(spark, sample_dir):
    plan = get_physical_plan(jobs.encoding_round_trips(spark, sample_dir))
    assert len(regex.findall(r"apply\(text#", plan)) == 1


def test_token_ids_serialize_as_little_endian_uint32(spark):
    ids_df = make_df(spark, "ids array<int>", [([1, 70_000],), ([],), (None,)])
    assert values(ids_df.select(ids_to_bytes("ids").alias("ids")), "ids") == [
        b"",
        b"",
        struct.pack("<2I", 1, 70_000),
    ]
