"""Jobs that run each corpus operator on a directory of Parquet tables.

The input tables are ``documents``, ``labels``, ``pages`` and ``benchmark``. Results are reported per document. Output
text and tokens are replaced by a digest, which is enough to compare two runs. Vocabularies are read from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtally.errors import InputError
from leadtally.llm.batches import chunked_udf, arrow_batch_limit
from leadtally.llm.byte_pairs import BytePairCodec
from leadtally.llm.filter_audit import audit_filters
from leadtally.llm.html_examples import generate_labelled_pages
from leadtally.llm.html_extraction import fit_block_tree, extract_main_text
from leadtally.llm.line_dedup import LineIndex
from leadtally.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from leadtally.llm.packing import pack, tokenize_and_split
from leadtally.llm.quality import assess_quality
from leadtally.llm.search import build_inverted_index, search
from leadtally.llm.substring_dedup import remove_repeated_spans
from leadtally.llm.text_filters import (
    filter_failure_conditions,
    compute_document_metrics,
)
from leadtally.llm.token_counts import token_count
from leadtally.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from leadtally.llm.url_examples import build_labelled_urls
from leadtally.llm.url_filters import ALLOW, BLOCK, fit_url_model, classify_urls
from leadtally.operators.joins import lookup
from leadtally.operators.summaries import summarize
from leadtally.scratch import stage

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
FOLDS = 5
NEAR_DUPLICATE_CONFIG = SimilarityConfig(shingle_words=3, percent=85)
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file on the machine that launches the application."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise InputError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` and the labels in ``data_dir``, holding out 20% of the labels for evaluation."""
    with arrow_batch_limit(docs.sparkSession):
        return fit_toxicity(
            docs,
            read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out()),
        )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    score = train_toxicity_model(docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    text = extract_main_text("html", fit_block_tree(generate_labelled_pages(spark)))
    extracted = read_table(spark, data_dir, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its tokens."""
    chunks = tokenize_and_split(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def shared_line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates from earlier documents, and hash the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        LineIndex.of(docs)
        .deduplicate(docs)
        .select(
            "doc_id",
            "n_lines",
            F.size("dropped").cast("bigint").alias("n_dropped"),
            F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
        )
    )


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, its perplexity, and whether it passes the quality filter."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def close_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using an 85% similarity threshold on three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(
            spark, "text", get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
        ).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def url_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL, with the matching rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, fit_url_model(build_labelled_urls(spark)), URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def encoding_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded bytes."""
    codec = BytePairCodec(spark, get_tokenizer_path(ENCODING_RANKS, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", codec.round_trip("text").alias("trip")).select(
        "doc_id",
        (F.octet_length("trip.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def repeated_span_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier 20-word spans, and hash the remaining words."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    word_digest = chunked_udf(_word_digests, "struct<words: bigint, sha256: string>")(
        "text"
    )
    stats = deduplicated.select(
        "doc_id", n_removed.alias("n_removed"), word_digest.alias("kept")
    )
    columns = [
        "doc_id",
        "kept.words + n_removed AS n_words",
        "n_removed",
        "kept.sha256 AS kept_sha256",
    ]
    with arrow_batch_limit(spark):
        return stage(stats.selectExpr(*columns))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the five filters removes, including labelled documents, per language and filter ordering."""
    label_aggs = {
        "good": F.bool_or(F.col("quality") == 1),
        "toxic": F.bool_or(F.col("toxic") == 1),
    }
    labels = summarize(read_table(spark, data_dir, "labels"), ["doc_id"], **label_aggs)
    docs = lookup(
        compute_document_metrics(read_table(spark, data_dir, "documents"), "lang"),
        labels,
        ["doc_id"],
    )
    loss_conditions = {f"{label}_lost": F.col(label) for label in label_aggs}
    return audit_filters(
        docs, filter_failure_conditions(), "lang", loss_conditions, separator=""
    )


def benchmark_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item, to help detect benchmark contamination."""
    return search(
        build_inverted_index(read_table(spark, data_dir, "documents")),
        read_table(spark, data_dir, "benchmark"),
    )


def _word_digests(texts: pa.Array) -> pa.Array:
    word_lists = ((text or b"").split() for text in texts.cast(pa.binary()).to_pylist())
    digests = [
        (len(words), sha256(b" ".join(words)).hexdigest()) for words in word_lists
    ]
    return pa.array(digests, pa.struct({"words": pa.int64(), "sha256": pa.string()}))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
