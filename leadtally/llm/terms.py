"""Term extraction and label-based feature selection.

A term is either a lowercased word without ASCII punctuation, or a stem: its first five or seven letters followed by
``*``. Stems let different inflections of a word match the same term.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.llm import batches
from leadtally.llm.examples import Block, TrainingExamples

STEM_LENGTHS = (5, 7)

_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


def count_vocabulary_terms(text: Column | str, vocabulary: Sequence[str]) -> Column:
    """Return the index (``term``) and count (``times``) of each vocabulary term in the full text. Null text has none."""
    vocabulary_array = pa.array(vocabulary, pa.string())

    def count_batch(texts: pa.Array) -> pa.Array:
        doc_indices, term_ids, counts, _ = document_terms(texts, vocabulary_array)
        term_counts = pa.StructArray.from_arrays(
            [term_ids.astype(np.int32), counts.astype(np.int32)], ["term", "times"]
        )
        return batches.to_list_array(
            term_counts,
            batches.lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts))),
        )

    return batches.chunked_udf(count_batch, "array<struct<term: int, times: int>>")(
        text
    )


def select_predictive_terms(
    examples: DataFrame, base_rate: float, min_evidence: float
) -> list[str]:
    """Return terms that occur mostly in positive documents, sorted by descending evidence.

    ``examples`` contains ``text`` and a ``label`` from 0 to 1. Evidence is the log-likelihood ratio, in nats, of a
    term's positive rate against ``base_rate``. Every row is counted, so texts should be deduplicated first.
    """
    if not 0 < base_rate < 1:
        return []
    term_counts = examples.select("text", F.col("label").cast("double")).mapInArrow(
        _count_terms, "term string, docs bigint, positive double"
    )
    doc_freq = F.sum("docs")
    positive_count = F.sum("positive")

    def log_likelihood_component(observed: Column, rate: float) -> Column:
        return F.coalesce(observed * F.log(observed / (doc_freq * rate)), F.lit(0.0))

    evidence = F.round(
        log_likelihood_component(positive_count, base_rate)
        + log_likelihood_component(doc_freq - positive_count, 1 - base_rate),
        3,
    )
    mostly_positive = positive_count > doc_freq * (1 + base_rate) / 2
    scored_terms = term_counts.groupBy("term").agg(
        F.when(mostly_positive, evidence).alias("evidence")
    )
    predictive_terms = scored_terms.filter(F.col("evidence") >= min_evidence).toArrow()
    return predictive_terms.sort_by(
        [("evidence", "descending"), ("term", "ascending")]
    )["term"].to_pylist()


def mine_terms(
    examples: DataFrame, base_rate: float, min_evidence: float
) -> dict[str, bool]:
    """Run :func:`select_predictive_terms` on a bounded set of 0/1 examples and flag the terms in a greedy set cover.

    Every rare word in a positive text with many near-duplicates looks predictive. Each iteration therefore selects the
    strongest term, excludes the positives it covers, and rescores the rest. Words and stems form independent covers.
    """
    terms = select_predictive_terms(examples, base_rate, min_evidence)
    if not terms:
        return {}
    training_set = TrainingExamples(
        examples.select(
            count_vocabulary_terms("text", terms)["term"].alias("features"), "label"
        )
    )
    n_terms = len(terms)
    is_stem = np.array([term.endswith("*") for term in terms])

    def count_uncovered_docs(term_mask: np.ndarray, label: int) -> np.ndarray:
        def count_block(block: Block) -> np.ndarray:
            return block.per_feature(
                (block.labels == label) & (block.per_example(term_mask) == 0), n_terms
            )

        return training_set.total(count_block, n_terms)

    is_selected = np.zeros(n_terms, bool)
    negative_counts = count_uncovered_docs(is_selected, 0)
    for term_type_mask in (is_stem, ~is_stem):
        while True:
            counts = (
                np.stack(
                    [
                        negative_counts,
                        count_uncovered_docs(is_selected & term_type_mask, 1),
                    ]
                )
                + 1e-9
            )
            class_rates = counts / counts.sum(axis=0)
            evidence = (
                counts * np.log(class_rates / [[1 - base_rate], [base_rate]])
            ).sum(axis=0)
            evidence *= term_type_mask & (class_rates[1] > (1 + base_rate) / 2)
            if evidence.max() < min_evidence:
                break
            is_selected[evidence.argmax()] = True
    return dict(zip(terms, is_selected.tolist(), strict=True))


def document_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return document indices, term ids, counts and the vocabulary, which defaults to all terms found in ``texts``."""
    data, offsets = batches.to_flat_bytes(pc.utf8_lower(texts))
    words, word_offsets = batches.split_words(
        batches.from_flat_bytes(_PUNCTUATION_TO_SPACE[data], offsets, pa.string())
    )
    encoded = pc.dictionary_encode(words)
    forms = [
        encoded.dictionary,
        *(_stems(encoded.dictionary, length) for length in STEM_LENGTHS),
    ]
    if vocabulary is None:
        vocabulary = pc.unique(pa.concat_arrays(forms)).drop_null()

    doc_indices = batches.offsets_to_segment_ids(word_offsets)
    word_ids = encoded.indices.to_numpy()
    vocabulary_ids = (
        pc.index_in(pa.concat_arrays(forms), value_set=vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    term_ids_by_form = (
        form_ids[word_ids] for form_ids in np.split(vocabulary_ids, len(forms))
    )
    occurrences = np.concatenate(
        [
            doc_indices[term_ids >= 0] << 32 | term_ids[term_ids >= 0]
            for term_ids in term_ids_by_form
        ]
    )
    pairs, counts = np.unique(occurrences, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts, vocabulary


def _stems(words: pa.Array, length: int) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _count_terms(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for examples in (
        batch[chunk]
        for batch in rows
        for chunk in batches.iter_chunk_slices(batch["text"])
    ):
        doc_indices, term_ids, _, vocabulary = document_terms(examples["text"])
        positive_counts = np.bincount(
            term_ids, examples["label"].to_numpy()[doc_indices]
        ).astype(float)
        yield pa.record_batch(
            {
                "term": vocabulary,
                "docs": np.bincount(term_ids),
                "positive": positive_counts,
            }
        )
