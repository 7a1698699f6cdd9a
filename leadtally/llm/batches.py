"""Helpers for processing Arrow arrays inside Spark tasks: chunking, word splitting and hashing."""

import ctypes
import gc
import platform
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from leadtally.session import unless_configured

CHUNK_BYTES = 2 << 20
BATCH_BYTES = 5 << 20
LARGE_BATCH_BYTES = 6 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

S = TypeVar("S")
T = TypeVar("T")


def set_arrow_batch_limit(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless a limit is already configured.

    A batch holds 10,000 rows by default and is copied several times off-heap. The setting does not affect results.
    It is left in place because a query plan only reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def arrow_batch_limit(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few megabytes for actions run in this context, unless a limit is already configured.

    A batch holds 10,000 rows by default and is copied several times off-heap. The setting does not affect results.
    """
    return unless_configured(spark, {BATCH_BYTES_SETTING: str(BATCH_BYTES)})


def iter_chunk_slices(
    values: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``chunk_size`` bytes (for texts) or elements (for lists). Always yields at least one."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    end_offsets = np.cumsum(lengths.fill_null(0).to_numpy())
    boundaries = np.flatnonzero(np.diff(end_offsets // chunk_size)) + 1
    yield from (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
    )
    if end_offsets.max(initial=0) >= LARGE_BATCH_BYTES:
        _release_memory()


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Return freed memory to the OS after a block or decorated function, as the process would otherwise retain it."""
    yield
    _release_memory()


def _release_memory() -> None:
    """Return freed memory to the OS. Reused workers would otherwise retain the sum of every allocator's peak usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def chunked_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_size: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` one chunk at a time, regardless of Spark's batch size."""

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(values[chunk]) for chunk in iter_chunk_slices(values, chunk_size)]
        )

    return F.arrow_udf(apply, return_type)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[S], T], source: S
) -> Callable[[], T]:
    """Broadcast ``source`` and return a getter that calls ``factory`` on it once per Python worker, not per task."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["source"])
        return broadcast.value["built"]

    return get_or_create


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets. This is the inverse of :func:`to_flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values, with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans between consecutive offsets. An empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return all words in order, along with per-text offsets."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    non_empty = pc.greater(pc.binary_length(parts.values), 0)
    return (
        parts.values.filter(non_empty),
        lengths_to_offsets(non_empty.to_numpy(zero_copy_only=False))[
            parts.offsets.to_numpy()
        ],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each string, eight bytes at a time. Strings must be non-empty."""
    data, offsets = to_flat_bytes(words)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_offsets = lengths_to_offsets((np.diff(offsets) + 7) // 8)
    word_ids = offsets_to_segment_ids(block_offsets)
    byte_starts = offsets[word_ids] + 8 * (
        np.arange(len(word_ids)) - block_offsets[word_ids]
    )
    remaining_bytes = (offsets[word_ids + 1] - byte_starts).astype(np.uint64)
    block_values = uint64_view[byte_starts] << (
        np.uint64(64) - np.uint64(8) * np.minimum(remaining_bytes, np.uint64(8))
    )
    return np.add.reduceat(
        mix64(mix64(block_values) + remaining_bytes), block_offsets[:-1]
    )
