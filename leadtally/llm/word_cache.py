"""Cache tokenization results per word, since a few frequent words make up most of a corpus."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_BYTES = 64 << 20

# Every call scans the whole cache, so look up words in large batches to amortize the cost.
CACHED_CHUNK_BYTES = 4 << 20


class WordCache:
    """A memory-bounded cache that evaluates an expensive function once per distinct word.

    When full, it evicts the most recently added words, since frequent words tend to appear early. The memory limit
    affects performance only, not results.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = CACHE_BYTES
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute([])

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing only the cache misses."""
        encoded = pc.dictionary_encode(words)
        dict_indices = pc.index_in(self._words, value_set=encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_indices.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        values = pa.concat_arrays([self._values, self._compute(new_words.to_pylist())])
        self._remember(pa.concat_arrays([self._words, new_words]), values)
        return values.take(cache_indices[encoded.indices.to_numpy()])

    def _remember(self, words: pa.Array, values: pa.Array) -> None:
        while len(words) and words.nbytes + values.nbytes > self._max_bytes:
            new_size = len(words) * 3 // 4
            words = words[:new_size]
            values = values[:new_size]
        self._words, self._values = words, values
        pa.default_memory_pool().release_unused()
