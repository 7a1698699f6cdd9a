"""Count signature collisions within a tile of documents, using prefix filtering and skip merging of posting lists.

A document's postings are ordered from the shortest list to the longest. Two documents that collide in at least T lists
must share a list in their prefixes, which exclude the last T - 1 lists. The prefix lists are therefore merged in full
to generate candidates, and the long lists are only probed for those candidates by binary search. See Li, Lu and Lu,
"Efficient merging and filtering algorithms for approximate string searches", ICDE 2008.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadtally.llm.batches import lengths_to_offsets, offsets_to_segment_ids

LISTS_PER_SKIP = 16


def link_tile(tile: pa.Table, min_matches: int, similarity_percent: int) -> np.ndarray:
    """Cluster the documents in a tile and return, for each one, the index of the first row in its cluster.

    Pairs in the same ``component`` are already linked and pairs on the same ``side`` are compared elsewhere, so both
    are skipped. A pair with at least ``min_matches`` collisions is verified against its full ``shingles``.
    """
    posting_lists = _PostingLists(tile["postings"].combine_chunks())
    shingle_sets = _ShingleSets(tile["shingles"].combine_chunks())
    side = tile["side"].to_numpy()
    _, first_rows, components = np.unique(
        tile["component"].to_numpy(), return_index=True, return_inverse=True
    )
    cluster_ids = first_rows[components]
    for doc in range(tile.num_rows - 1):
        eligible = (cluster_ids != cluster_ids[doc]) & (side != side[doc])
        eligible[:doc] = False
        if eligible.any() and len(
            candidates := posting_lists.colliding(doc, eligible, min_matches)
        ):
            linked_clusters = cluster_ids[
                np.append(
                    shingle_sets.similar(doc, candidates, similarity_percent), doc
                )
            ]
            cluster_ids[np.isin(cluster_ids, linked_clusters)] = linked_clusters.min()
    return cluster_ids


class _PostingLists:
    """Inverted index for one tile, stored as a sorted array of ``list_index * num_docs + doc_index``."""

    def __init__(self, postings: pa.ListArray) -> None:
        offsets = postings.offsets.to_numpy()
        self._size = len(postings)
        list_bases = (
            pc.dictionary_encode(postings.values).indices.to_numpy().astype(np.int64)
            * self._size
        )
        self._lists_of = np.split(list_bases, offsets[1:-1])
        self._entries = np.sort(list_bases + offsets_to_segment_ids(offsets))
        self._docs = self._entries % self._size

    def colliding(self, doc: int, eligible: np.ndarray, min_matches: int) -> np.ndarray:
        """Return the eligible documents that share at least ``min_matches`` posting lists with ``doc``."""
        list_bases = self._lists_of[doc]
        prefix = list_bases[: len(list_bases) - min_matches + 1]
        spans = np.searchsorted(self._entries, [prefix, prefix + self._size]).T.tolist()
        counts = np.bincount(
            np.concatenate([self._docs[start:stop] for start, stop in spans]),
            minlength=self._size,
        )
        candidates = np.flatnonzero(eligible & (counts > 0))
        for start in range(len(prefix), len(list_bases), LISTS_PER_SKIP):
            candidates = candidates[
                counts[candidates] + len(list_bases) - start >= min_matches
            ]
            probe_keys = list_bases[start : start + LISTS_PER_SKIP, None] + candidates
            found_keys = self._entries.take(
                np.searchsorted(self._entries, probe_keys), mode="clip"
            )
            counts[candidates] += (found_keys == probe_keys).sum(axis=0)
        return candidates[counts[candidates] >= min_matches]


class _ShingleSets:
    """Full shingle sets for one tile, dictionary-encoded so that intersection is a boolean mask lookup."""

    def __init__(self, shingles: pa.ListArray) -> None:
        encoded = pc.dictionary_encode(shingles.values)
        offsets = shingles.offsets.to_numpy()
        self._sets = np.split(encoded.indices.to_numpy(), offsets[1:-1])
        self._sizes = np.diff(offsets).astype(np.int64)
        self._marks = np.zeros(len(encoded.dictionary), bool)

    def similar(
        self, doc: int, candidates: np.ndarray, similarity_percent: int
    ) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to ``doc`` is at least ``similarity_percent``."""
        self._marks[self._sets[doc]] = True
        is_shared = self._marks.take(
            np.concatenate([self._sets[candidate] for candidate in candidates.tolist()])
        )
        self._marks[self._sets[doc]] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            100 * overlap
            >= similarity_percent
            * (self._sizes[doc] + self._sizes[candidates] - overlap)
        ]
