"""Top-k retrieval for a single query, using hybrid term-at-a-time and document-at-a-time evaluation.

Short posting lists are summed into accumulators, term by term. The accumulators are then treated as one more posting
list, with its own upper bound, in a MaxScore traversal that skips through the long lists. See Fontoura et al.,
"Evaluation strategies for top-k queries over memory-resident inverted indexes", VLDB 2011.
"""

from bisect import bisect_left
from collections.abc import Sequence
from heapq import heappush, heappushpop
from itertools import accumulate
from math import inf
from typing import NamedTuple

import numpy as np


class Postings(NamedTuple):
    """A posting list: ascending document IDs, their score contributions, and an upper ``bound`` on those scores."""

    docs: np.ndarray
    scores: np.ndarray
    bound: int

    @classmethod
    def of(cls, docs: np.ndarray, scores: np.ndarray) -> "Postings":
        """Build a posting list from non-negative integer scores."""
        return cls(docs, scores, int(scores.max(initial=0)))


def top_documents(
    short: Sequence[Postings], long: Sequence[Postings], n_docs: int, k: int
) -> list[tuple[int, int]]:
    """Return the top ``k`` (document, score) pairs with a positive score, highest first. Ties go to the lower ID."""
    partial_scores = np.zeros(n_docs, np.int64)
    for postings in short:
        partial_scores[postings.docs] += postings.scores
    matched_docs = np.flatnonzero(partial_scores)
    accumulators = Postings.of(matched_docs, partial_scores[matched_docs])

    # The long lists can only increase scores, so the k-th highest partial score is a lower bound for the top k.
    min_score = (
        int(np.partition(accumulators.scores, -k)[-k]) if len(matched_docs) >= k else 1
    )
    return _max_score([accumulators, *long], k, to_beat=min_score - 1)


class _PostingCursor:
    """A forward-only cursor over a posting list. ``doc`` is infinite once the list is exhausted."""

    __slots__ = ("_at", "_docs", "_scores", "doc")

    def __init__(self, postings: Postings) -> None:
        self._docs = memoryview(postings.docs)
        self._scores = memoryview(postings.scores)
        self._at = 0
        self.seek(0)

    def seek(self, target: int) -> int:
        """Advance to the first document at or after ``target`` and return the score of ``target``, or 0 if absent."""
        self._at = index = bisect_left(self._docs, target, self._at)
        self.doc = self._docs[index] if index < len(self._docs) else inf
        return self._scores[index] if self.doc == target else 0

    def step(self) -> int:
        """Return the current document's score and advance to the next document."""
        self._at = index = self._at + 1
        self.doc = self._docs[index] if index < len(self._docs) else inf
        return self._scores[index - 1]


def _max_score(
    posting_lists: Sequence[Postings], k: int, to_beat: int
) -> list[tuple[int, int]]:
    """Run MaxScore: draw candidates from the essential lists and only probe the non-essential ones.

    A document that appears only in non-essential lists cannot beat the k-th highest score.
    """
    posting_lists = sorted(posting_lists, key=lambda postings: postings.bound)
    cum_bounds = accumulate(postings.bound for postings in posting_lists)
    essential = [
        (_PostingCursor(postings), bound)
        for postings, bound in zip(posting_lists, cum_bounds, strict=True)
    ]
    non_essential: list[tuple[_PostingCursor, int]] = []
    top_k: list[tuple[int, int]] = []

    while True:
        while essential and essential[0][1] <= to_beat:
            non_essential.insert(0, essential.pop(0))
        doc = min([cursor.doc for cursor, _ in essential], default=inf)
        if doc == inf:
            return [
                (-negated_doc, score)
                for score, negated_doc in sorted(top_k, reverse=True)
            ]

        score = 0
        for cursor, _ in essential:
            if cursor.doc == doc:
                score += cursor.step()
        for cursor, bound in non_essential:
            if score + bound <= to_beat:
                break
            score += cursor.seek(doc)

        if score > to_beat:
            (heappush if len(top_k) < k else heappushpop)(top_k, (score, -doc))
            if len(top_k) == k:
                to_beat = top_k[0][0]
