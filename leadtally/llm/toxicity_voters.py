"""Weak voters (labelling functions) for toxicity.

Each voter fires or abstains. Voters may be noisy, since the label model estimates their accuracy.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from leadtally.errors import InputError
from leadtally.llm.batches import to_list_array, chunked_udf, lengths_to_offsets
from leadtally.llm.terms import STEM_LENGTHS, document_terms

# Common abusive words in English, German, French and Spanish, by category.
LEXICONS = {
    "stupidity": "cretin dumb dummkopf estúpido fool idiot idiota imbecile imbécile moron stupid".split(),
    "contempt": "abschaum basura disgusting loser minable ordure pathetic scum trash vermin worthless".split(),
    "profanity": "arschloch asshole bastard bitch cabrón connard fuck fucking merde mierda scheiße shit".split(),
    "violence": "erschießen lynch matarte murder slaughter strangle tuer".split(),
}

# Phrases and spelling patterns associated with abuse, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a piece of|an? (?:total|complete|utter))\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|halt die klappe|ta gueule|vete al diablo)\b",
    "threat": r"(?i)\b(?:kill|hurt|destroy|beat|hate) (?:you|yourself)\b",
    "masked_word": r"(?i)\b[a-z][*#@$]{2,4}[a-z]{1,3}\b",
    "shouting": r"[A-Z]{3,}!* [A-Z]{3,}!{2,}",
}

STRONG_LEXICONS = 3


@dataclass(frozen=True)
class Voters:
    """Named lexicons and regex patterns. A voter fires if the text contains one of its terms or matches its pattern."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    def __post_init__(self) -> None:
        if not any(self.lexicons.values()) or not self.patterns:
            raise InputError("there must be a lexicon and a pattern")

    @property
    def names(self) -> list[str]:
        """The voter names in index order."""
        return [*self.lexicons, *self.patterns]

    def with_mined_lexicons(self, mined_terms: Mapping[str, bool]) -> "Voters":
        """Add lexicons mined from labelled texts, split by kind and strength so that each is weighted separately."""
        mined_lexicons = defaultdict(list)
        for term, is_strong in mined_terms.items():
            bucket = crc32(term[: STEM_LENGTHS[0]].encode()) % STRONG_LEXICONS
            kind = "stems" if term.endswith("*") else "words"
            mined_lexicons[
                f"strong_{kind}_{bucket}" if is_strong else f"weak_{kind}"
            ].append(term)
        return Voters({**self.lexicons, **mined_lexicons}, self.patterns)

    def votes(self, text: Column | str) -> Column:
        """Return the ascending indices of the voters that fire on the full text. No voter fires on null text."""
        term_to_voters: dict[str, list[int]] = defaultdict(list)
        for voter_idx, terms in enumerate(self.lexicons.values()):
            for term in terms:
                term_to_voters[term].append(voter_idx)
        vocabulary = pa.array(list(term_to_voters))
        voter_lists = pa.array(list(term_to_voters.values()))
        patterns = dict(enumerate(self.patterns.values(), start=len(self.lexicons)))
        n_voters = len(self.names)

        def compute_votes(texts: pa.Array) -> pa.Array:
            fired = np.zeros((len(texts), n_voters), bool)
            doc_indices, term_indices, _, _ = document_terms(texts, vocabulary)
            matched_voters = voter_lists.take(term_indices)
            fired[
                doc_indices[matched_voters.value_parent_indices()],
                matched_voters.flatten(),
            ] = True
            for voter_idx, pattern in patterns.items():
                fired[:, voter_idx] = pc.match_substring_regex(
                    texts, pattern
                ).fill_null(False)
            return to_list_array(
                fired.nonzero()[1].astype(np.int32),
                lengths_to_offsets(fired.sum(axis=1)),
            )

        return chunked_udf(compute_votes, "array<int>")(text)
