"""Shingle sets and k-wise prefix-filter signatures for set similarity joins.

The signatures follow Wang et al., "Local Similarity Search for Unstructured Text" (2016).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlens.llm.arrays import counts_to_offsets, run_offsets
from eventlens.llm.texts import WORDS, TextBatch, ngram_hashes

# Document frequency limits for indexing shingles singly or in pairs; the rest use triples.
MAX_SETS_FOR_SINGLES = 16
MAX_SETS_FOR_PAIRS = 1024


def shingle_sets(column: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets."""
    texts = TextBatch(pc.ascii_lower(column))
    words = texts.tokens(WORDS)
    word_counts = np.diff(words.offsets)
    # Pad short, non-empty texts so that they produce one shingle.
    padding = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    padded_hashes = np.insert(
        texts.hashes(words), np.repeat(words.offsets[1:], padding), 0
    )
    shingles, _, text_indices = ngram_hashes(
        padded_hashes, counts_to_offsets(word_counts + padding), shingle_size
    )
    offsets = run_offsets(text_indices).tolist()
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    unique_indices = run_offsets(shingles, text_indices)[:-1]
    return shingles[unique_indices], np.searchsorted(
        text_indices[unique_indices], np.arange(len(column) + 1)
    )


@dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity of `above / below`. Sizes may be scalars, arrays or columns."""

    above: int
    below: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError(f"a similarity must lie in (0, 1], not {similarity}")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def is_met(self, overlap, size, other_size):
        return overlap * (self.above + self.below) >= (size + other_size) * self.above

    def slack(self, size):
        """Return the maximum number of a set's elements that can be missing from a similar set."""
        return size * (self.below - self.above) // self.below


def prefix_signatures(
    tokens: Sequence[int], doc_freqs: Sequence[int], size: int, threshold: Threshold
) -> Iterator[tuple[int, int]]:
    """Yield the signatures of a set with `size` elements; similar sets share at least one.

    `tokens` are the elements that also occur in other sets, sorted by document frequency
    (`doc_freqs`) and then by value. Each frequency class is hash-partitioned into cells, and a
    signature combines k tokens from one cell of class k. The first k - 1 tokens in a cell produce no
    combination, so the prefix is extended by that many. The cell count grows with the larger set of
    a pair, which keeps the number of combinations linear in the set size. A set is indexed once for
    each power-of-two size band that the larger set can fall in.

    Each signature is paired with an upper bound on the overlap with any set that shares no earlier
    signature.
    """
    max_missing = threshold.slack(size)
    max_candidate_size = size * threshold.below // threshold.above
    for size_band in range(size.bit_length(), max_candidate_size.bit_length() + 1):
        num_cells = _cell_count(2 ** (size_band - 1), threshold)
        cells = defaultdict(list)
        num_missing = size - len(tokens)
        for token, doc_freq in zip(tokens, doc_freqs):
            if num_missing > max_missing:
                break
            if doc_freq <= MAX_SETS_FOR_SINGLES or not num_cells:
                num_extra_tokens, cell = 0, []
            else:
                num_extra_tokens = 1 if doc_freq <= MAX_SETS_FOR_PAIRS else 2
                cell = cells[num_extra_tokens, token % num_cells]
            for combination in combinations(cell, num_extra_tokens):
                yield hash((size_band, token, *combination)), size - num_missing
            num_missing += len(cell) >= num_extra_tokens
            cell.append(token)


def _cell_count(size: int, threshold: Threshold) -> int:
    """Return a cell count low enough that similar sets must share a combination in some cell."""
    max_missing = threshold.slack(size)
    return min(1 + max_missing, (size - max_missing - 1) // 3)
