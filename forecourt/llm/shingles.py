"""Word shingling, MinHash signatures, and signature match thresholds for Jaccard similarity."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    run_bounds,
    splitmix64,
    split_words,
    string_hashes,
    window_hashes,
)
from forecourt.llm.batches import iter_slices

HASHES_PER_STEP = 16

# Shingling uses many times the input size in memory, so process this many bytes at a time.
_SLICE_BYTES = 256 << 10

# Multiply the text-shingle incidence matrix in blocks of this many cells.
_CELLS_PER_PRODUCT = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and error tolerance for near-duplicate search.

    Words are delimited by ASCII whitespace and lowercased. ``tolerance`` bounds both the
    probability that a pair at the threshold shares no LSH band and the posterior probability at
    which a pair is pruned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 160
    tolerance: float = 5e-6

    @cached_property
    def band_width(self) -> int:
        """The largest LSH band width whose false negative rate is within the tolerance."""

        def false_negative_rate(width: int) -> float:
            return (1 - self.threshold**width) ** (self.n_hashes // width)

        widths = range(1, self.n_hashes + 1)
        return max(
            (width for width in widths if false_negative_rate(width) <= self.tolerance),
            default=1,
        )

    @cached_property
    def matches_needed(self) -> dict[int, int]:
        """The minimum match count needed to keep a pair, keyed by the number of hashes compared.

        Under a uniform prior, m matches out of n give the posterior Beta(m + 1, n - m + 1). Its
        mass above the threshold t equals P(Binomial(n + 1, t) <= m).
        """
        t, min_matches = self.threshold, {}
        for n in range(HASHES_PER_STEP, self.n_hashes + 1, HASHES_PER_STEP):
            pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(
                posterior < self.tolerance for posterior in accumulate(pmf)
            )
        return min_matches


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit shingle hashes and per-text offsets. Each text must have at least one word."""
    words, indices, offsets = split_words(pc.utf8_lower(texts))
    n_words = np.diff(offsets)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = string_hashes(words)[indices]
    n_shingles = np.diff(padded_offsets) - width + 1
    hashes = window_hashes(padded, width)[
        concat_ranges(padded_offsets[:-1], n_shingles)
    ]
    return hashes, lengths_to_offsets(n_shingles)


def shingle_sets(texts: pa.Array, config: SimilarityConfig) -> list[np.ndarray]:
    sets = []
    for row_slice in iter_slices(texts, _SLICE_BYTES):
        hashes, offsets = _shingle_hashes(texts[row_slice], config.shingle_words)
        sorted_hashes = (np.sort(hashes[start:end]) for start, end in pairwise(offsets))
        sets += (
            text_hashes[run_bounds(text_hashes)[:-1]] for text_hashes in sorted_hashes
        )
    return sets


def minhash_signatures(texts: pa.Array, config: SimilarityConfig) -> pa.Array:
    """Compute MinHash signatures with each value truncated to 16 bits.

    Collisions from truncation can only delay the pruning of a pair.
    """
    shingles, offsets = _shingle_hashes(texts, config.shingle_words)
    base_hashes = (splitmix64(shingles) >> 32).astype(np.uint32)
    multipliers = (splitmix64(np.arange(config.n_hashes)) >> 32 | 1).astype(np.uint32)
    signatures = np.empty((len(texts), config.n_hashes), np.uint16)
    for i, multiplier in enumerate(multipliers):
        signatures[:, i] = np.minimum.reduceat(base_hashes * multiplier, offsets[:-1])
    return binary_array(signatures.ravel(), np.arange(len(texts) + 1) * config.n_hashes)


def overlap_matrix(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return pairwise intersection sizes of the shingle sets, with set sizes on the diagonal."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    _, shingle_idx, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq > 1
    entry_mask = is_shared[shingle_idx]
    row_idx = parent_row_indices(sizes)[entry_mask]
    col_idx = (np.cumsum(is_shared) - 1)[shingle_idx[entry_mask]]
    overlaps = np.zeros((len(sets), len(sets)))
    n_columns = is_shared.sum()
    block_width = max(_CELLS_PER_PRODUCT // len(sets), 1)
    for block_start in range(0, n_columns, block_width):
        incidence = np.zeros(
            (len(sets), min(block_width, n_columns - block_start)), np.float32
        )
        in_block = (col_idx >= block_start) & (col_idx < block_start + block_width)
        incidence[row_idx[in_block], col_idx[in_block] - block_start] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, sizes)
    return overlaps
