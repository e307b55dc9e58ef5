"""Group the positions in a block by common prefix using the Burrows-Wheeler transform (BWT).

Follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on
the Burrows-Wheeler transform" (2013), but stops at the requested prefix length. The block is
treated as cyclic, so no sentinel is needed.
"""

import numpy as np

from forecourt.llm.arrays import parent_row_indices, concat_ranges, run_bounds


def prefix_classes(block: np.ndarray, length: int) -> np.ndarray:
    """Assign each position a class id, shared by positions with the same ``length``-byte prefix."""
    suffixes = suffix_array(block, length)
    lcp = lcp_array(block[suffixes - 1], length)
    classes = np.empty(len(block), np.int64)
    classes[suffixes] = np.cumsum(lcp < length) - 1
    return classes


def suffix_array(block: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions sorted by at least their first ``depth`` bytes.

    Each pass sorts on a key that packs as many consecutive ranks from the previous pass as fit in
    64 bits.
    """
    rank = block.astype(np.uint64)
    rank_bits = 8
    span = 1
    while True:
        n_ranks = min(64 // rank_bits, -(-depth // span))
        key = rank.copy()
        for step in range(1, n_ranks):
            key <<= rank_bits
            key |= np.roll(rank, -step * span)
        order, span = np.argsort(key), span * n_ranks
        if span >= depth:
            return order
        run_lengths = np.diff(run_bounds(key[order]))
        rank[order], rank_bits = (
            parent_row_indices(run_lengths),
            len(run_lengths).bit_length(),
        )


def lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) array from the BWT, capping values at ``limit``.

    Suffixes with a common prefix form an interval of the suffix array. Intervals are extended
    backwards, breadth-first, by each preceding byte. An interval for a prefix of n + 1 bytes that
    ends at an unvisited boundary sets the LCP there to n. Only those intervals are extended again.
    """
    n = len(bwt)
    lf_mapping = np.empty(n, np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(n)
    lcp = np.full(n + 1, limit, np.min_scalar_type(limit))
    lcp[[0, n]] = 0
    starts, ends = np.array([0]), np.array([n])
    for prefix_length in range(limit):
        if not len(starts):
            break
        rows = concat_ranges(starts, ends - starts)
        preceding = bwt[rows]
        sort_order = np.argsort(preceding, kind="stable")
        bounds = run_bounds(
            preceding[sort_order], parent_row_indices(ends - starts)[sort_order]
        )
        starts = lf_mapping[rows[sort_order[bounds[:-1]]]]
        ends = starts + np.diff(bounds)
        is_unvisited = lcp[ends] == limit
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        lcp[ends] = prefix_length
    return lcp[:n]
