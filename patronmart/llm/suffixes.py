"""Find all occurrences of a vocabulary in a text by binary search in the text's suffix array.

Texts and patterns are arrays of positive symbols. Zero separates texts and pads patterns.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from patronmart.llm.arrays import concat_ranges

# Big-endian, so that bytewise comparison matches numeric order.
_SYMBOL_DTYPE = np.dtype(">u4")


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first `depth` symbols."""
    ranks, prefix_length = (
        np.cumsum(np.bincount(symbols) > 0)[symbols] * (symbols > 0),
        1,
    )
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = min(63 // rank_bits, -(-depth // prefix_length))
        keys = np.zeros(len(ranks), np.int64)
        for shifted_ranks in (ranks[n * prefix_length :] for n in range(ranks_per_key)):
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return np.argsort(keys)
        distinct, ranks = np.unique(keys, return_inverse=True)
        ranks += distinct[0] > 0


def find_occurrences(
    symbols: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and `patterns` row index of every match in `symbols`."""
    width = patterns.shape[1]
    suffixes = build_suffix_array(symbols, width)
    windows = sliding_window_view(
        np.pad(symbols, (0, width)).astype(_SYMBOL_DTYPE), width
    )

    def to_byte_strings(rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows, _SYMBOL_DTYPE).view(
            f"S{width * _SYMBOL_DTYPE.itemsize}"
        )[:, 0]

    def count_suffixes(compare: np.ufunc, keys: np.ndarray) -> np.ndarray:
        keys, counts = to_byte_strings(keys), np.zeros(len(keys), np.int64)
        for bit in reversed(range(len(suffixes).bit_length())):
            probes = np.minimum(counts + (1 << bit), len(suffixes))
            counts = np.where(
                compare(to_byte_strings(windows[suffixes[probes - 1]]), keys),
                probes,
                counts,
            )
        return counts

    lower_bounds = count_suffixes(np.less, patterns)
    # Most patterns have no match, so skip the upper-bound search for them.
    candidates = windows[suffixes[np.minimum(lower_bounds, len(suffixes) - 1)]]
    matched_rows = np.flatnonzero(
        ((candidates == patterns) | (patterns == 0)).all(axis=1)
    )
    upper_keys = np.where(
        patterns[matched_rows] > 0, patterns[matched_rows], np.uint32(0xFFFFFFFF)
    )
    match_counts = (
        count_suffixes(np.less_equal, upper_keys) - lower_bounds[matched_rows]
    )
    return suffixes[concat_ranges(lower_bounds[matched_rows], match_counts)], np.repeat(
        matched_rows, match_counts
    )
