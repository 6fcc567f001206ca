"""Suffix sorting by bucket-pointer refinement.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007). Suffixes are first
bucketed by their leading q-gram, and each gets a pointer to its bucket's position in the suffix array. A bucket whose
suffixes share a ``d``-byte prefix is then sorted by the pointers of the suffixes at offsets ``d`` and ``2 * d``, which
compares that many bytes at once. The pointers are updated to the new sub-buckets and used in the next refinement.

This implementation refines all unresolved buckets in a single sort and stops at a given depth.
"""

import numpy as np

from rosterflow.llm.arrays import get_run_start_indices, mark_run_starts
from rosterflow.llm.texts import Texts, to_uint64_windows

# A 64-bit sort key fits a position and three pointers up to FASTEST_BYTES, or two pointers up to MOST_BYTES.
FASTEST_BYTES, MOST_BYTES = 2**16, 2**21


def build_suffix_array(texts: Texts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array sorted by ``depth``-byte prefix, and a mask of entries that repeat the previous prefix.

    Only positions with at least ``depth`` bytes remaining in their text are included. Ties are broken by position.
    """
    n_bytes = len(texts.data)
    if n_bytes > MOST_BYTES:
        raise ValueError(f"one suffix array takes at most {MOST_BYTES} bytes")
    index_bits = max(n_bytes - 1, 1).bit_length()
    remaining_bytes = np.repeat(texts.offsets[1:], texts.lengths) - np.arange(n_bytes)
    pointers = np.zeros(n_bytes, np.uint64)

    def sort_by_key(
        suffixes: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        entries = np.sort(keys << index_bits | suffixes.view(np.uint64))
        return (entries & (2**index_bits - 1)).view(np.int64), entries >> index_bits

    def refine_buckets(
        suffixes: np.ndarray, keys: np.ndarray, current_depth: int
    ) -> None:
        """Split the buckets by ``keys``, which encode each suffix's first ``current_depth`` bytes, then recurse."""
        suffixes, keys = sort_by_key(suffixes, keys)
        buckets = pointers[suffixes]
        is_run_start = mark_run_starts(keys)
        pointers[suffixes] = buckets + (
            get_run_start_indices(is_run_start)
            - get_run_start_indices(mark_run_starts(buckets))
        ).view(np.uint64)
        if current_depth == depth:
            return
        next_depth = min(depth, current_depth * (64 // index_bits - 1))
        suffixes = suffixes[
            ~(is_run_start & np.roll(is_run_start, -1))
            & (remaining_bytes[suffixes] >= next_depth)
        ]
        keys = pointers[suffixes]
        for offset in range(current_depth, next_depth, current_depth):
            keys = (
                keys << index_bits
                | pointers[min(offset, next_depth - current_depth) :][suffixes]
            )
        refine_buckets(suffixes, keys, next_depth)

    qgram_length = min(depth, (64 - index_bits) // 8)
    starts = np.flatnonzero(remaining_bytes >= qgram_length)
    refine_buckets(
        starts,
        (to_uint64_windows(texts.data, ">") >> 8 * (8 - qgram_length))[starts],
        qgram_length,
    )

    starts = np.flatnonzero(remaining_bytes >= depth)
    suffix_array, buckets = sort_by_key(starts, pointers[starts])
    return suffix_array, ~mark_run_starts(buckets)
