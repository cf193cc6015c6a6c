"""Suffix arrays and longest previous factors (Crochemore and Ilie, 2008), computed within a single task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def sort_suffixes(
    data: bytes, starts: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at `starts` by their first `prefix_length` bytes. Each must be at least that long.

    Return the suffix array, as indices into `starts`, and the longest common prefix (LCP) length of each suffix
    with its predecessor.
    """
    prefixes = sliding_window_view(np.frombuffer(data, np.uint8), prefix_length)[starts]
    sort_keys = pa.Array.from_buffers(
        pa.binary(prefix_length), len(starts), [None, pa.py_buffer(prefixes)]
    )
    suffix_array = pc.sort_indices(sort_keys).to_numpy().astype(np.int64)
    prefixes = prefixes.take(suffix_array, axis=0)
    mismatch_mask = np.ones((len(starts), prefix_length + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatch_mask[1:, :prefix_length])
    return suffix_array, mismatch_mask.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return each sorted suffix's longest match length with a suffix at a smaller position, or 0 if below `min_length`.

    `lcp` holds each suffix's longest common prefix length with its predecessor. The best earlier match is always
    the nearest suffix on either side, in sorted order, that has a smaller position.
    """
    lcp = np.where(lcp >= min_length, lcp, 0)
    previous_lcp = _match_with_previous_smaller(positions, lcp)
    next_lcp = _match_with_previous_smaller(
        positions[::-1], np.append(lcp[1:], 0)[::-1]
    )[::-1]
    return np.maximum(previous_lcp, next_lcp)


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the minimum LCP between each suffix and its previous smaller position, using vectorized pointer jumping."""
    previous_indices = np.arange(-1, len(positions) - 1)
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths)
    while (
        active := active[
            (match_lengths[active] > 0)
            & (positions[previous_indices[active]] > positions[active])
        ]
    ).size:
        skipped = previous_indices[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        previous_indices[active] = previous_indices[skipped]
    return match_lengths
