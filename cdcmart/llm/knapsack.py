"""Choose how many documents of each length to select to fill a budget."""

import numpy as np

# Minimum amount of the budget reserved for the exact solver.
EXACT_BUDGET = 1 << 14


def fit_budget(
    lengths: list[int], counts: list[int], budget: int, seed: int = 0
) -> list[int]:
    """Return how many of the `counts` documents of each positive length to select for a total close to `budget`.

    The same fraction of every length is selected first, which preserves the length distribution.
    `solve_bounded_knapsack` fills the remaining budget.
    """
    total = sum(length * count for length, count in zip(lengths, counts))
    proportional_budget = min(total, max(0, budget - max([EXACT_BUDGET, *lengths])))
    selected_counts, carry = [0] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        carry += proportional_budget * counts[i] * lengths[i]
        selected_counts[i] = min(counts[i], carry // (total * lengths[i]))
        carry -= selected_counts[i] * total * lengths[i]
    remaining = budget - sum(
        length * count for length, count in zip(lengths, selected_counts)
    )
    extra_counts = solve_bounded_knapsack(
        lengths,
        [count - selected for count, selected in zip(counts, selected_counts)],
        remaining,
        seed,
    )
    return [selected + extra for selected, extra in zip(selected_counts, extra_counts)]


def solve_bounded_knapsack(
    lengths: list[int], counts: list[int], budget: int, seed: int = 0
) -> list[int]:
    """Return the count of each length that gives the sum closest to `budget`, preferring the smaller sum on ties.

    Reachable sums are tracked in an integer bitset. Counts are split into bundles of 1, 2, 4 and so on, which are
    processed in a seeded random order. The first bundle to reach each sum is recorded for backtracking.
    """
    max_sum = budget + min(budget, max(lengths, default=0))
    bundles = []
    for i, (length, count) in enumerate(zip(lengths, counts)):
        remaining, size = min(count, max_sum // length), 1
        while remaining:
            bundles.append((i, min(size, remaining)))
            remaining = remaining - min(size, remaining)
            size = size * 2

    reachable = 1
    backpointers = np.zeros(max_sum + 1, np.int32)
    for bundle_index in np.random.default_rng(seed).permutation(len(bundles)):
        if reachable >> budget & 1:
            break
        i, size = bundles[bundle_index]
        newly_reachable = (
            reachable << size * lengths[i] & ~reachable & (2 << max_sum) - 1
        )
        backpointers[_get_set_bit_indices(newly_reachable)] = bundle_index
        reachable |= newly_reachable

    sums = _get_set_bit_indices(reachable)
    selected_counts = [0] * len(lengths)
    total = sums[np.abs(sums - budget).argmin()]
    while total:
        i, size = bundles[backpointers[total]]
        selected_counts[i] += size
        total -= size * lengths[i]
    return selected_counts


def _get_set_bit_indices(bitset: int) -> np.ndarray:
    packed = np.frombuffer(
        bitset.to_bytes(bitset.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))
