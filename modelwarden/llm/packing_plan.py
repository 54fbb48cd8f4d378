"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), computed on a histogram of item lengths.

1. Sort the large items, split them into groups of equal cardinality, and round each up to its group's maximum length.
2. Solve a linear program (LP) over these few sizes to get the number of bins for each bin configuration.
3. Replace the rounded items with actual items. Unpack any bin that then has room for another large item.
4. Pack the small items and the few remaining large items into existing or new bins using best-fit decreasing.

Identical bins are processed as one group, so time and memory depend on the capacity but not on the item counts.
"""

from typing import NamedTuple

import numpy as np

# The LP solver stops once its solution is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 1e-4
_TOLERANCE = 1e-9


class BinGroup(NamedTuple):
    """A group of `bins` identical bins, each holding items of the given `lengths`."""

    lengths: tuple[int, ...]
    bins: int


def plan_packing(
    counts: dict[int, int], capacity: int, groups: int, small_fraction: float
) -> list[BinGroup]:
    """Pack `counts[length]` items of each length. Items up to `small_fraction` of the capacity count as small."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    least_large = int(small_fraction * capacity) + 1
    bin_groups = _fill_slots(
        [capacity], remaining[capacity], remaining, capacity, capacity
    )

    sizes, demand = compute_linear_groups(remaining, least_large, groups)
    for configuration, num_bins in _solve_configuration_lp(sizes, demand, capacity):
        bin_groups += _fill_slots(
            np.repeat(sizes, configuration).tolist(),
            num_bins,
            remaining,
            least_large,
            capacity,
        )
    for group in bin_groups:
        if capacity - sum(group.lengths) >= least_large:
            np.add.at(remaining, list(group.lengths), group.bins)
    return best_fit_decreasing(
        [group for group in bin_groups if capacity - sum(group.lengths) < least_large],
        remaining.tolist(),
        capacity,
    )


def compute_linear_groups(
    counts: np.ndarray, least_large: int, groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rounded sizes in descending order and the number of items rounded to each size."""
    cumulative_counts = np.cumsum(counts[::-1])
    num_items = counts[least_large:].sum()
    group_starts = np.arange(0, num_items, max(-(-num_items // groups), 1))
    reversed_indices, group_indices = np.unique(
        np.searchsorted(cumulative_counts, group_starts, side="right"),
        return_index=True,
    )
    return len(counts) - 1 - reversed_indices, np.diff(
        group_starts[group_indices], append=num_items
    )


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Minimize the bins needed to cover the demand, returning (items per size, bin count rounded down) pairs.

    Uses the revised simplex method with knapsack-based column generation (Gilmore and Gomory, 1961).
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Equal-sized groups make the LP degenerate. Perturb each demand by a different small amount to avoid cycling.
    solution = basis_inv @ (
        demand + np.random.default_rng(0).uniform(1e-3, 1e-2, len(sizes))
    )
    lower_bound = demand @ sizes / capacity
    while True:
        prices = basis_inv.sum(axis=0)
        columns = _find_max_price_configurations(sizes, prices, capacity)
        lower_bound = max(lower_bound, prices @ demand / (columns @ prices).max())
        if prices @ demand <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        while (values := columns @ prices).max() > 1 + OPTIMALITY_GAP / 2:
            entering = columns[values.argmax()]
            nonzero = np.flatnonzero(entering)
            direction = basis_inv[:, nonzero] @ entering[nonzero]
            leaving = np.where(
                direction > _TOLERANCE,
                solution / np.maximum(direction, _TOLERANCE),
                np.inf,
            ).argmin()
            step = solution[leaving] / direction[leaving]
            pivot = basis_inv[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE)
            solution[affected_rows] -= step * direction[affected_rows]
            basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot)
            basis[leaving], solution[leaving], basis_inv[leaving] = (
                entering,
                step,
                pivot,
            )
            prices -= (values.max() - 1) * pivot
    return [
        (configuration, int(num_bins))
        for configuration, num_bins in zip(basis, solution)
        if num_bins >= 1
    ]


def _find_max_price_configurations(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-priced configuration that contains an item of that size."""
    best_price = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    # Capacities that differ by less than the minimum size are independent, so compute them in one batch.
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        residual = capacities[:, None] - sizes
        candidates = np.where(residual >= 0, best_price[residual] + prices, 0)
        best_price[capacities] = candidates.max(axis=1).clip(0)
        last_item[capacities] = np.where(
            best_price[capacities] > 0, candidates.argmax(axis=1), -1
        )

    columns = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[capacities] >= 0)):
        size_indices = last_item[capacities[unfilled]]
        columns[unfilled, size_indices] += 1
        capacities[unfilled] -= sizes[size_indices]
    return columns


def _fill_slots(
    slots: list[int],
    num_bins: int,
    remaining: np.ndarray,
    least_large: int,
    capacity: int,
) -> list[BinGroup]:
    """Fill each slot with the longest large item that fits it plus the bin's slack. Updates `remaining` in place."""
    bin_groups = [BinGroup((), int(num_bins))]
    for slot in range(len(slots)):
        next_groups = []
        for lengths, open_bins in bin_groups:
            free_space = capacity - sum(lengths) - sum(slots[slot + 1 :])
            while open_bins and len(
                candidates := np.flatnonzero(remaining[least_large : free_space + 1])
            ):
                length = least_large + int(candidates[-1])
                num_assigned = min(open_bins, int(remaining[length]))
                next_groups.append(BinGroup((*lengths, length), num_assigned))
                remaining[length] -= num_assigned
                open_bins -= num_assigned
            next_groups.append(BinGroup(lengths, open_bins))
        bin_groups = [group for group in next_groups if group.bins]
    return [group for group in bin_groups if group.lengths]


def best_fit_decreasing(
    bin_groups: list[BinGroup], counts: list[int], capacity: int
) -> list[BinGroup]:
    """Pack `counts[length]` items of each length, longest first, each into the fullest bin that can hold it."""
    by_free_space = [[] for _ in range(capacity + 1)]
    for group in bin_groups:
        by_free_space[capacity - sum(group.lengths)].append(group)
    by_free_space[capacity].append(BinGroup((), sum(counts)))
    for length, count in reversed(list(enumerate(counts))):
        while count:
            free_space = next(
                free_space
                for free_space in range(length, capacity + 1)
                if by_free_space[free_space]
            )
            group = by_free_space[free_space].pop()
            items_per_bin = min(free_space // length, count)
            num_bins = min(group.bins, count // items_per_bin)
            if num_bins < group.bins:
                by_free_space[free_space].append(
                    BinGroup(group.lengths, group.bins - num_bins)
                )
            by_free_space[free_space - items_per_bin * length].append(
                BinGroup(group.lengths + (length,) * items_per_bin, num_bins)
            )
            count -= items_per_bin * num_bins
    return [group for bucket in by_free_space[:capacity] for group in bucket]
