"""Bin packing of a length histogram by linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Sort large pieces into groups of equal cardinality and round each up to its group's maximum length.
2. Solve a linear program over these few sizes to choose how often to use each sequence configuration.
3. Replace the rounded sizes with the actual lengths, which frees some capacity.
4. Pack the small pieces, and any large ones not covered by whole configurations, by best-fit decreasing.

Step 3 can leave small gaps that few pieces are short enough to fill. Step 4 is therefore also tried after
unpacking the sequences with such a gap, and the plan with fewer sequences is chosen.

Sequences with identical content are run-length encoded, so time and memory depend only on the capacity,
not on the number of pieces: there are at most ``max_groups + 4 * capacity`` runs.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
_PIVOTS_PER_SIZE = 40
_SLIVER_SHARE = 1 / 32


class Placement(NamedTuple):
    """Assignment of same-length pieces ranked ``[first_rank, end_rank)`` to consecutive sequences, from ``offset``."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    """A run of ``sequences`` sequences with the same ``content``, given as ``(length, count)`` pairs."""

    sequences: int
    content: tuple[tuple[int, int], ...]

    def room(self, capacity: int) -> int:
        """Return the remaining capacity of each sequence in the run."""
        return capacity - sum(
            length * per_sequence for length, per_sequence in self.content
        )


def plan_packing(
    histogram: Mapping[int, int], capacity: int, large_share: float, max_groups: int
) -> list[Placement]:
    """Assign every piece to a sequence. Pieces longer than ``large_share`` of the capacity count as large."""
    groups = _build_linear_groups(
        {size: n for size, n in histogram.items() if size > large_share * capacity},
        max_groups,
    )
    sizes = np.array(list(groups), np.int64)
    demands = np.array(
        [sum(count for _, count in members) for members in groups.values()], float
    )
    runs = [
        run
        for configuration, n_sequences in _solve_cutting_stock(sizes, demands, capacity)
        for run in _fill_slots(
            [groups[size] for size in np.repeat(sizes, configuration)], n_sequences
        )
    ]
    without_small_gaps = [
        run for run in runs if not 0 < run.room(capacity) < _SLIVER_SHARE * capacity
    ]
    plans = (
        _pack_best_fit_decreasing(
            initial_runs, _count_unplaced(histogram, initial_runs), capacity
        )
        for initial_runs in (runs, without_small_gaps)
    )
    return list(
        _generate_placements(
            min(plans, key=lambda plan: sum(run.sequences for run in plan))
        )
    )


def _count_unplaced(
    histogram: Mapping[int, int], runs: list[_SequenceRun]
) -> Counter[int]:
    remaining = Counter(histogram)
    for run in runs:
        for length, per_sequence in run.content:
            remaining[length] -= run.sequences * per_sequence
    return +remaining


def _build_linear_groups(
    histogram: Mapping[int, int], max_groups: int
) -> dict[int, deque[list[int]]]:
    """Map each rounded size to the ``[length, count]`` entries rounded up to it, longest first."""
    per_group = -(-sum(histogram.values()) // max_groups)
    groups: dict[int, deque[list[int]]] = defaultdict(deque)
    size = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, per_group
            n_assigned = min(count, free_slots)
            groups[size].append([length, n_assigned])
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return dict(groups)


def _solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return each configuration (piece counts by size) with its number of sequences, rounded down.

    Solves the cutting-stock linear program by column generation (Gilmore and Gomory, 1961).
    Every iteration is feasible, so the iteration limit can only make the packing slightly less tight.
    """
    basis, inverse = np.diag(capacity // sizes), np.diag(1 / (capacity // sizes))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = inverse @ entering
        candidate_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidate_rows[
            np.argmin((inverse[candidate_rows] @ demands) / direction[candidate_rows])
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering
    return [
        (row, int(count + 1e-6))
        for row, count in zip(basis, inverse @ demands)
        if count + 1e-6 >= 1
    ]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem by dynamic programming.

    Capacities are processed in blocks as wide as the smallest size, since each depends only on earlier blocks.
    """
    best_values = np.zeros(2 * capacity + 1)
    step = int(sizes.min())
    best_values[:capacity] = -np.inf
    for space in range(step, capacity + 1, step):
        width = min(step, capacity + 1 - space)
        feasible = np.flatnonzero(sizes < space + width)
        windows = np.lib.stride_tricks.sliding_window_view(best_values, width)
        values = windows[capacity + space - sizes[feasible]] + prices[feasible, None]
        best_values[capacity + space : capacity + space + width] = values.max(
            axis=0, initial=0
        )
    configuration = np.zeros(len(sizes), np.int64)
    space = capacity
    while best_values[capacity + space] > 0:
        best_item = np.argmax(best_values[capacity + space - sizes] + prices)
        configuration[best_item] += 1
        space -= sizes[best_item]
    return configuration


def _fill_slots(
    slots: list[deque[list[int]]], n_sequences: int
) -> Iterator[_SequenceRun]:
    """Fill each slot of ``n_sequences`` sequences from its group, starting a new run whenever a length changes."""
    queues = [_take_pieces(group, n_sequences) for group in slots]
    while queues := [queue for queue in queues if queue]:
        run_length = min(queue[0][1] for queue in queues)
        yield _SequenceRun(
            run_length,
            tuple((_take_pieces(queue, run_length)[0][0], 1) for queue in queues),
        )


def _take_pieces(pieces: deque[list[int]], n_needed: int) -> deque[list[int]]:
    taken: deque[list[int]] = deque()
    while n_needed and pieces:
        length, count = pieces.popleft()
        if count > n_needed:
            pieces.appendleft([length, count - n_needed])
        taken.append([length, min(count, n_needed)])
        n_needed -= taken[-1][1]
    return taken


def _pack_best_fit_decreasing(
    runs: list[_SequenceRun], histogram: Mapping[int, int], capacity: int
) -> list[_SequenceRun]:
    """Put each piece, longest first, into the fullest sequence that has room for it."""
    bins = sorted((run.room(capacity), run) for run in runs)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_fit = bisect_left(bins, (length,))
            free_space, run = (
                bins.pop(best_fit)
                if best_fit < len(bins)
                else (capacity, _SequenceRun(count, ()))
            )
            # A sequence stays the best fit for this length until it has no room for another piece.
            per_sequence = min(free_space // length, count)
            n_filled = min(run.sequences, count // per_sequence)
            insort(
                bins,
                (
                    free_space - length * per_sequence,
                    _SequenceRun(n_filled, (*run.content, (length, per_sequence))),
                ),
            )
            if run.content and n_filled < run.sequences:
                insort(
                    bins,
                    (free_space, _SequenceRun(run.sequences - n_filled, run.content)),
                )
            count -= n_filled * per_sequence
    return [run for _, run in bins]


def _generate_placements(runs: list[_SequenceRun]) -> Iterator[Placement]:
    placed_counts: Counter[int] = Counter()
    sequence_id = 0
    for run in runs:
        offset = 0
        for length, per_sequence in run.content:
            first_rank = placed_counts[length]
            placed_counts[length] += run.sequences * per_sequence
            yield Placement(
                length,
                first_rank,
                placed_counts[length],
                sequence_id,
                per_sequence,
                offset,
            )
            offset += length * per_sequence
        sequence_id += run.sequences
