"""Cutting stock solver for packing pieces of given lengths into the fewest sequences (Gilmore and Gomory 1961).

A pattern is a multiset of lengths that fits in one sequence. A linear program (LP) chooses how often to use each
pattern, and a knapsack subproblem generates new patterns from its dual prices. The LP has one constraint per length,
so its size depends on the sequence length rather than the corpus size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

Pattern = tuple[int, ...]

# Column generation stops when the LP is provably within this relative gap of its optimum, or when it tails off:
# PATTERNS_PER_CHECK new patterns improve the objective by less than this fraction, or by less than one sequence.
OPTIMALITY_GAP = 5e-5
PATTERNS_PER_CHECK = 200
_TOLERANCE = 1e-9
_DEMAND_NOISE = 1e-6


@dataclass(frozen=True)
class CuttingPlan:
    """Patterns and usage counts that cover the histogram exactly, with a lower bound on the number of sequences."""

    uses: list[tuple[Pattern, int]]
    lower_bound: float

    @property
    def n_sequences(self) -> int:
        return sum(n_uses for _, n_uses in self.uses)


class _Knapsack:
    """Unbounded knapsack solved for every capacity by dynamic programming. ``prices`` is indexed by length."""

    def __init__(self, prices: np.ndarray):
        self._prices = np.maximum(prices, 0)
        self.worth = np.zeros(len(prices))
        self._last = [0] * len(prices)
        for capacity in range(1, len(prices)):
            values = self._prices[capacity:0:-1] + self.worth[:capacity]
            remainder = int(values.argmax())
            self.worth[capacity], self._last[capacity] = (
                values[remainder],
                capacity - remainder,
            )

    def filling(self, capacity: int) -> Iterator[int]:
        while capacity:
            length = self._last[capacity]
            capacity -= length
            if self._prices[length] > 0:
                yield length


def _first_fit(demand: np.ndarray) -> Iterator[tuple[Pattern, float]]:
    """Cover ``demand``, indexed by length, using first-fit decreasing.

    Integer demand yields integer usage counts. Fractional demand yields one pattern per length, each exhausting it.
    """
    demand, is_integer = demand.copy(), demand.dtype.kind == "i"
    has_demand = demand > 0
    while has_demand.any():
        counts = np.zeros(len(demand), np.int64)
        remaining = len(demand) - 1
        while len(
            candidates := np.flatnonzero(
                has_demand[: remaining + 1] & (counts[: remaining + 1] == 0)
            )
        ):
            length = candidates[-1]
            counts[length] = (
                min(remaining // length, demand[length])
                if is_integer
                else remaining // length
            )
            remaining -= counts[length] * length
        lengths = np.flatnonzero(counts)
        max_uses = (
            demand[lengths] // counts[lengths]
            if is_integer
            else demand[lengths] / counts[lengths]
        )
        demand -= max_uses.min() * counts
        has_demand[
            lengths[demand[lengths] == 0] if is_integer else lengths[max_uses.argmin()]
        ] = False
        yield tuple(np.repeat(lengths, counts[lengths]).tolist()), max_uses.min().item()


class _MasterProblem:
    """Minimise total pattern usage subject to meeting demand exactly, using the revised simplex method."""

    def __init__(self, demand: np.ndarray):
        self.lengths = np.flatnonzero(demand)
        self._row_of = np.cumsum(demand > 0) - 1
        # Perturb the demand to avoid stalling on degenerate pivots. Rounding down removes the perturbation.
        noise = np.random.default_rng(0).uniform(0.5, 1, len(demand)) * _DEMAND_NOISE
        self.demand = demand + noise * (demand > 0)
        patterns, uses = zip(*_first_fit(self.demand))
        self.patterns = list(patterns)
        self.uses = np.array(uses)
        basis = np.array(
            [
                np.bincount(self._rows(pattern), minlength=len(uses))
                for pattern in patterns
            ]
        ).T
        self._inverse = np.linalg.inv(basis)
        self.prices = np.zeros(len(demand))
        self.prices[self.lengths] = self._inverse.sum(axis=0)

    def _rows(self, pattern: Pattern) -> np.ndarray:
        return self._row_of[list(pattern)]

    def offer(self, pattern: Pattern) -> bool:
        """Pivot the pattern into the basis if its reduced cost is negative, and return whether it entered."""
        gain = self.prices[list(pattern)].sum() - 1
        if gain <= _TOLERANCE:
            return False
        direction = self._inverse[:, self._rows(pattern)].sum(axis=1)
        positive_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = positive_rows[
            (self.uses[positive_rows] / direction[positive_rows]).argmin()
        ]
        step = self.uses[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE)
        self._inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        self.uses = np.maximum(self.uses - step * direction, 0)
        self._inverse[leaving], self.uses[leaving], self.patterns[leaving] = (
            pivot_row,
            step,
            pattern,
        )
        self.prices[self.lengths] -= gain * pivot_row
        return True


def _generate_columns(master: _MasterProblem, capacity: int) -> float:
    """Run column generation on the master problem and return the best lower bound found."""
    lower_bound = master.demand @ np.arange(capacity + 1) / capacity
    previous_objective = master.uses.sum()
    n_entered = 0
    while master.uses.sum() > lower_bound * (1 + OPTIMALITY_GAP):
        knapsack = _Knapsack(master.prices)
        lower_bound = max(
            lower_bound, master.demand @ master.prices / knapsack.worth[capacity]
        )
        # Reuse one knapsack table to price the best pattern containing each length.
        pattern_values = (
            master.prices[master.lengths] + knapsack.worth[capacity - master.lengths]
        )
        candidates = master.lengths[np.argsort(-pattern_values, kind="stable")][
            :PATTERNS_PER_CHECK
        ].tolist()
        n_new = sum(
            master.offer((length, *knapsack.filling(capacity - length)))
            for length in candidates
        )
        if not n_new:
            break
        n_entered += n_new
        if n_entered >= PATTERNS_PER_CHECK:
            if previous_objective - master.uses.sum() < max(
                1, OPTIMALITY_GAP * previous_objective
            ):
                break
            previous_objective = master.uses.sum()
            n_entered = 0
    return lower_bound


def solve_cutting_stock(histogram: Mapping[int, int], capacity: int) -> CuttingPlan:
    """Build a cutting plan for ``histogram[length]`` pieces of each length from 1 to ``capacity``.

    The LP solution is rounded down. Residual demand, less than one use per pattern, is packed by first-fit decreasing.
    """
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"Pieces must have 1 to {capacity} tokens")
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    if not demand.any():
        return CuttingPlan([], 0.0)

    master = _MasterProblem(demand)
    lower_bound = _generate_columns(master, capacity)
    uses = []
    for pattern, n_uses in zip(master.patterns, master.uses):
        lengths, counts = np.unique(pattern, return_counts=True)
        if n_uses := min(int(n_uses), int((demand[lengths] // counts).min())):
            demand[lengths] -= n_uses * counts
            uses.append((pattern, n_uses))
    return CuttingPlan([*uses, *_first_fit(demand)], float(lower_bound))


def plan_with_splits(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> tuple[CuttingPlan, dict[int, Pattern]]:
    """Return a low-padding plan and a mapping from each length that must be split to its part lengths.

    Packing alone cannot avoid padding if, for example, all pieces are just over half the capacity. While the padding
    ratio exceeds ``max_padding``, the longest unaligned length in each underfilled pattern is split. Its first part
    has an aligned length: 1/2, 1/4, 1/8 and so on of the capacity. Aligned lengths fill sequences exactly if the
    capacity is a power of two; otherwise some extra padding may remain.
    """
    if not 0 <= max_padding < 1:
        raise ValueError("max_padding must be at least 0 and below 1")
    min_fill = (1 - max_padding) * capacity
    max_sequences = math.ceil(
        sum(length * n for length, n in histogram.items()) / min_fill
    )
    aligned_lengths = {capacity >> shift for shift in range(capacity.bit_length())}
    demand = Counter(histogram)
    splits = {length: (length,) for length in histogram}
    while (plan := solve_cutting_stock(+demand, capacity)).n_sequences > max_sequences:
        split_candidates = (
            set(pattern) - aligned_lengths
            for pattern, _ in plan.uses
            if sum(pattern) < min_fill
        )
        if not (
            lengths_to_split := {
                max(lengths) for lengths in split_candidates if lengths
            }
        ):
            break
        for length, (*fixed_parts, remainder) in splits.items():
            if remainder in lengths_to_split:
                head = max(size for size in aligned_lengths if size < remainder)
                splits[length] = (*fixed_parts, head, remainder - head)
                for part, delta in ((remainder, -1), (head, 1), (remainder - head, 1)):
                    demand[part] += delta * histogram[length]
    return plan, {length: parts for length, parts in splits.items() if len(parts) > 1}
