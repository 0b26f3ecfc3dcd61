"""A grouping genetic algorithm for bin packing (Falkenauer, 1996), run per island between island-model migrations.

A packing is an array mapping each item to its bin, and each gene is a whole bin. Items are sorted by descending size.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

DISSOLVED_BINS = 4
INJECTED_BINS = 3


@dataclass(frozen=True)
class Island:
    """The item sizes, bin capacity and random number generator of one island."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the load of each bin, ignoring unassigned items (bin -1)."""
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then uneven loads, as a nearly empty bin is easiest to eliminate."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population from bin-by-bin packings plus best-fit decreasing, so no result is worse."""
        return [
            self.best_fit(np.full(len(self.sizes), -1)),
            *(self._bin_by_bin() for _ in range(count - 1)),
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the top ``size`` distinct packings, best first."""
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(generations):
            parents = list(by_cost.values())
            for receiver in parents:
                child = self.crossover(
                    receiver, parents[self.random.integers(len(parents))]
                )
                by_cost[self.cost(child)] = child
            by_cost = {cost: by_cost[cost] for cost in sorted(by_cost)[:size]}
        return [by_cost[cost] for cost in sorted(by_cost)]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject the fullest donor bins containing items from the receiver's underfilled bins, then repair the child.

        Underfilled bins and any bins that duplicate an injected item are removed. Their remaining items are
        reinserted using best fit.
        """
        loads = self.fills(receiver)
        underfilled_bins = np.argsort(
            (loads - self.capacity) * self.random.random(len(loads)) ** 4
        )[:DISSOLVED_BINS]
        is_removed = np.zeros(len(loads), bool)
        is_removed[underfilled_bins] = True

        candidate_bins = np.unique(donor[is_removed[receiver]])
        donor_loads = self.fills(donor)
        load_order = np.argsort(
            -donor_loads[candidate_bins] - self.random.random(len(candidate_bins))
        )
        injected_bins = candidate_bins[
            load_order[: self.random.integers(1, INJECTED_BINS + 1)]
        ]
        donor_bin_map = np.full(len(donor_loads), -1)
        donor_bin_map[injected_bins] = np.arange(len(injected_bins))
        child = donor_bin_map[donor]

        is_removed[receiver[child >= 0]] = True
        receiver_bin_map = len(injected_bins) + np.cumsum(~is_removed) - 1
        return self.best_fit(
            np.where(is_removed[receiver], child, receiver_bin_map[receiver])
        )

    def best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Place each unassigned item, largest first, in the tightest bin that fits, opening a new bin if needed."""
        free_space = self.capacity - self.fills(packing)
        unassigned = np.flatnonzero(packing < 0)
        usable_bins = np.flatnonzero(
            free_space >= self.sizes[unassigned].min(initial=self.capacity)
        )
        open_bins = sorted(zip(free_space[usable_bins].tolist(), usable_bins.tolist()))
        num_bins = len(free_space)
        for item, size in zip(unassigned.tolist(), self.sizes[unassigned].tolist()):
            index = bisect_left(open_bins, (size, 0))
            if index < len(open_bins):
                remaining, target_bin = open_bins.pop(index)
            else:
                remaining = self.capacity
                target_bin = num_bins
                num_bins = num_bins + 1
            packing[item] = target_bin
            if remaining > size:
                insort(open_bins, (remaining - size, target_bin))
        return packing

    def _bin_by_bin(self) -> np.ndarray:
        """Start each bin with the largest remaining item, then fill it exactly with one or two more if possible."""
        counts = np.bincount(self.sizes, minlength=self.capacity + 1)
        end_offsets = np.cumsum(counts[::-1])[::-1].tolist()
        is_available, counts = counts > 0, counts.tolist()
        available_sizes = np.flatnonzero(is_available).tolist()
        draws = self.random.random(len(self.sizes)).tolist()
        packing = np.empty(len(self.sizes), np.int64)
        current_bin = -1
        free_space = 0
        for draw in draws:
            if free_space < available_sizes[0]:
                current_bin = current_bin + 1
                free_space = self.capacity
            size = available_sizes[bisect_left(available_sizes, free_space + 1) - 1]
            if size < free_space < self.capacity:
                pair_sizes = (
                    is_available[: free_space + 1] & is_available[free_space::-1]
                ).nonzero()[0]
                size = (
                    int(pair_sizes[int(draw * len(pair_sizes))])
                    if len(pair_sizes)
                    else size
                )
            packing[end_offsets[size] - counts[size]] = current_bin
            free_space -= size
            counts[size] -= 1
            if not counts[size]:
                is_available[size] = False
                available_sizes.remove(size)
        return packing
