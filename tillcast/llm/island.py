"""Grouping genetic algorithm for bin packing (Falkenauer, 1996), run on one island between migrations.

A packing is an array of each item's bin index. Bins are numbered consecutively from 0.
"""

from bisect import bisect_left, insort

import numpy as np

MAX_INJECTED_BINS = 12
MAX_MUTATED_BINS = 12
# Relative noise applied to the lengths to vary the item placement order in the initial population.
INITIAL_POPULATION_NOISE = 0.03


class Island:
    """Evolves packings of ``lengths``, sorted in descending order, into bins of size ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        self.fewest_possible = self._lower_bound()

    def _lower_bound(self) -> int:
        """Compute the Martello and Toth (1990) bound, which treats free space below a length threshold as wasted."""
        ascending = self._lengths[::-1]
        capacity = self._capacity
        prefix_sums = np.append(0, ascending.cumsum())
        thresholds = np.unique(np.append(0, ascending[2 * ascending <= capacity]))
        start = ascending.searchsorted(thresholds)
        end = ascending.searchsorted(capacity - thresholds, "right")
        bounds = (
            len(ascending)
            - end
            + -(-(prefix_sums[end] - prefix_sums[start]) // capacity)
        )
        return int(max(bounds.max(), (2 * ascending > capacity).sum()))

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._lengths)

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a sort key that prefers fewer bins, then uneven loads, which are closer to emptying a bin."""
        loads = self._fills(packing)
        return len(loads), -float(loads @ loads)

    def best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Remove ``items`` from the packing and reinsert each, in order, into the fullest bin that fits it."""
        is_fixed = np.ones(len(packing), bool)
        is_fixed[items] = False
        repacked = np.empty_like(packing)
        repacked[is_fixed] = (np.bincount(packing[is_fixed]) > 0).cumsum()[
            packing[is_fixed]
        ] - 1
        residuals = self._capacity - np.bincount(
            repacked[is_fixed], self._lengths[is_fixed]
        ).astype(np.int64)
        usable_bins = np.flatnonzero(
            residuals >= self._lengths[items].min(initial=self._capacity)
        )
        open_bins = sorted(zip(residuals[usable_bins].tolist(), usable_bins.tolist()))
        num_bins = len(residuals)
        for item, length in zip(items.tolist(), self._lengths[items].tolist()):
            best_index = bisect_left(open_bins, (length, 0))
            residual, bin_id = (
                open_bins.pop(best_index)
                if best_index < len(open_bins)
                else (self._capacity, num_bins)
            )
            repacked[item], num_bins = bin_id, max(num_bins, bin_id + 1)
            insort(open_bins, (residual - length, bin_id))
        return repacked

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: the best-fit decreasing packing, plus variants from perturbed item orders."""
        placeholder = np.zeros(len(self._lengths), np.int32)
        noisy_lengths = self._lengths * self._random.normal(
            1, INITIAL_POPULATION_NOISE, (count - 1, len(placeholder))
        )
        return [
            self.best_fit(placeholder, order)
            for order in (np.arange(len(placeholder)), *np.argsort(-noisy_lengths))
        ]

    def _some(self, bins: np.ndarray, max_count: int) -> np.ndarray:
        return self._random.permutation(bins)[
            : self._random.integers(1, max_count, endpoint=True)
        ]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove the receiver bins that held their items, and reinsert the rest."""
        loads = self._fills(donor)
        injected = np.isin(
            donor, self._some(np.flatnonzero(loads >= loads.mean()), MAX_INJECTED_BINS)
        )
        displaced = np.isin(receiver, receiver[injected]) & ~injected
        return self.best_fit(
            np.where(injected, donor + receiver.max() + 1, receiver),
            np.flatnonzero(displaced),
        )

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove the emptiest bin and a sample of non-full bins, and reinsert their items in randomized order."""
        loads = self._fills(packing)
        removed_bins = np.append(
            self._some(np.flatnonzero(loads < self._capacity), MAX_MUTATED_BINS),
            loads.argmin(),
        )
        items = np.flatnonzero(np.isin(packing, removed_bins))
        priorities = self._lengths[items] * self._random.uniform(0.5, 1, len(items))
        return self.best_fit(packing, items[np.argsort(-priorities)])

    def _fittest(self, packings: list[np.ndarray], count: int) -> list[np.ndarray]:
        """Return the top ``count`` packings, best first, deduplicated by cost to keep the population diverse."""
        by_cost = {self.cost(packing): packing for packing in packings}
        return [by_cost[cost] for cost in sorted(by_cost)[:count]]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve the population for ``generations``, stopping early if the best packing reaches the lower bound."""
        population = self._fittest(packings, population_size)
        for _ in range(generations):
            parent_pairs = self._random.integers(
                len(population), size=(population_size, 2, 2)
            ).min(axis=2)
            children = [
                self.crossover(population[receiver], population[donor])
                for receiver, donor in parent_pairs
            ]
            population = self._fittest(
                [*population, *children, *map(self.mutate, children)], population_size
            )
            if self.cost(population[0])[0] <= self.fewest_possible:
                break
        return population
