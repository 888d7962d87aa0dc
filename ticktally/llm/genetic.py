"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

Each gene is a whole bin. A *packing* is an array that maps each item to its bin, with items indexed
by decreasing length.
"""

from bisect import bisect_left, insort

import numpy as np

UNASSIGNED = -1

# Maximum number of bins injected from the second parent in crossover, and eliminated in mutation.
INJECTED_BINS = 16
ELIMINATED_BINS = 8

# Sigma of the log-normal noise applied to lengths when ordering items for the initial population.
INITIAL_POPULATION_NOISE = 0.25


class Island:
    """Evolves packings of ``lengths``, which must be sorted in descending order."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths
        self.capacity = capacity
        self.random = rng
        volume_bound = -(-int(lengths.sum()) // capacity)
        self.fewest_bins = max(
            volume_bound, np.count_nonzero(2 * lengths > capacity), 1
        )

    def founders(self, size: int) -> list[np.ndarray]:
        """Initialize the population with best-fit decreasing, plus noisy variants unless optimal."""
        empty_packing = np.full(len(self.lengths), UNASSIGNED, np.int32)
        population = [self._best_fit(empty_packing, np.arange(len(empty_packing)))]
        while len(population) < size and self.cost(population[0])[0] > self.fewest_bins:
            noisy_lengths = self.lengths * self.random.lognormal(
                0, INITIAL_POPULATION_NOISE, len(empty_packing)
            )
            population.append(self._best_fit(empty_packing, np.argsort(-noisy_lengths)))
        return population

    def evolve(
        self, population: list[np.ndarray], num_children: int
    ) -> list[np.ndarray]:
        """Run steady-state, replace-worst evolution and return the population, best first."""
        ranked = sorted(
            ((self.cost(bins), bins) for bins in population), key=lambda entry: entry[0]
        )
        for _ in range(num_children):
            if ranked[0][0][0] == self.fewest_bins:
                break
            # Select each parent by binary tournament.
            first_rank, second_rank = self.random.integers(
                len(ranked), size=(2, 2)
            ).min(axis=1)
            child = self.mutate(
                self.cross(ranked[first_rank][1], ranked[second_rank][1])
            )
            cost = self.cost(child)
            if all(cost != other_cost for other_cost, _ in ranked):
                insort(ranked, (cost, child), key=lambda entry: entry[0])
                ranked.pop()
        return [bins for _, bins in ranked]

    def cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Score by bin count, breaking ties toward uneven loads, which are closer to freeing a bin."""
        loads = self._fills(bins)
        return len(loads), -int(loads @ loads)

    def cross(self, first_parent: np.ndarray, second_parent: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting well-filled bins of the second parent into the first.

        Bins of the first parent that contain an injected item are removed, and their remaining
        items are reinserted by best fit.
        """
        loads = self._fills(second_parent)
        is_multi_item = np.bincount(second_parent) > 1
        if not is_multi_item.any():
            return first_parent
        well_filled = np.flatnonzero(
            is_multi_item & (loads >= np.median(loads[is_multi_item]))
        )
        is_injected = np.isin(second_parent, self._some(well_filled, INJECTED_BINS))
        child = np.where(
            np.isin(first_parent, first_parent[is_injected]), UNASSIGNED, first_parent
        )
        child[is_injected] = second_parent[is_injected] + first_parent.max() + 1
        return self._best_fit(child, np.flatnonzero(child == UNASSIGNED))

    def mutate(self, bins: np.ndarray) -> np.ndarray:
        """Eliminate a few bins, weighted by free space, and reinsert their items in random order."""
        weights = self.capacity + 1 - self._fills(bins)
        eliminated = self._some(
            np.arange(len(weights)), ELIMINATED_BINS, weights / weights.sum()
        )
        partial_bins = np.where(np.isin(bins, eliminated), UNASSIGNED, bins)
        mutant = self._best_fit(
            partial_bins,
            self.random.permutation(np.flatnonzero(partial_bins == UNASSIGNED)),
        )
        return min(mutant, bins, key=self.cost)

    def _some(
        self, bins: np.ndarray, max_count: int, probabilities: np.ndarray | None = None
    ) -> np.ndarray:
        return self.random.choice(
            bins, self.random.integers(max_count) + 1, p=probabilities
        )

    def _fills(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins - UNASSIGNED, self.lengths)[1:].astype(np.int64)

    def _best_fit(self, bins: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Renumber the bins consecutively, then assign each item to the tightest bin it fits."""
        is_used = np.bincount(bins - UNASSIGNED)[1:] > 0
        bins = np.append(np.cumsum(is_used) - 1, UNASSIGNED).astype(np.int32)[bins]
        free_space = self.capacity - self._fills(bins)
        num_bins = len(free_space)
        usable_bins = np.flatnonzero(free_space >= self.lengths[-1])
        # Encode each open bin as one integer (free space * scale + bin id) to sort by free space.
        scale = len(bins)
        open_bins = np.sort(free_space[usable_bins] * scale + usable_bins).tolist()
        assignments = []
        for length in self.lengths[items].tolist():
            index = bisect_left(open_bins, length * scale)
            if index < len(open_bins):
                entry = open_bins.pop(index)
            else:
                entry = self.capacity * scale + num_bins
                num_bins = num_bins + 1
            insort(open_bins, entry - length * scale)
            assignments.append(entry % scale)
        bins[items] = assignments
        return bins
