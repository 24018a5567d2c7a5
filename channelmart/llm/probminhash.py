"""Weighted shingle sets, their probability Jaccard similarity, and ProbMinHash signatures (Ertl, 2020).

Probability Jaccard (Moulton and Jiang, 2018) compares the distributions defined by the weights. With equal weights it
reduces to the standard Jaccard index. It equals the probability that two signatures match in a given register.
"""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from channelmart.llm import ragged
from channelmart.llm.words import GOLDEN_GAMMA, TokenizedTexts, mix64

_ARRIVALS_PER_ROUND = 1 << 16

WeightedSet = tuple[np.ndarray, np.ndarray]


class WeightedSets(NamedTuple):
    """The sorted, distinct shingle ``hashes`` of each text, with probability ``masses`` that sum to 1 per text."""

    hashes: np.ndarray
    masses: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Self:
        """Build shingle sets weighted by sublinear term frequency, ``1 + ln(n)``, so repeats cannot dominate."""
        words = TokenizedTexts.in_any_script(texts)
        shingle_starts = words.shingle_starts(shingle_size)
        hashes = words.shingles(shingle_size)[shingle_starts]
        bounds = np.searchsorted(shingle_starts, words.bounds)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[bounds] = True
        run_bounds = np.flatnonzero(is_run_start)
        weights = 1 + np.log(np.diff(run_bounds))
        bounds = np.searchsorted(run_bounds, bounds)
        return cls(
            hashes[run_bounds[:-1]],
            weights / np.repeat(ragged.sums(weights, bounds), np.diff(bounds)),
            bounds,
        )

    @classmethod
    def joined(cls, parts: list[Self]) -> Self:
        hashes, masses, sizes = zip(
            *((part.hashes, part.masses, part.sizes) for part in parts), strict=True
        )
        return cls(
            np.concatenate(hashes),
            np.concatenate(masses),
            ragged.sizes_to_bounds(np.concatenate(sizes)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def least_masses(self) -> np.ndarray:
        """The minimum shingle mass of each set. The value is undefined for empty sets."""
        return np.minimum.reduceat(np.append(self.masses, 1), self.bounds[:-1])

    def one(self, index: int) -> WeightedSet:
        span = slice(self.bounds[index], self.bounds[index + 1])
        return self.hashes[span], self.masses[span]


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Compute the sum over shared elements ``i`` of ``1 / sum over all j of max(x[j] / x[i], y[j] / y[i])``.

    With the shared elements sorted by ``x / y``, the maximum is the ``y`` term up to ``i`` and the ``x`` term after it.
    """
    if not len(left[0]) or not len(right[0]):
        return 0.0
    positions = np.searchsorted(right[0][:-1], left[0])
    is_shared = right[0][positions] == left[0]
    x = left[1][is_shared]
    y = right[1][positions[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(np.sum(1 / ((1 - x.cumsum()) / x + (1 - y.sum() + y.cumsum()) / y)))


def signatures(sets: WeightedSets, n_registers: int) -> np.ndarray:
    """Compute each set's signature: the hash of the earliest-arriving element per register, or zeros for an empty set.

    An element's arrivals form a Poisson process whose rate is its mass, and each arrival goes to a random register. The
    process is seeded by the element's hash, so the draws are the same in every set. An element is pruned once its
    arrival time reaches the largest per-register minimum in its set, which for long texts usually takes one arrival.
    """
    min_times = np.full((len(sets.sizes), n_registers), np.inf)
    register_hashes = np.zeros(min_times.size, np.uint64)
    set_ids = ragged.owners(sets.sizes)
    hashes = sets.hashes
    masses = sets.masses
    last_elapsed, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        # Draw several arrivals per round once only a few elements remain active.
        batch_size = min(max(_ARRIVALS_PER_ROUND // len(hashes), 1), n_drawn // 2 + 1)
        intervals, register_ids = arrivals(
            hashes, np.arange(n_drawn, n_drawn + batch_size), n_registers
        )
        intervals[0] += last_elapsed
        elapsed = intervals.cumsum(axis=0)
        times = elapsed / masses
        flat_indices = set_ids * n_registers + register_ids
        np.minimum.at(min_times.reshape(-1), flat_indices.ravel(), times.ravel())
        is_earliest = times == min_times.take(flat_indices)
        register_hashes[flat_indices[is_earliest]] = np.broadcast_to(
            hashes, flat_indices.shape
        )[is_earliest]
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[set_ids])
        set_ids = set_ids[active]
        hashes = hashes[active]
        masses = masses[active]
        last_elapsed = elapsed[-1][active]
        n_drawn += batch_size
    return register_hashes.reshape(min_times.shape)


def arrivals(
    hashes: np.ndarray, arrival_indices: np.ndarray, n_registers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit-rate exponential inter-arrival time and target register for each arrival index and element."""
    random_bits = mix64(
        hashes + arrival_indices.astype(np.uint64)[:, None] * GOLDEN_GAMMA
    )
    uniform = ((random_bits >> 24).view(np.int64) + 0.5) / (1 << 40)
    return -np.log(uniform), (random_bits & 0xFFFFFF).view(np.int64) * n_registers >> 24


def band_keys(signature_matrix: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of each signature to an LSH bucket key. Register positions are mixed in to distinguish bands."""
    n_signatures, n_registers = signature_matrix.shape
    salted_hashes = mix64(signature_matrix ^ mix64(np.arange(n_registers)))
    return (
        salted_hashes.reshape(n_signatures, n_bands, n_registers // n_bands)
        .sum(axis=2)
        .view(np.int64)
    )
