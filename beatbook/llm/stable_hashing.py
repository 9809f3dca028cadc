"""Multi-probe p-stable locality-sensitive hashing (LSH) for maximum inner product search.

Each hash function quantises a Gaussian projection into equal-width slots, and a bucket combines one
slot from each of a table's hash functions (Datar et al., 2004). A query also probes the buckets
that differ from its own by one slot in some hashes, most likely first (Lv et al., "Multi-probe
LSH", 2007). An extra coordinate maps all vectors onto the unit sphere, where maximising the inner
product is equivalent to minimising the distance.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cache

import numpy as np


@dataclass(frozen=True)
class ProbeConfig:
    """LSH index parameters and the number of buckets a query probes in each table."""

    tables: int = 16
    hashes: int = 10
    width: float = 2.5
    probes: int = 8
    seed: int = 0


@cache
def perturbations(hashes: int, probes: int) -> np.ndarray:
    """Return the `probes` most likely sets of slot boundaries to cross, as rows of a 0/1 matrix.

    Boundaries are indexed from nearest to farthest, so the two boundaries of a hash have mirrored
    indices. A set's probability decreases with the sum of its squared distances, which are
    approximated by their expected values.
    """
    rank = np.arange(1, hashes + 1)
    near_costs = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
    costs = np.concatenate([near_costs, (1 - rank / (hashes + 1) + near_costs)[::-1]])
    last_index = 2 * hashes - 1
    probe_sets, heap = [()], [(costs[0], (0,))]
    while heap and len(probe_sets) < probes:
        _, boundaries = heapq.heappop(heap)
        if not any(last_index - boundary in boundaries for boundary in boundaries):
            probe_sets.append(boundaries)
        if boundaries[-1] < last_index:
            for prefix in (boundaries[:-1], boundaries):
                successor = (*prefix, boundaries[-1] + 1)
                heapq.heappush(heap, (costs[list(successor)].sum(), successor))
    return np.array(
        [np.isin(range(last_index + 1), boundaries) for boundaries in probe_sets], float
    )


def to_unit_vector(vector: np.ndarray) -> np.ndarray:
    """Normalise a non-zero vector to unit length, even if its squared values would overflow."""
    scaled = vector / np.abs(vector).max()
    return scaled / np.linalg.norm(scaled)


class LshIndex:
    """LSH index over `vectors`, whose norms must not exceed `radius`."""

    def __init__(
        self, vectors: np.ndarray, radius: float, probing: ProbeConfig
    ) -> None:
        self._probing, self._size = probing, len(vectors)
        rng = np.random.default_rng(probing.seed)
        shape = (probing.tables, probing.hashes)
        self._directions = (
            rng.normal(size=(vectors.shape[1] + 1, *shape)) / probing.width
        )
        self._shifts = rng.uniform(size=shape)
        # A bucket's address is a random linear combination of its slots. Address collisions only
        # add extra candidates.
        self._addresses = 2**15
        self._steps = rng.integers(self._addresses, size=shape)
        self._table_starts = self._addresses * np.arange(probing.tables)

        scaled = vectors / radius
        extra_coords = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        slots = np.floor(self._project(np.column_stack([scaled, extra_coords]))).astype(
            np.int64
        )
        addresses = self._locate((slots * self._steps).sum(axis=2))
        self._members = (addresses.argsort() // probing.tables).astype(np.int32)
        counts = np.bincount(addresses, minlength=self._addresses * probing.tables)
        self._bounds = np.append(0, counts.cumsum()).astype(np.int32)

    def _project(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self._directions, axes=1) + self._shifts

    def _locate(self, bucket_hashes: np.ndarray) -> np.ndarray:
        return (bucket_hashes % self._addresses + self._table_starts).ravel()

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Return the sorted indices of all vectors in the buckets probed for a non-zero `query`."""
        projection = self._project(np.append(to_unit_vector(query), 0))
        slots = np.floor(projection)
        distances = np.hstack([projection - slots, slots + 1 - projection])
        deltas = np.take_along_axis(
            np.hstack([-self._steps, self._steps]), distances.argsort(), 1
        )
        probe_deltas = (
            perturbations(self._probing.hashes, self._probing.probes) @ deltas.T
        )
        addresses = self._locate(
            (probe_deltas + (slots * self._steps).sum(axis=1)).astype(np.int64)
        )

        ends = self._bounds[addresses + 1]
        counts = ends - self._bounds[addresses]
        member_indices = np.repeat(ends - counts.cumsum(), counts) + np.arange(
            counts.sum()
        )
        is_candidate = np.zeros(self._size, bool)
        is_candidate[self._members[member_indices]] = True
        return np.flatnonzero(is_candidate)
