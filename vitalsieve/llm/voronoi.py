"""Voronoi partitioning and the per-region join for the Jaccard similarity join.

Jaccard distance (one minus the similarity) is a metric, and two sets are linked if their distance
is at most ``radius``. A region contains *core* sets assigned to it and *replicas* copied from
other regions. It is responsible for the links that involve at least one core set.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from vitalsieve.llm.batches import index_ranges, lengths_to_offsets

_PIVOTS_PER_SPLIT = 8
_FREQUENT_SHARE = 1 / 16
# Widen replication windows by this much so rounding errors cannot exclude sets on the boundary.
_ROUNDING_TOLERANCE = 1e-9


class SetSpace:
    """A zero-indexed collection of non-empty sets that supports exact Jaccard distances.

    Frequent elements are stored as bitsets, which makes near-duplicates cheap to compare. The
    remaining elements are stored in a sparse list per set.
    """

    def __init__(self, elements: np.ndarray, sizes: np.ndarray, threshold: Fraction):
        _, codes, frequencies = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        is_frequent = frequencies > _FREQUENT_SHARE * len(sizes)
        in_bitset = is_frequent[codes]
        membership = np.zeros((len(sizes), -(-is_frequent.sum() // 64) * 64), bool)
        membership[set_ids[in_bitset], np.cumsum(is_frequent)[codes[in_bitset]] - 1] = (
            True
        )
        self._bits = np.packbits(membership, axis=1).view(np.uint64)

        self._listed = codes[~in_bitset]
        self._lengths = np.bincount(set_ids[~in_bitset], minlength=len(sizes))
        self._offsets = lengths_to_offsets(self._lengths)
        self._marks = np.zeros(len(frequencies), bool)
        self._sizes, self._threshold = sizes, threshold
        self.radius = float(1 - threshold)

    def measure(self, pivot: int, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return member distances to ``pivot`` and a link mask computed in integer arithmetic."""
        pivot_elements = self._listed[self._offsets[pivot] : self._offsets[pivot + 1]]
        lengths = self._lengths[members]
        self._marks[pivot_elements] = True
        in_pivot = self._marks[
            self._listed[index_ranges(self._offsets[members], lengths)]
        ]
        self._marks[pivot_elements] = False
        intersection = np.diff(
            lengths_to_offsets(in_pivot)[lengths_to_offsets(lengths)]
        )
        intersection += np.bitwise_count(self._bits[members] & self._bits[pivot]).sum(
            axis=1, dtype=int
        )
        union = self._sizes[members] + self._sizes[pivot] - intersection
        is_linked = (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )
        return 1 - intersection / union, is_linked

    def spread_pivots(
        self, members: np.ndarray, is_eligible: np.ndarray, max_pivots: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Greedily select eligible members that lie outside each other's cells as pivots.

        Returns the pivots' indices in ``members``, plus a distance row and a link mask per pivot.
        """
        pivots, is_eligible = [], is_eligible.copy()
        while len(pivots) < max_pivots and is_eligible.any():
            pivot_idx = is_eligible.argmax()
            distances, is_linked = self.measure(members[pivot_idx], members)
            pivots.append((pivot_idx, distances, is_linked))
            is_eligible &= distances > _cell_radius(self.radius)
        return tuple(map(np.array, zip(*pivots)))


def split_voronoi_cells(
    distances: np.ndarray, is_core: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Partition a region into cells, yielding a member mask and a core mask for each.

    ``distances`` has one row per pivot. Each core set is assigned to its nearest pivot's cell, or
    to a final outlier cell if no pivot is within the cell radius. By the triangle inequality, a
    neighbour of a core set is at most ``2 * radius`` further from that cell's pivot than from its
    own nearest pivot, and at most ``radius`` beyond the cell radius. Sets in this window are
    replicated into the cell. Core sets are only replicated from later cells into earlier ones.
    """
    min_dist = distances.min(axis=0)
    cell_radius = _cell_radius(radius)
    assigned_cell = np.where(
        min_dist <= cell_radius, distances.argmin(axis=0), len(distances)
    )
    windows = (
        distances
        <= np.minimum(min_dist + 2 * radius, cell_radius + radius) + _ROUNDING_TOLERANCE
    )
    for cell, window in enumerate(
        [*windows, min_dist >= cell_radius - radius - _ROUNDING_TOLERANCE]
    ):
        is_cell_core = is_core & (assigned_cell == cell)
        yield is_cell_core | (
            window & (~is_core | (assigned_cell > cell))
        ), is_cell_core


def find_region_links(
    space: SetSpace, is_core: np.ndarray, labels: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Join a region recursively, yielding each pivot with its neighbours and their distances.

    Pivots are compared against their entire region and then excluded from its cells, which
    guarantees termination. If connected component ``labels`` are given, the search only looks for
    enough links to complete the components, and the labels are merged in place.
    """
    regions = [(np.arange(len(is_core)), is_core)]
    while regions:
        members, is_core = regions.pop()
        if labels is not None:
            is_core = _prune_residents(labels[members], is_core)
        if len(members) < 2 or not is_core.any():
            continue
        pivot_indices, distances, link_masks = space.spread_pivots(
            members, is_core, _PIVOTS_PER_SPLIT
        )
        for pivot_idx, pivot_distances, is_linked in zip(
            pivot_indices, distances, link_masks
        ):
            if labels is not None:
                linked_labels = labels[members[is_linked]]
                labels[np.isin(labels, linked_labels)] = linked_labels.min()
            is_linked[pivot_idx] = False
            yield members[pivot_idx], members[is_linked], pivot_distances[is_linked]

        non_pivots = np.delete(np.arange(len(members)), pivot_indices)
        for in_cell, is_cell_core in split_voronoi_cells(
            distances[:, non_pivots], is_core[non_pivots], space.radius
        ):
            if is_cell_core.any():
                regions.append((members[non_pivots[in_cell]], is_cell_core[in_cell]))


def _cell_radius(radius: float) -> float:
    """Return the maximum distance from a pivot at which a set is assigned to its cell."""
    return 2 * radius


def _prune_residents(labels: np.ndarray, is_core: np.ndarray) -> np.ndarray:
    """Use the sets outside the largest component as the core if that makes the core smaller.

    Any link that merges two components has an endpoint outside the largest one.
    """
    unique_labels, counts = np.unique(labels, return_counts=True)
    outside_largest = labels != unique_labels[counts.argmax()]
    return outside_largest if outside_largest.sum() < is_core.sum() else is_core
