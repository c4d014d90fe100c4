"""Exact nearest-neighbour search with a geometric near-neighbour access tree (GNAT; Brin, 1995).

Each node selects well-separated entries as *split points* and assigns every remaining entry to the
subtree of its nearest split point. It stores the range of distances between each split point and
each subtree. By the triangle inequality, the amount by which a query's distance to a split point
falls outside that range is a lower bound on its distance to every entry in the subtree.

All distances are integers. Square roots are rounded conservatively, so ranges only widen and lower
bounds only shrink, and a subtree is pruned only if it is strictly farther than the current best
entry. Ties are therefore never pruned, and are resolved using exact squared distances.
"""

import numpy as np

DEGREE = 16
_MAX_DISTANCE = np.iinfo(np.int64).max


def floor_sqrt(squares: np.ndarray) -> np.ndarray:
    """Return the exact floor of the square root for integers up to 2**62."""
    roots = np.sqrt(squares).astype(np.int64)
    roots -= roots * roots > squares
    return roots + ((roots + 1) * (roots + 1) <= squares)


def ceil_sqrt(squares: np.ndarray) -> np.ndarray:
    """Return the exact ceiling of the square root for integers up to 2**62."""
    roots = floor_sqrt(squares)
    return roots + (roots * roots < squares)


def _squared_lengths(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (
        _squared_lengths(points)[:, None]
        + _squared_lengths(others)
        - 2 * (points @ others.T)
    )


class NearestNeighbourSearch:
    """Tracks each query's current nearest ``entry`` and its ``squared`` distance."""

    def __init__(self, queries: np.ndarray, points: np.ndarray):
        self._query_lengths, self._point_lengths = map(
            _squared_lengths, (queries, points)
        )
        # No partial sum of a dot product exceeds the larger squared norm. Below 2**53, float64
        # represents these integers exactly and multiplies several times faster than int64.
        max_sq_norm = max(self._query_lengths.max(initial=0), self._point_lengths.max())
        exact_dtype = np.float64 if max_sq_norm < 2**53 else np.int64
        self._queries = queries.astype(exact_dtype)
        self._points = points.astype(exact_dtype)
        self.entry = np.full(len(queries), _MAX_DISTANCE)
        self.squared = np.full(len(queries), _MAX_DISTANCE)
        self.distances_computed = 0

    def compare(self, query_ids: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Update the given queries' nearest neighbours from ``entries``, which must be ascending.

        Returns the squared distances, with one row per entry.
        """
        dot_products = self._points[entries] @ self._queries.take(query_ids, axis=0).T
        sq_dists = self._point_lengths[entries, None] + self._query_lengths[query_ids]
        sq_dists -= 2 * dot_products.astype(np.int64)
        min_sq_dists = sq_dists.min(axis=0)
        candidates = np.flatnonzero(min_sq_dists <= self.squared[query_ids])
        query_ids = query_ids[candidates]
        min_sq_dists = min_sq_dists[candidates]
        entry = entries[sq_dists[:, candidates].argmin(0)]
        is_better = (min_sq_dists < self.squared[query_ids]) | (
            entry < self.entry[query_ids]
        )
        self.entry[query_ids[is_better]], self.squared[query_ids[is_better]] = (
            entry[is_better],
            min_sq_dists[is_better],
        )
        self.distances_computed += sq_dists.size
        return sq_dists


class _Node:
    def __init__(
        self, members: np.ndarray, points: np.ndarray, sq_dists: np.ndarray, degree: int
    ):
        splits = [members[0]]
        while len(splits) < min(degree, len(members)):
            splits.append(
                members[sq_dists[np.ix_(splits, members)].min(axis=0).argmax()]
            )
        self.splits = np.sort(splits)
        remaining = np.setdiff1d(members, self.splits)
        split_sq_dists = sq_dists[np.ix_(self.splits, remaining)]
        nearest_split = split_sq_dists.argmin(axis=0)
        self.owners = np.unique(nearest_split)
        self.children = [
            _Node(remaining[nearest_split == n], points, sq_dists, degree)
            for n in self.owners
        ]
        self.nearest = [
            floor_sqrt(split_sq_dists[:, nearest_split == n].min(axis=1))
            for n in self.owners
        ]
        self.farthest = [
            ceil_sqrt(split_sq_dists[:, nearest_split == n].max(axis=1))
            for n in self.owners
        ]

    def visit(self, search: NearestNeighbourSearch, query_ids: np.ndarray) -> None:
        """Search this subtree, visiting the nearest split point's child first to improve pruning."""
        sq_dists = search.compare(query_ids, self.splits)
        if not self.children:
            return
        dist_floor = floor_sqrt(sq_dists)
        nearest_split = sq_dists.argmin(axis=0)
        dist_ceil = dist_floor + (dist_floor * dist_floor < sq_dists)
        lower_bounds = [
            np.maximum(
                dist_floor - max_dist[:, None], min_dist[:, None] - dist_ceil
            ).max(axis=0)
            for min_dist, max_dist in zip(self.nearest, self.farthest)
        ]
        for is_first_pass in (True, False):
            for split, child, bound in zip(self.owners, self.children, lower_bounds):
                is_pruned = (bound > 0) & (bound * bound > search.squared[query_ids])
                child_query_ids = query_ids[
                    ((nearest_split == split) == is_first_pass) & ~is_pruned
                ]
                if len(child_query_ids):
                    child.visit(search, child_query_ids)


class Gnat:
    """A GNAT index over one or more integer points. Squared distances must not exceed 2**62."""

    def __init__(self, entries: np.ndarray, degree: int = DEGREE):
        # Deduplicate entries, keeping the first occurrence because ties go to the lowest index.
        unique_indices = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        self._entries = entries
        self._root = _Node(
            unique_indices, entries, _squared_distances(entries, entries), degree
        )

    def nearest(self, queries: np.ndarray) -> NearestNeighbourSearch:
        """Find each query's nearest entry, breaking ties by lowest index."""
        search = NearestNeighbourSearch(queries, self._entries)
        self._root.visit(search, np.arange(len(queries)))
        return search
