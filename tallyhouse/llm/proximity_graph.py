"""Build and search a flat proximity graph over one block of unit vectors, using robust pruning.

Based on the Vamana index (Subramanya et al., 2019), vectorized over a block's points or queries.
A graph is a matrix with one row of neighbour indices per point, padded with ``NO_NEIGHBOUR``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np

from tallyhouse.llm.arrays import concat_ranges

NO_NEIGHBOUR = -1
_NUM_MEDOIDS = 8
_POINTS_PER_BATCH = 512
# An edge between near-duplicates (cosine above _NEAR_COPY) doesn't help a query whose distance
# from them is more than _FAR_OFF times the edge's length.
_NEAR_COPY, _FAR_OFF = 0.9, 3


@dataclass(frozen=True)
class GraphSettings:
    """Vamana parameters: maximum out-degree, search beam width and pruning distance factor."""

    degree: int = 16
    beam: int = 24
    alpha: float = 1.2


def _iter_batch_slices(n_points: int) -> Iterator[slice]:
    return (
        slice(start, start + _POINTS_PER_BATCH)
        for start in range(0, n_points, _POINTS_PER_BATCH)
    )


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Find medoids of several well-separated regions, so one dense region can't trap all searches."""
    seeds = [int(np.argmax(vectors @ vectors.sum(axis=0)))]
    while len(seeds) < _NUM_MEDOIDS:
        seeds.append(int(np.argmin((vectors @ vectors[seeds].T).max(axis=1))))
    is_in_region = (
        np.argmax(vectors @ vectors[seeds].T, axis=1)
        == np.arange(_NUM_MEDOIDS)[:, None]
    )
    centrality = (is_in_region @ vectors) @ vectors.T
    return np.unique(np.argmax(np.where(is_in_region, centrality, -np.inf), axis=1))


def padded(sources: np.ndarray, targets: np.ndarray, n_points: int) -> np.ndarray:
    """Build a padded neighbour matrix with ``n_points`` rows from edges sorted by source."""
    degrees = np.bincount(sources, minlength=n_points)
    graph = np.full((n_points, max(degrees.max(), 1)), NO_NEIGHBOUR)
    graph[sources, concat_ranges(0, degrees)] = targets
    return graph


def _compute_similarities(
    queries: np.ndarray, vectors: np.ndarray, points: np.ndarray
) -> np.ndarray:
    scores = np.full(points.shape, -np.inf, np.float32)
    query, column = np.nonzero(points != NO_NEIGHBOUR)
    scores[query, column] = np.einsum(
        "ij,ij->i", queries[query], vectors[points[query, column]]
    )
    return scores


def _select_top_k(
    scores: np.ndarray, k: int, *aligned_arrays: np.ndarray
) -> list[np.ndarray]:
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return [
        np.take_along_axis(array, order, axis=1) for array in (scores, *aligned_arrays)
    ]


def _beam_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    useful_from: np.ndarray,
    entries: np.ndarray,
    queries: np.ndarray,
    beam: int,
) -> np.ndarray:
    points = np.full((len(queries), max(beam, len(entries))), NO_NEIGHBOUR)
    points[:, : len(entries)] = entries
    is_seen = np.zeros((len(queries), len(vectors) + 1), bool)
    is_seen[:, [*entries, NO_NEIGHBOUR]] = True
    scores, points = _select_top_k(
        _compute_similarities(queries, vectors, points), beam, points
    )
    is_open = points != NO_NEIGHBOUR
    while len(active := np.flatnonzero(is_open.any(axis=1))):
        best = is_open[active].argmax(axis=1)
        is_open[active, best] = False
        neighbours = graph[points[active, best]]
        should_follow = scores[active, best, None] >= useful_from[points[active, best]]
        neighbours = np.where(
            should_follow & ~is_seen[active[:, None], neighbours],
            neighbours,
            NO_NEIGHBOUR,
        )
        is_seen[active[:, None], neighbours] = True
        scores[active], points[active], is_open[active] = _select_top_k(
            np.hstack(
                [
                    scores[active],
                    _compute_similarities(queries[active], vectors, neighbours),
                ]
            ),
            beam,
            np.hstack([points[active], neighbours]),
            np.hstack([is_open[active], neighbours != NO_NEIGHBOUR]),
        )
    return points


def greedy_search(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return each query's ``beam`` approximate nearest neighbours, searching from the medoids.

    Distant queries skip edges within near-duplicate clusters, which would otherwise fill the beam.
    """
    edge_scores = _compute_similarities(vectors, vectors, graph)
    thresholds = np.where(
        edge_scores > _NEAR_COPY, 1 - _FAR_OFF**2 * (1 - edge_scores), -np.inf
    )
    search = partial(
        _beam_search,
        vectors,
        graph,
        np.minimum(thresholds, _NEAR_COPY),
        find_medoids(vectors),
    )
    return np.vstack(
        [search(queries[batch], beam) for batch in _iter_batch_slices(len(queries))]
    )


def robust_prune(
    vectors: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Select up to ``degree`` of each point's nearest candidates as its neighbours.

    A candidate is pruned if it is ``alpha`` times closer to a selected neighbour than to the point.
    """
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = NO_NEIGHBOUR
    candidates[candidates == np.arange(len(vectors))[:, None]] = NO_NEIGHBOUR
    pruned = []
    for batch in _iter_batch_slices(len(vectors)):
        scores = _compute_similarities(vectors[batch], vectors, candidates[batch])
        scores, points = _select_top_k(scores, 3 * degree, candidates[batch])
        pairwise_scores = vectors[points] @ vectors[points].transpose(0, 2, 1)
        # Squared distance is 2 - 2 cos. The epsilon stops equal points from occluding each other.
        occludes = alpha**2 * (1 - pairwise_scores) + 1e-6 < (1 - scores)[:, None, :]
        is_selected = points != NO_NEIGHBOUR
        for nearer in range(points.shape[1] - 1):
            farther = slice(nearer + 1, None)
            is_selected[:, farther] &= ~(
                is_selected[:, nearer, None] & occludes[:, nearer, farther]
            )
        _, neighbours = _select_top_k(
            is_selected.astype(np.int8),
            degree,
            np.where(is_selected, points, NO_NEIGHBOUR),
        )
        pruned.append(neighbours)
    return np.vstack(pruned)


def _nearest_incoming(vectors: np.ndarray, graph: np.ndarray, k: int) -> np.ndarray:
    source, column = np.nonzero(graph != NO_NEIGHBOUR)
    target = graph[source, column]
    scores = _compute_similarities(vectors, vectors, graph)[source, column]
    order = np.lexsort((-scores, target))
    return padded(target[order], source[order], len(vectors))[:, :k]


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Refine a random graph twice: search for each point, prune, add reverse edges, prune again."""
    n_points, degree = len(vectors), settings.degree
    strides = np.random.default_rng(0).permutation(n_points)[:degree]
    graph = (np.arange(n_points)[:, None] + strides) % n_points
    for alpha in (1.0, settings.alpha):
        candidates = greedy_search(vectors, graph, vectors, settings.beam)
        graph = robust_prune(vectors, np.hstack([graph, candidates]), degree, alpha)
        incoming = _nearest_incoming(vectors, graph, degree)
        graph = robust_prune(vectors, np.hstack([graph, incoming]), degree, alpha)
    return graph


def expand_range(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Run a range search from each query's ``seeds`` and return a mask of the points reached.

    The search is breadth-first and treats edges as undirected. It visits only points whose
    similarity to the query is at least ``threshold``, and stops when it finds no new ones.
    """
    adjacency = np.zeros((len(vectors), len(vectors) + 1), bool)
    adjacency[np.arange(len(vectors))[:, None], graph] = True
    adjacency = adjacency[:, :NO_NEIGHBOUR] | adjacency[:, :NO_NEIGHBOUR].T
    reached = np.zeros((len(queries), len(vectors)), bool)
    for batch in _iter_batch_slices(len(queries)):
        query, column = np.nonzero(
            _compute_similarities(queries[batch], vectors, seeds[batch]) >= threshold
        )
        reached[batch][query, seeds[batch][query, column]] = True
        frontier = reached[batch].copy()
        while len(active := np.flatnonzero(frontier.any(axis=1))):
            sources = np.flatnonzero(frontier.any(axis=0))
            targets = np.flatnonzero(adjacency[sources].any(axis=0))
            active_frontier = frontier[np.ix_(active, sources)].astype(np.float32)
            next_frontier = (
                active_frontier @ adjacency[np.ix_(sources, targets)].astype(np.float32)
                > 0
            )
            next_frontier &= queries[batch][active] @ vectors[targets].T >= threshold
            frontier[:] = False
            frontier[np.ix_(active, targets)] = next_frontier
            frontier &= ~reached[batch]
            reached[batch] |= frontier
    return reached
