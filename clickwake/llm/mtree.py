"""An M-tree index over the integer vectors of one task, based on Ciaccia, Patella and Zezula, 1997.

The inner product is not a metric, so each vector is augmented with one coordinate that brings its norm up to the
maximum norm. A query has zero in that coordinate, so its squared distance to a vector is a constant minus twice their
inner product.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, inf, sqrt

import numpy as np

# Distances have rounding error, so every bound is relaxed by this fraction of the tree's scale. Scores are exact.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Page:
    """A tree node. Leaf entries are indexed vectors; internal entries route to a child page.

    ``targets`` holds vector ids or page numbers, ``radii`` each entry's covering radius, and ``parent_distances`` each
    entry's distance from the parent routing entry.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


@dataclass(frozen=True)
class MTree:
    """An M-tree: its pages, root first, and the squared radius of the sphere on which the augmented vectors lie."""

    pages: Sequence[Page]
    sphere: int

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> tuple[list[tuple[int, int]], int]:
        """Return the top ``k`` ``(id, score)`` pairs and the number of inner products computed.

        Pages are visited best-first, by the lower bound on their distance. Score ties go to the smaller id.
        """
        squared_norm_sum = float(self.sphere) + float(query @ query)
        slack = _TOLERANCE * (1 + sqrt(squared_norm_sum))
        dimensions = self.pages[0].vectors.shape[1]
        query = np.pad(query[:dimensions], (0, max(0, dimensions - len(query))))
        top_k: list[tuple[int, int]] = []
        search_radius, num_products = inf, 0
        frontier = [(0.0, 0, 0.0)]
        while frontier and frontier[0][0] <= search_radius:
            _, page_number, parent_distance = heapq.heappop(frontier)
            page = self.pages[page_number]
            # Prune entries by the triangle inequality, using only precomputed distances.
            entries = (
                np.abs(page.parent_distances - parent_distance) - page.radii
                <= search_radius
            ).nonzero()[0]
            scores = page.vectors[entries] @ query
            num_products += len(entries)
            if page.is_leaf:
                candidate_mask = (
                    scores >= -top_k[-1][0] if len(top_k) == k else slice(None)
                )
                candidates = zip(
                    scores[candidate_mask].tolist(),
                    page.targets[entries[candidate_mask]].tolist(),
                    strict=True,
                )
                top_k = sorted(
                    top_k
                    + [
                        (-score, vector_id)
                        for score, vector_id in candidates
                        if vector_id != excluded_id
                    ]
                )[:k]
                search_radius = (
                    sqrt(max(0.0, squared_norm_sum + 2.0 * top_k[-1][0])) + slack
                    if len(top_k) == k
                    else inf
                )
            else:
                distances = np.sqrt(np.maximum(0.0, squared_norm_sum - 2.0 * scores))
                lower_bounds = (distances - page.radii[entries]).tolist()
                for child in zip(
                    lower_bounds,
                    page.targets[entries].tolist(),
                    distances.tolist(),
                    strict=True,
                ):
                    heapq.heappush(frontier, child)
        return [
            (vector_id, -negated_score) for negated_score, vector_id in top_k
        ], num_products


def bulk_load(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> MTree:
    """Build a tree top-down by sampling routing vectors (pivots) and assigning each vector to the nearest one."""
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    max_squared_norm = int(squared_norms.max())
    augmented = np.column_stack((vectors, np.sqrt(max_squared_norm - squared_norms)))
    rng = np.random.default_rng(0)
    pages: list[Page] = []
    page_specs = [(np.arange(len(ids)), np.zeros(len(ids)))]
    while len(pages) < len(page_specs):
        members, parent_distances = page_specs[len(pages)]
        if len(members) <= page_size:
            pages.append(
                Page(
                    True,
                    ids[members],
                    vectors[members],
                    np.zeros(len(members)),
                    parent_distances,
                )
            )
            continue
        pivots, groups = _partition_points(
            augmented[members], min(page_size, ceil(2 * len(members) / page_size)), rng
        )
        child_specs = [
            (
                members[group],
                np.linalg.norm(
                    augmented[members[group]] - augmented[members[pivot]], axis=1
                ),
            )
            for pivot, group in zip(pivots, groups, strict=True)
        ]
        children = len(page_specs) + np.arange(len(child_specs))
        radii = np.array([distances.max() for _, distances in child_specs])
        pages.append(
            Page(
                False,
                children,
                vectors[members[pivots]],
                radii,
                parent_distances[pivots],
            )
        )
        page_specs += child_specs
    return MTree(pages, max_squared_norm)


def _partition_points(
    points: np.ndarray, num_groups: int, rng: np.random.Generator
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return sampled pivots and their groups. On a sphere, the nearest pivot has the largest inner product."""
    pivots = rng.choice(len(points), num_groups, replace=False)
    assignments = (points @ points[pivots].T).argmax(axis=1)
    non_empty_groups = np.unique(assignments)
    if len(non_empty_groups) > 1:
        return pivots[non_empty_groups], [
            np.flatnonzero(assignments == group_id) for group_id in non_empty_groups
        ]
    # Duplicate vectors cannot be separated by distance, so split them evenly.
    groups = np.array_split(np.arange(len(points)), num_groups)
    return np.array([group[0] for group in groups]), groups
