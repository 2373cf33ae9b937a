"""Batched Burkhard-Keller trees (BK-trees) over 64-bit fingerprints.

A node has at most one child for each Hamming distance, and that child's entire subtree is at that distance from
the node. By the triangle inequality, a query at distance ``d`` from a node can only match in the subtrees
for ``d - radius`` to ``d + radius``. All trees in a batch are concatenated in flat arrays and processed together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from placelink.llm.arrays import concat_ranges

_NUM_DISTANCES = 65

# Maximum node visits per step, which bounds memory usage during a search.
_STEP_VISITS = 1 << 16


def build_trees(fingerprints: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return each node's parent index, given the root index of its tree. A root is its own parent."""
    parents = roots.copy()
    pending = np.flatnonzero(parents != np.arange(len(parents)))
    while pending.size:
        _, first_index, inverse = np.unique(
            _edge_keys(fingerprints, parents, pending),
            return_index=True,
            return_inverse=True,
        )
        children = pending[first_index][inverse]
        should_descend = children != pending
        pending = pending[should_descend]
        parents[pending] = children[should_descend]
    return parents


def search(
    fingerprints: np.ndarray,
    parents: np.ndarray,
    queries: np.ndarray,
    roots: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query indices and the nodes within ``radius`` of them. Each query starts at its own root."""
    children = np.flatnonzero(parents != np.arange(len(parents)))
    edges = _edge_keys(fingerprints, parents, children)
    order = np.argsort(edges)
    edges, children = edges[order], children[order]

    stack = [(np.arange(len(queries)), roots)]
    while stack:
        query_indices, nodes = stack.pop()
        if len(query_indices) > _STEP_VISITS:
            stack.append((query_indices[_STEP_VISITS:], nodes[_STEP_VISITS:]))
            query_indices = query_indices[:_STEP_VISITS]
            nodes = nodes[:_STEP_VISITS]
        distances = hamming(queries[query_indices], fingerprints[nodes])
        yield query_indices[distances <= radius], nodes[distances <= radius]

        low = np.searchsorted(
            edges, nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
        )
        high = np.searchsorted(
            edges,
            nodes * _NUM_DISTANCES + np.minimum(distances + radius + 1, _NUM_DISTANCES),
        )
        if (high > low).any():
            stack.append(
                (
                    np.repeat(query_indices, high - low),
                    children[concat_ranges(low, high - low)],
                )
            )


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance (number of differing bits)."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _edge_keys(
    fingerprints: np.ndarray, parents: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Encode each node's parent and its distance from that parent as one sortable integer key."""
    return parents[nodes] * _NUM_DISTANCES + hamming(
        fingerprints[nodes], fingerprints[parents[nodes]]
    )
