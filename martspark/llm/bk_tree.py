"""Vectorized construction and search of Burkhard-Keller (BK) trees over 64-bit fingerprints.

Each child is keyed by its Hamming distance to its parent, and every node in its subtree has that
same distance to the parent. A query at distance d from the parent can therefore only have matches
within radius r under edges d - r to d + r. Each node's edges are stored as a 64-bit mask, so a
popcount locates those children without a search. To fit the mask, distances 63 and 64 share a bit.

The nodes of all trees are stored in one flat array, delimited by ``offsets``, with each root first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from martspark.llm.arrays import sizes_to_offsets, concat_ranges

# Maximum (query, node) pairs per traversal batch; each can expand to 2 * radius + 1 more.
_TRAVERSAL_BATCH_SIZE = 2**16
_N_EDGES = 64
_LOWER_EDGE_MASKS = np.array([2**edge - 1 for edge in range(_N_EDGES + 1)], np.uint64)


def build_trees(fingerprints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each node's parent index, relative to its tree. A root is its own parent."""
    roots = np.repeat(offsets[:-1], np.diff(offsets)).astype(np.int64)
    parents = roots.copy()
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    while len(pending):
        keys = _edge_keys(fingerprints, pending, parents[pending])
        _, first_idx, edge_idx = np.unique(keys, return_index=True, return_inverse=True)
        # The first node on each edge becomes the child; the rest descend into its subtree.
        new_parents = pending[first_idx][edge_idx]
        pending, new_parents = (
            pending[pending != new_parents],
            new_parents[pending != new_parents],
        )
        parents[pending] = new_parents
    return parents - roots


class BKForest:
    """A searchable set of BK-trees, defined by the ``parents`` array from ``build_trees``."""

    def __init__(
        self, fingerprints: np.ndarray, offsets: np.ndarray, parents: np.ndarray
    ) -> None:
        self._fingerprints = fingerprints
        self._roots = offsets[:-1].astype(np.int64)
        parents = parents + np.repeat(self._roots, np.diff(offsets))
        children = np.flatnonzero(parents != np.arange(len(parents)))
        keys = _edge_keys(fingerprints, children, parents[children])
        self._children = children[np.argsort(keys)]
        self._first_child = sizes_to_offsets(
            np.bincount(parents[children], minlength=len(parents))
        )
        self._edges = np.zeros(len(parents), np.uint64)
        np.add.at(
            self._edges, parents[children], 1 << (keys % _N_EDGES).astype(np.uint64)
        )

    def within(
        self, radii: int | np.ndarray, fingerprints: np.ndarray, tree_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each query's tree and yield matching (query, node) indices in bounded batches.

        ``radii`` is the maximum Hamming distance, either per query or a scalar for all queries.
        """
        radii = np.broadcast_to(radii, len(tree_ids))
        stack = [(np.arange(len(tree_ids)), self._roots[tree_ids])]
        while stack:
            queries, nodes = stack.pop()
            radius = radii[queries]
            diff_bits = fingerprints[queries] ^ self._fingerprints[nodes]
            distances = np.bitwise_count(diff_bits).astype(np.int64)
            matches = np.flatnonzero(distances <= radius)
            yield queries[matches], nodes[matches]

            edges = self._edges[nodes]
            below_range = edges & _LOWER_EDGE_MASKS[:-1].take(
                distances - radius, mode="clip"
            )
            in_range = (
                edges
                & ~below_range
                & _LOWER_EDGE_MASKS.take(distances + radius + 1, mode="clip")
            )
            active = np.flatnonzero(in_range != 0)
            child_starts = self._first_child[nodes[active]] + np.bitwise_count(
                below_range[active]
            )
            counts = np.bitwise_count(in_range[active]).astype(np.int64)
            queries = np.repeat(queries[active], counts)
            nodes = self._children[concat_ranges(child_starts, counts)]
            for start in range(0, len(queries), _TRAVERSAL_BATCH_SIZE):
                batch = slice(start, start + _TRAVERSAL_BATCH_SIZE)
                stack.append((queries[batch], nodes[batch]))


def _edge_keys(
    fingerprints: np.ndarray, children: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    distances = np.bitwise_count(fingerprints[children] ^ fingerprints[parents])
    return parents * _N_EDGES + np.minimum(distances, _N_EDGES - 1)
