"""A hierarchical index for Hamming distance search over the fingerprints of one task.

In Gray code order, adjacent fingerprints share many bits. Shared bits are recursively factored out
into parent nodes as masked patterns, so each bit is stored once per root-to-leaf path. A search
accumulates the distance along the path, and prunes a subtree as soon as it exceeds the radius
(Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries over
MapReduce", 2015).
"""

from collections.abc import Iterator

import numpy as np

FAN_OUT = 4

_VISITS_PER_STEP = 2**16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each 64-bit value in the reflected Gray code sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """An index over unsigned fingerprints. Pruning works best when they are in Gray code order."""

    def __init__(self, fingerprints: np.ndarray):
        self._fingerprints = fingerprints
        self._levels = []
        patterns = fingerprints
        masks = np.full(len(fingerprints), ~np.uint64(0))
        while len(patterns) > 1:
            group_starts = np.arange(0, len(patterns), FAN_OUT)
            parent = np.arange(len(patterns)) // FAN_OUT
            matching_bits = masks & ~(patterns ^ patterns[group_starts][parent])
            parent_masks = np.bitwise_and.reduceat(matching_bits, group_starts)
            self._levels.append((patterns, masks & ~parent_masks[parent]))
            patterns = patterns[group_starts]
            masks = parent_masks
        self._levels.append((patterns, masks))

    def neighbours(
        self, radius: int, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs ``i, j`` within the Hamming radius, with ``starts[i] <= j < ends[i]``.

        Pairs are yielded in batches of bounded size, regardless of the total number of matches.
        """
        queries = np.flatnonzero(starts < ends)
        root_nodes = np.zeros_like(queries)
        stack = [
            (len(self._levels) - 1, queries, root_nodes, root_nodes.astype(np.uint8))
        ]
        while stack:
            level, *visits = stack.pop()
            if len(visits[0]) > _VISITS_PER_STEP:
                stack.append((level, *(column[_VISITS_PER_STEP:] for column in visits)))
            query, node, distance = (column[:_VISITS_PER_STEP] for column in visits)

            patterns, masks = self._levels[level]
            differing_bits = (self._fingerprints[query] ^ patterns[node]) & masks[node]
            distance = distance + np.bitwise_count(differing_bits)
            in_radius = distance <= radius
            query = query[in_radius]
            node = node[in_radius]
            distance = distance[in_radius]
            if level == 0:
                yield query, node
            elif len(query):
                leaves_per_child = FAN_OUT ** (level - 1)
                children = node[:, None] * FAN_OUT + np.arange(FAN_OUT)
                in_range = ((children + 1) * leaves_per_child > starts[query, None]) & (
                    children * leaves_per_child < ends[query, None]
                )
                visit_idx = np.nonzero(in_range)[0]
                stack.append(
                    (
                        level - 1,
                        query[visit_idx],
                        children[in_range],
                        distance[visit_idx],
                    )
                )


def union_groups(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of each pair in ``a`` and ``b`` using vectorised union-find.

    ``roots`` maps each index to the smallest member of its group.
    """
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots
