"""A forest of random-projection trees over one shard of vectors."""

import heapq
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from millrace.llm.vectors import l2_normalize

_FIELD_DTYPES = {"normals": "<f8", "medians": "<f8", "members": "<i4"}
FOREST_SCHEMA = "trees bigint, normals binary, medians binary, members binary"


@dataclass(frozen=True)
class Forest:
    """Binary trees that recursively split vectors at the median of a random projection.

    Node n has children 2n and 2n + 1, and the root is node 1. ``members`` holds each tree's vector
    indices, ordered so that every subtree is contiguous. All vectors are L2-normalized.
    """

    normals: np.ndarray
    medians: np.ndarray
    members: np.ndarray

    @classmethod
    def grow(
        cls,
        unit_vectors: np.ndarray,
        num_trees: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> "Forest":
        """Build a forest with at most ``leaf_size`` vectors per leaf."""
        num_vectors, dim = unit_vectors.shape
        num_leaves = 1 << (math.ceil(num_vectors / leaf_size) - 1).bit_length()
        normals = l2_normalize(rng.standard_normal((num_trees, num_leaves, dim)))
        medians = np.zeros((num_trees, num_leaves))
        members = np.tile(np.arange(num_vectors), (num_trees, 1))
        for tree, node in itertools.product(range(num_trees), range(1, num_leaves)):
            node_slice = _get_node_slice(node, num_vectors)
            projections = unit_vectors[members[tree, node_slice]] @ normals[tree, node]
            order = np.argsort(projections, kind="stable")
            members[tree, node_slice] = members[tree, node_slice][order]
            split_idx = _get_node_slice(2 * node, num_vectors).stop - node_slice.start
            medians[tree, node] = projections[
                order[max(split_idx - 1, 0) : split_idx + 1]
            ].mean()
        return cls(normals, medians, members)

    @classmethod
    def from_row(cls, row: pa.Table) -> "Forest":
        """Deserialize a forest from a row with the `FOREST_SCHEMA` columns."""
        arrays = {
            name: np.frombuffer(row[name][0].as_py(), dtype)
            for name, dtype in _FIELD_DTYPES.items()
        }
        num_trees = row["trees"][0].as_py()
        medians = arrays["medians"].reshape(num_trees, -1)
        members = arrays["members"].reshape(num_trees, -1)
        return cls(arrays["normals"].reshape(*medians.shape, -1), medians, members)

    def to_row(self) -> dict:
        """Serialize the forest to a row matching `FOREST_SCHEMA`."""
        buffers = {
            name: getattr(self, name).astype(dtype).tobytes()
            for name, dtype in _FIELD_DTYPES.items()
        }
        return {"trees": len(self.medians), **buffers}

    def leaves(self, unit_vector: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield every (tree, leaf), ordered by the sum of squared margins crossed to reach it.

        The traversal is best-first, with one priority queue shared by all trees.
        """
        num_trees, first_leaf, dim = self.normals.shape
        margins = np.einsum("tnw,w->tn", self.normals, unit_vector[:dim]) - self.medians
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < first_leaf:
                margin = margins.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield tree, node - first_leaf

    def own_leaves(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf index in the first tree."""
        first_leaf = self.medians.shape[1]
        nodes = np.ones(len(unit_vectors), np.int64)
        for _ in range(first_leaf.bit_length() - 1):
            projections = np.einsum("nw,nw->n", self.normals[0, nodes], unit_vectors)
            nodes = 2 * nodes + (projections > self.medians[0, nodes])
        return nodes - first_leaf

    def members_of(self, tree: int, leaf: int) -> np.ndarray:
        """Return the indices of the vectors in a leaf."""
        return self.members[
            tree, _get_node_slice(self.medians.shape[1] + leaf, self.members.shape[1])
        ]


def _get_node_slice(node: int, num_vectors: int) -> slice:
    level_size = 1 << node.bit_length() - 1
    return slice(
        (node - level_size) * num_vectors // level_size,
        (node - level_size + 1) * num_vectors // level_size,
    )
