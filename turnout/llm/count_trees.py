"""Hash-consed segment trees over count vectors.

A tree's leaves are the counts of consecutive term ids. All trees in a forest share one node table per level,
where each node is keyed by its two children. Identical subtrees are therefore deduplicated within and across
trees. Globally rare terms make up most of a vocabulary and produce few distinct subtrees.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

NODE_PAIR_BATCH_SIZE = 1 << 17

# Vectorized function mapping two tree indices and a leaf of each (as indices into ``Forest.counts``) to a row of costs.
CostFunction = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Forest:
    """Segment trees stored as distinct leaf ``counts``, each node's two ``children`` by level (top-down), and roots."""

    counts: np.ndarray
    children: list[np.ndarray]
    roots: np.ndarray

    @classmethod
    def grow(cls, vectors: np.ndarray) -> "Forest":
        """Build one tree per row of ``vectors``, zero-padding the rows to a power-of-two length."""
        padding = (1 << max(0, vectors.shape[1] - 1).bit_length()) - vectors.shape[1]
        counts, nodes = factorize_keys(np.pad(vectors, ((0, 0), (0, padding))).ravel())
        children = []
        while len(nodes) > len(vectors):
            unique_keys, nodes = factorize_keys(nodes[::2] << 32 | nodes[1::2])
            children.insert(0, np.column_stack(np.divmod(unique_keys, 1 << 32)))
        return cls(counts, children, nodes)

    @property
    def leaves(self) -> int:
        return 1 << len(self.children)

    def compare(
        self, left: np.ndarray, right: np.ndarray, cost_fn: CostFunction
    ) -> np.ndarray:
        """Sum ``cost_fn`` over the corresponding leaves of each pair of trees."""
        batch_size = max(1, NODE_PAIR_BATCH_SIZE // self.leaves)
        batches = (
            slice(start, start + batch_size)
            for start in range(0, max(1, len(left)), batch_size)
        )
        return np.concatenate(
            [self._traverse(left[batch], right[batch], cost_fn) for batch in batches]
        )

    def _traverse(
        self, left: np.ndarray, right: np.ndarray, cost_fn: CostFunction
    ) -> np.ndarray:
        """Traverse both trees of each pair in lockstep, memoizing repeated node pairs so each is visited once."""
        pair_indices = np.arange(len(left))
        left_nodes = self.roots[left]
        right_nodes = self.roots[right]
        inverse_by_level = []
        for children, next_level in zip(
            self.children, [*self.children, self.counts][1:], strict=True
        ):
            keys = (
                pair_indices[:, None] * len(next_level) + children[left_nodes]
            ) * len(next_level) + children[right_nodes]
            unique_keys, inverse = factorize_keys(keys.ravel())
            pair_indices, left_nodes, right_nodes = np.unravel_index(
                unique_keys, (max(1, len(left)), len(next_level), len(next_level))
            )
            inverse_by_level.append(inverse)
        costs = cost_fn(
            left[pair_indices], right[pair_indices], left_nodes, right_nodes
        )
        for inverse in reversed(inverse_by_level):
            costs = costs[inverse[::2]] + costs[inverse[1::2]]
        return costs


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique keys and each input key's index into them, using hash-based dictionary encoding."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)
