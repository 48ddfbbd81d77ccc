"""Flat node arrays for tree ensembles and their vectorised evaluation.

Both the isolation forest and exported boosted trees are stored as one table of nodes
(tree, node, feature, threshold, left, right, value). Evaluation walks all trees of a
batch at once with NumPy indexing, one level per step, so it runs inside Arrow-batched
pandas UDFs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

NODE_SCHEMA = (
    "tree int, node int, feature int, threshold double, left int, right int, value double, depth int"
)

#: Places in trees that are followed at once; they stay in a processor's cache.
CACHED_VALUES = 2**14


@dataclass(frozen=True)
class NodeArrays:
    """All trees' nodes in flat arrays; ``roots[t]`` is the flat index of tree t's root."""

    feature: np.ndarray  # -1 marks a leaf
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    weights: np.ndarray
    max_depth: int

    @staticmethod
    def from_frame(nodes: pd.DataFrame, weights: np.ndarray | None = None) -> NodeArrays:
        """Build from a node table whose ``left``/``right`` refer to ``node`` ids within a tree."""
        nodes = nodes.sort_values(["tree", "node"]).reset_index(drop=True)
        trees = nodes["tree"].to_numpy(dtype=np.int64) << 32
        keys = trees + nodes["node"].to_numpy(dtype=np.int64)

        def link(col: str) -> np.ndarray:
            child = nodes[col].to_numpy(dtype=np.int64)
            return np.where(child >= 0, np.searchsorted(keys, trees + child), -1)

        tree_ids, roots = np.unique(trees, return_index=True)
        w = np.ones(len(tree_ids)) if weights is None else np.asarray(weights, dtype=float)
        return NodeArrays(
            feature=nodes["feature"].to_numpy(dtype=np.int64),
            threshold=nodes["threshold"].to_numpy(dtype=float),
            left=link("left"),
            right=link("right"),
            value=nodes["value"].to_numpy(dtype=float),
            roots=roots,
            weights=w,
            max_depth=int(nodes["depth"].max()) + 1,
        )

    def leaf_values(self, x: np.ndarray) -> np.ndarray:
        """Value of the leaf each row reaches in each tree: shape (rows, trees).

        A row goes left when its feature value is <= the threshold.
        """
        leaf = self.feature < 0
        own = np.arange(len(leaf))
        # A leaf leads to itself, so every row can take the same number of steps.
        feature, threshold = np.where(leaf, 0, self.feature), np.where(leaf, np.inf, self.threshold)
        children = np.column_stack([np.where(leaf, own, self.left), np.where(leaf, own, self.right)]).ravel()
        out = np.empty((len(x), len(self.roots)))
        step = max(1, CACHED_VALUES // max(1, len(self.roots)))
        for at in range(0, len(x), step):
            part = np.ascontiguousarray(x[at : at + step])
            values, first = part.ravel(), np.arange(len(part))[:, None] * part.shape[1]
            node = np.broadcast_to(self.roots, (len(part), len(self.roots)))
            for _ in range(self.max_depth - 1):
                right = values.take(feature.take(node) + first) > threshold.take(node)
                node = children.take(2 * node + right)
            out[at : at + step] = self.value.take(node)
        return out

    def weighted_sum(self, x: np.ndarray) -> np.ndarray:
        return self.leaf_values(x) @ self.weights

    def mean(self, x: np.ndarray) -> np.ndarray:
        return self.leaf_values(x).mean(axis=1)
