"""Forests of random projection trees with spill (Dasgupta and Sinha, COLT 2013).

Each node projects its vectors onto a random direction and splits them at the median. Vectors near
the median spill into both children. All nodes at the same level of a tree share one direction.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log

import numpy as np

from obsflow.llm.arrays import GOLDEN_GAMMA, find_sorted, mix64, run_offsets

# Nodes with fewer sample vectors than this fall back to the full sample's split bounds.
_MIN_NODE_SAMPLE = 32
_PROBES = 2000
_MAX_TREES = 256
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class _Level:
    """The projection direction and per-node split bounds of one tree level.

    A vector goes left if its projection is at most the upper bound, and right if it exceeds the
    lower bound. ``bounds`` has a row for each of the sorted ``nodes``, plus a final fallback row
    for all other nodes.
    """

    direction: np.ndarray
    nodes: np.ndarray
    bounds: np.ndarray

    def descend(
        self, vectors: np.ndarray, row: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        projection, (low, high) = (vectors @ self.direction)[row], self.bounds[
            find_sorted(self.nodes, node)
        ].T
        left, right = projection <= high, projection > low
        return np.append(row[left], row[right]), np.append(
            2 * node[left], 2 * node[right] + 1
        )


@dataclass(frozen=True)
class Forest:
    """Projection trees over unit vectors of equal dimension, each stored as a list of levels."""

    trees: list[list[_Level]]

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return vector indices and leaf keys, with one entry for every leaf a vector reaches."""
        assignments = [_find_leaves(tree, vectors) for tree in self.trees]
        keys = [
            mix64(
                (node << 8 | tree_idx).view(np.uint64) * GOLDEN_GAMMA
                + np.uint64(vectors.shape[1])
            )
            for tree_idx, (_, node) in enumerate(assignments)
        ]
        return np.concatenate([row for row, _ in assignments]), np.concatenate(
            keys
        ).view(np.int64)


def fit_forest(
    sample: np.ndarray,
    n_rows: int,
    min_cosine: float,
    recall: float,
    leaf_size: int,
    spill: float,
) -> Forest:
    """Fit a forest for ``n_rows`` unit vectors from a sample, adding trees until ``recall`` is met.

    Recall is the fraction of worst-case pairs, those at exactly ``min_cosine``, that share a leaf.
    These pairs are generated by rotating sample vectors. ``spill`` is the fraction of a node's
    vectors assigned to both children.
    """
    sample = _drop_near_duplicates(sample, min_cosine)
    if len(sample) < 2 or sample.shape[1] < 2:
        return Forest([[]])
    rng = np.random.default_rng(sample.shape[1])
    depth = max(ceil(log(n_rows / leaf_size, 2 / (1 + spill))), 1)
    probes = sample[rng.integers(len(sample), size=_PROBES)]
    noise = rng.standard_normal(probes.shape)
    noise = unit_vectors(noise - probes * (noise * probes).sum(axis=1, keepdims=True))
    neighbours = min_cosine * probes + np.sqrt(1 - min_cosine**2) * noise

    trees, shares_leaf = [], np.zeros(_PROBES, bool)
    while shares_leaf.mean() < recall:
        if len(trees) == _MAX_TREES:
            raise ValueError(
                "the recall is out of reach; raise leaf_size, spill or min_cosine"
            )
        trees.append(_fit_tree(sample, depth, spill, rng))
        leaves = (_find_leaves(trees[-1], vectors) for vectors in (probes, neighbours))
        shares_leaf[
            np.intersect1d(*(node * _PROBES + row for row, node in leaves)) % _PROBES
        ] = True
    return Forest(trees)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalise each row to unit L2 norm."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row exactly, by a power of two, so squares can't overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _drop_near_duplicates(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop vectors that are near duplicates of an earlier vector.

    A large duplicate cluster would otherwise contain the medians and be split at every level.
    """
    is_first = np.ones(len(sample), bool)
    for start in range(0, len(sample), _BLOCK_ROWS):
        end = start + _BLOCK_ROWS
        is_similar = sample[start:end] @ sample[:end].T >= min_cosine
        is_first[start:end] = ~np.tril(is_similar, start - 1).any(axis=1)
    return sample[is_first]


def _fit_tree(
    sample: np.ndarray, depth: int, spill: float, rng: np.random.Generator
) -> list[_Level]:
    levels, (row, node) = [], _find_leaves([], sample)
    for direction in rng.standard_normal((depth, sample.shape[1])):
        projections, order = sample @ direction, np.argsort(node, kind="stable")
        members = (
            order[start:end] for start, end in pairwise(run_offsets(node[order]))
        )
        members = [idx for idx in members if len(idx) >= _MIN_NODE_SAMPLE]
        node_values = [*(projections[row[idx]] for idx in members), projections]
        bounds = [
            np.quantile(values, [(1 - spill) / 2, (1 + spill) / 2])
            for values in node_values
        ]
        levels.append(
            _Level(direction, node[[idx[0] for idx in members]], np.array(bounds))
        )
        row, node = levels[-1].descend(sample, row, node)
    return levels


def _find_leaves(
    tree: list[_Level], vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    row = np.arange(len(vectors))
    node = np.zeros(len(vectors), np.int64)
    for level in tree:
        row, node = level.descend(vectors, row, node)
    return row, node
