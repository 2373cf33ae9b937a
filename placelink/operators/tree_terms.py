"""Expression trees for tree models, with SQL compilation, vectorized evaluation and upper bounds."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel feature indices for leaf and sum nodes, which do not split on a feature.
_WEIGHT, _SUM = -1, -2

# A small tree's leaves fit in a single-word bitmask. Up to _TREES_PER_TABLE such trees share a lookup table.
_MASK_BITS = 64
_TREES_PER_TABLE = 16


class Split(NamedTuple):
    """A node that evaluates to ``below`` if ``feature < cut`` and to ``above`` otherwise."""

    feature: str
    cut: float
    below: Term
    above: Term


class Sum(NamedTuple):
    left: Term
    right: Term


Term = float | Split | Sum

Value = TypeVar("Value")


def build_balanced_sum(terms: Sequence[Term]) -> Term:
    """Sum the terms as a balanced binary tree to limit expression depth for large models."""
    if len(terms) <= 1:
        return terms[0] if terms else 0.0
    mid = len(terms) // 2
    return Sum(build_balanced_sum(terms[:mid]), build_balanced_sum(terms[mid:]))


def upper_bound(term: Term, limits: Mapping[str, float]) -> float:
    """Return an upper bound on a term, assuming features are non-negative and below any given ``limits``."""

    def combine_bounds(node: Split | Sum, left: float, right: float) -> float:
        if isinstance(node, Sum):
            return left + right
        below = left if node.cut > 0 else -math.inf
        return (
            max(below, right)
            if node.cut < limits.get(node.feature, math.inf)
            else below
        )

    return _fold(term, float, combine_bounds)


def compile_to_sql(term: Term) -> str:
    """Compile a term to nested SQL ``IF`` expressions."""

    def format_literal(value: float) -> str:
        return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"

    def format_node(node: Split | Sum, left: str, right: str) -> str:
        if isinstance(node, Sum):
            return f"({left} + {right})"
        return f"IF(`{node.feature}` < {format_literal(node.cut)}, {left}, {right})"

    return _fold(term, format_literal, format_node)


def compile_to_array_traversal(term: Term, features: Sequence[str]) -> Column:
    """Compile a term to a vectorized UDF over flat node arrays. Results match ``compile_to_sql`` bit for bit.

    Small trees skip the traversal and use a leaf lookup table, with one lookup per feature.
    """
    nodes: list[tuple[int, float, int, int]] = []

    def add_node(feature: int, value: float, left: int = 0, right: int = 0) -> int:
        nodes.append((feature, value, left, right))
        return len(nodes) - 1

    def add_internal_node(node: Split | Sum, left: int, right: int) -> int:
        if isinstance(node, Sum):
            return add_node(_SUM, 0.0, left, right)
        return add_node(features.index(node.feature), node.cut, left, right)

    root = _fold(term, lambda weight: add_node(_WEIGHT, weight), add_internal_node)
    node_features, node_values, left_ids, right_ids = map(np.array, zip(*nodes))

    def find_roots(node: int) -> list[int]:
        return (
            find_roots(left_ids[node]) + find_roots(right_ids[node])
            if node_features[node] == _SUM
            else [node]
        )

    leaf_counts: list[float] = []
    for feature, _, left, right in nodes:
        leaf_counts.append(
            {_WEIGHT: 1, _SUM: math.inf}.get(feature)
            or leaf_counts[left] + leaf_counts[right]
        )
    small_trees = [tree for tree in find_roots(root) if leaf_counts[tree] <= _MASK_BITS]
    groups = [
        small_trees[start : start + _TREES_PER_TABLE]
        for start in range(0, len(small_trees), _TREES_PER_TABLE)
    ]
    tables = [_LeafTable(nodes, leaf_counts, group) for group in groups]

    def sum_trees(
        node: int, values: np.ndarray, precomputed: Mapping[int, np.ndarray]
    ) -> np.ndarray:
        if node_features[node] == _SUM:
            return sum_trees(left_ids[node], values, precomputed) + sum_trees(
                right_ids[node], values, precomputed
            )
        return precomputed[node] if node in precomputed else traverse(node, values)

    def traverse(node: int, values: np.ndarray) -> np.ndarray:
        if node_features[node] == _SUM:
            return traverse(left_ids[node], values) + traverse(right_ids[node], values)
        rows = np.arange(len(values))
        current = np.full(len(values), node)
        while (is_split := (feature := node_features[current]) >= 0).any():
            is_below = values[rows, np.maximum(feature, 0)] < node_values[current]
            current = np.where(
                is_split,
                np.where(is_below, left_ids[current], right_ids[current]),
                current,
            )
        margins = node_values[current]
        for sum_node in np.unique(current[feature == _SUM]):
            margins[current == sum_node] = traverse(
                sum_node, values[current == sum_node]
            )
        return margins

    def tree_margins(*columns: pa.Array) -> pa.Array:
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        factorized = [np.unique(column, return_inverse=True) for column in values.T]
        precomputed = dict(
            zip(
                small_trees,
                (weights for table in tables for weights in table.weights(factorized)),
            )
        )
        return pa.array(sum_trees(root, values, precomputed))

    return F.arrow_udf(tree_margins, "double")(*features)


class _LeafTable:
    """Bitmask lookup table for small trees, based on QuickScorer (Lucchese et al., SIGIR 2015).

    A value at or above a split threshold eliminates the left subtree's leaves, and a row's exit leaf is the first
    one remaining. Across all trees, the eliminated leaves depend only on the value's rank among its feature's thresholds.
    """

    def __init__(
        self,
        nodes: Sequence[tuple[int, float, int, int]],
        leaf_counts: Sequence[float],
        roots: list[int],
    ) -> None:
        self._weights = np.zeros((len(roots), _MASK_BITS))
        splits = defaultdict(list)
        queue = [(tree, root, 0) for tree, root in enumerate(roots)]
        for tree, node, first_leaf in queue:
            feature, value, left, right = nodes[node]
            if feature == _WEIGHT:
                self._weights[tree, first_leaf] = value
            else:
                splits[feature].append(
                    (value, tree, ((1 << leaf_counts[left]) - 1) << first_leaf)
                )
                queue += [
                    (tree, left, first_leaf),
                    (tree, right, first_leaf + leaf_counts[left]),
                ]
        self._ruled_out = {}
        for feature, feature_splits in splits.items():
            thresholds, trees, leaf_masks = zip(*sorted(feature_splits))
            masks = np.zeros((len(feature_splits) + 1, len(roots)), np.uint64)
            masks[np.arange(1, len(masks)), trees] = np.array(leaf_masks, np.uint64)
            self._ruled_out[feature] = np.array(thresholds), np.bitwise_or.accumulate(
                masks
            )

    def weights(
        self, factorized: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Return the leaf weight per tree and row, given each feature's unique values and inverse indices."""
        eliminated = np.zeros((len(factorized[0][1]), len(self._weights)), np.uint64)
        for feature, (thresholds, masks) in self._ruled_out.items():
            unique_values, inverse = factorized[feature]
            eliminated |= masks.take(
                np.searchsorted(thresholds, unique_values, "right").take(inverse),
                axis=0,
            )
        exit_leaves = np.bitwise_count(eliminated ^ (eliminated + 1)).T - 1
        return np.stack(
            [
                weights.take(leaf_indices)
                for weights, leaf_indices in zip(self._weights, exit_leaves)
            ]
        )


def _fold(
    term: Term,
    visit_leaf: Callable[[float], Value],
    visit_internal: Callable[[Split | Sum, Value, Value], Value],
) -> Value:
    """Fold a term bottom-up. The traversal is iterative, so deep trees do not hit the recursion limit."""
    nodes, stack = [], [term]
    while stack:
        nodes.append(node := stack.pop())
        if isinstance(node, tuple):
            stack += node[-2:]
    values: list[Value] = []
    for node in reversed(nodes):
        if isinstance(node, tuple):
            right = values.pop()
            values.append(visit_internal(node, values.pop(), right))
        else:
            values.append(visit_leaf(node))
    return values.pop()
