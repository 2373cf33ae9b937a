"""Boosted-tree match models, stored as one row per leaf and scored as Spark columns."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from placelink.functions.numeric import SCORE_SCALE, round_score
from placelink.logs import logger
from placelink.operators.frames import any_of
from placelink.operators.tree_terms import (
    Split,
    Term,
    compile_to_array_traversal,
    compile_to_sql,
    build_balanced_sum,
    upper_bound,
)
from placelink.sources.tables import MODEL_TABLE, SCHEMAS, literal_table
from placelink.specs import PassSpec

# Models within these limits are inlined as SQL. Others use an array-based UDF that produces the same scores.
MAX_INLINE_LEAVES = 2_000
MAX_INLINE_DEPTH = 24


class Condition(NamedTuple):
    """A split condition: ``feature < cut`` if ``below``, otherwise ``feature >= cut``."""

    feature: str
    cut: float
    below: bool

    def holds(self, value: float) -> bool:
        return (value < self.cut) == self.below


class Leaf(NamedTuple):
    """A leaf that adds ``weight`` to the log-odds of each pair satisfying all conditions in ``tests``."""

    tree_no: int
    tests: tuple[Condition, ...]
    weight: float


@dataclass(frozen=True)
class TreeModel:
    """An additive tree ensemble over features in the range [0, 1]."""

    leaves: tuple[Leaf, ...]

    def margin(self) -> Column:
        """Return a pair's match log-odds, the sum of the weights of the leaves it reaches."""
        features = sorted({cond.feature for leaf in self.leaves for cond in leaf.tests})
        is_deep = any(len(leaf.tests) > MAX_INLINE_DEPTH for leaf in self.leaves)
        if is_deep or (len(self.leaves) > MAX_INLINE_LEAVES and features):
            return compile_to_array_traversal(self._term, features)
        return F.expr(compile_to_sql(self._term))

    def probability(self) -> Column:
        return round_score(1.0 / (1.0 + F.exp(-self.margin())))

    def first_trees(self, count: int) -> TreeModel:
        """Return the model truncated to its first ``count`` boosting iterations."""
        return TreeModel(tuple(leaf for leaf in self.leaves if leaf.tree_no < count))

    def floor(
        self, feature: str, probability: float, zeros: Iterable[str] = ()
    ) -> float:
        """Return a lower bound on ``feature`` for scoring above ``probability`` when the ``zeros`` features are 0."""
        limits = dict.fromkeys(zeros, math.ulp(0.0))
        thresholds = {
            cond.cut
            for leaf in self.leaves
            for cond in leaf.tests
            if cond.feature == feature
        }
        candidates = [
            0.0,
            *sorted(threshold for threshold in thresholds if 0 < threshold <= 1),
        ]

        def may_exceed_probability(limit: float) -> bool:
            max_margin = upper_bound(self._term, limits | {feature: limit})
            return (1 + math.tanh(max_margin / 2)) / 2 + 1 / SCORE_SCALE > probability

        # The upper bound is non-decreasing in the limit, so binary search is valid.
        return candidates[
            bisect_left(candidates, True, lo=1, key=may_exceed_probability) - 1
        ]

    @cached_property
    def _term(self) -> Term:
        trees = defaultdict(list)
        for leaf in self.leaves:
            trees[leaf.tree_no].append(leaf)
        return build_balanced_sum([_nest_leaves(tree) for tree in trees.values()])


class Matcher(NamedTuple):
    """A pass specification and the model that scores its pairs."""

    spec: PassSpec
    model: TreeModel


def load_matchers(leaves: DataFrame, passes: Sequence[PassSpec]) -> list[Matcher]:
    """Load a matcher for each pass from the leaves stored under its pass number and model version.

    Leaves with an invalid condition or weight can never apply and are skipped.
    """
    pass_filter = any_of(
        (F.col("model_version") == spec.model_version)
        & (F.col("pass_no") == spec.number)
        for spec in passes
    )
    rows = sorted(leaves.filter(pass_filter).collect(), key=lambda row: row.leaf_id)

    def build_model(spec: PassSpec) -> TreeModel:
        pass_rows = (
            row
            for row in rows
            if (row.model_version, row.pass_no) == (spec.model_version, spec.number)
        )
        valid_leaves = tuple(
            _parse_leaf(row) for row in pass_rows if _is_valid_leaf(row, spec.features)
        )
        if not valid_leaves:
            logger.warning(
                "model version %d has no leaves for pass %d",
                spec.model_version,
                spec.number,
            )
        return TreeModel(valid_leaves)

    return [Matcher(spec, build_model(spec)) for spec in passes]


def build_leaf_table(spark: SparkSession, matchers: Iterable[Matcher]) -> DataFrame:
    """Serialize the matchers' models to the leaf table format read by ``load_matchers``."""
    leaves = ((spec, leaf) for spec, model in matchers for leaf in model.leaves)
    rows = [
        (
            leaf_id,
            spec.model_version,
            spec.number,
            leaf.tree_no,
            [cond._asdict() for cond in leaf.tests],
            leaf.weight,
        )
        for leaf_id, (spec, leaf) in enumerate(leaves, start=1)
    ]
    return literal_table(spark, rows, SCHEMAS[MODEL_TABLE])


def _parse_leaf(row: Row) -> Leaf:
    conditions = tuple(
        Condition(cond.feature, cond.cut, cond.below) for cond in row.tests
    )
    return Leaf(row.tree_no, conditions, row.weight)


def _is_valid_leaf(row: Row, features: Sequence[str]) -> bool:
    return math.isfinite(row.weight) and all(
        cond is not None
        and None not in tuple(cond)
        and cond.feature in features
        and not math.isnan(cond.cut)
        for cond in row.tests
    )


def _nest_leaves(leaves: Sequence[Leaf]) -> Term:
    """Nest leaves by their shared conditions, so scoring follows one path instead of evaluating every leaf."""
    # A branch holds the leaves with a common prefix of conditions. Each split appends its two child branches.
    branches, branch_specs = [(leaves, 0)], []
    for branch, depth in branches:
        splits = defaultdict(lambda: {True: [], False: []})
        for leaf in branch:
            if len(leaf.tests) > depth:
                feature, threshold, below = leaf.tests[depth]
                splits[feature, threshold][below].append(leaf)
        weights = [leaf.weight for leaf in branch if len(leaf.tests) == depth]
        branch_specs.append(
            (weights, {split: len(branches) + 2 * i for i, split in enumerate(splits)})
        )
        branches += [
            (children[below], depth + 1)
            for children in splits.values()
            for below in (True, False)
        ]

    terms: dict[int, Term] = {}
    for index, (weights, child_offsets) in reversed(list(enumerate(branch_specs))):
        split_nodes = [
            Split(*split, terms[offset], terms[offset + 1])
            for split, offset in child_offsets.items()
        ]
        terms[index] = build_balanced_sum([*weights, *split_nodes])
    return terms[0]
