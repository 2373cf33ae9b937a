"""Read and write standalone match model files, such as models trained outside Spark."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from placelink.operators.trees import Condition, Leaf, Matcher, TreeModel, load_matchers
from placelink.sources.files import read_text, write_text
from placelink.sources.tables import MODEL_TABLE
from placelink.specs import ModelFile, PassSpec


def open_matchers(
    spark: SparkSession, tables: Mapping[str, DataFrame], passes: Sequence[PassSpec]
) -> list[Matcher]:
    """Load the matcher for each pass. The model table is opened only if a pass has no model file."""
    table_specs = [spec for spec in passes if spec.model_file is None]
    table_matchers = iter(
        load_matchers(tables[MODEL_TABLE], table_specs) if table_specs else ()
    )
    return [
        (
            Matcher(spec, read_model(spark, spec.model_file, spec.features))
            if spec.model_file
            else next(table_matchers)
        )
        for spec in passes
    ]


def write_model(spark: SparkSession, model: TreeModel, path: str) -> ModelFile:
    """Write a model as JSON Lines, one leaf per line. Split thresholds and weights round-trip exactly."""
    write_text(
        spark, path, "".join(f"{json.dumps(leaf._asdict())}\n" for leaf in model.leaves)
    )
    return ModelFile(path)


def read_model(
    spark: SparkSession, model_file: ModelFile, features: Sequence[str]
) -> TreeModel:
    """Read a model file of any size. Raise ``ValueError`` if it splits on a feature not in ``features``."""
    text = read_text(spark, model_file.path)
    if model_file.format == "xgboost":
        return from_xgboost_dump(
            map(json.dumps, json.loads(text)), features, model_file.base_score
        )

    def parse_leaf(tree_no: int, tests: Sequence[Sequence], weight: float) -> Leaf:
        return Leaf(
            tree_no,
            tuple(
                Condition(name, float(threshold), below)
                for name, threshold, below in tests
            ),
            float(weight),
        )

    leaves = tuple(
        parse_leaf(**json.loads(line)) for line in text.splitlines() if line.strip()
    )
    if unknown_features := {
        condition.feature for leaf in leaves for condition in leaf.tests
    }.difference(features):
        raise ValueError(
            f"{model_file.path} tests {sorted(unknown_features)}, which are not among {features}"
        )
    return TreeModel(leaves)


def from_xgboost_dump(
    trees: Iterable[str], features: Sequence[str], base_score: float = 0.5
) -> TreeModel:
    """Import a logistic XGBoost model from the output of ``Booster.get_dump(dump_format="json")``.

    A split may reference one of the ``features`` by name, or by index as ``f0``, ``f1`` and so on.
    """
    feature_names = {
        f"f{index}": feature for index, feature in enumerate(features)
    } | dict(zip(features, features))

    def iter_leaves(tree_no: int, root: dict) -> Iterator[Leaf]:
        stack: list[tuple[dict, tuple[Condition, ...]]] = [(root, ())]
        while stack:
            node, conditions = stack.pop()
            if "leaf" in node:
                yield Leaf(tree_no, conditions, float(node["leaf"]))
            elif node["split"] in feature_names:
                feature = feature_names[node["split"]]
                threshold = _to_double_threshold(node["split_condition"])
                for child in node["children"]:
                    stack.append(
                        (
                            child,
                            (
                                *conditions,
                                Condition(
                                    feature, threshold, child["nodeid"] == node["yes"]
                                ),
                            ),
                        )
                    )
            else:
                raise ValueError(
                    f"the model tests {node['split']!r}, which is none of {features}"
                )

    bias_leaf = Leaf(0, (), math.log(base_score / (1 - base_score)))
    return TreeModel(
        (
            bias_leaf,
            *(
                leaf
                for i, tree in enumerate(trees)
                for leaf in iter_leaves(i, json.loads(tree))
            ),
        )
    )


def _to_double_threshold(threshold: float) -> float:
    """Convert a threshold to a double. XGBoost compares in float32, so the boundary is halfway to the previous float32."""
    threshold_f32 = np.float32(threshold)
    return (
        float(threshold_f32) + float(np.nextafter(threshold_f32, np.float32(-np.inf)))
    ) / 2
