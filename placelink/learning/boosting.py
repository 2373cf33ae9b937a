"""Train matchers on data steward labels using MLlib gradient-boosted trees.

A fitted ensemble is converted to the leaf table format used by the pretrained models, so a trained matcher is
saved, loaded, scored, explained and compared exactly like a pretrained one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.logs import logger
from placelink.operators.link import LINK_SCHEMA, Cascade
from placelink.operators.trees import (
    Condition,
    Leaf,
    Matcher,
    TreeModel,
    build_leaf_table,
    load_matchers,
)
from placelink.operators.verdicts import score_examples
from placelink.parallel import map_concurrently
from placelink.plans.linkage import Linkage
from placelink.sources.scratch import create_scratch_folder
from placelink.sources.tables import MODEL_TABLE, SCHEMAS, literal_table, open_tables
from placelink.sources.versioned import VersionedTable
from placelink.specs import PAIR_KEY, RELAXED, STRICT, PassSpec

# Hold out entire states to avoid leakage, since pairs from the same neighbourhood are correlated.
FIRST_HELD_OUT_STATE = "O"

_EXAMPLES_PER_TASK = 20_000
_SCORED_SCHEMA = "state string, source string, source_id string, anchor_id string, is_match boolean, probability double"
_BRANCH = re.compile(r"( +)(If|Else) \(feature (\d+) (?:<=|>) (\S+)\)")
_PREDICTION = re.compile(r" +Predict: (\S+)")


@dataclass(frozen=True)
class BoostingParams:
    """GBT hyperparameters. A few iterations suffice for six or seven features, and each runs several Spark jobs."""

    trees: int = 12
    depth: int = 3
    step_size: float = 0.3
    least_leaf_examples: int = 5
    bins: int = 64


def is_training_state() -> Column:
    """Return whether a row's state is in the training set rather than the holdout set."""
    return F.col("state") < FIRST_HELD_OUT_STATE


def fit_ensemble(
    examples: DataFrame, features: Sequence[str], params: BoostingParams
) -> GBTClassificationModel | None:
    """Fit a GBT classifier on the ``is_match`` label. Return ``None`` unless both classes are present."""
    total_count, match_count = examples.agg(
        F.count("*"), F.count_if("is_match")
    ).first()
    if match_count in (0, total_count):
        return None
    # MLlib's split points depend on partitioning and row order, so make both deterministic.
    partitioned = examples.repartition(
        math.ceil(total_count / _EXAMPLES_PER_TASK), *PAIR_KEY
    ).sortWithinPartitions(*PAIR_KEY)
    labelled = partitioned.select(
        *features, F.col("is_match").cast("double").alias("label")
    )
    classifier = GBTClassifier(
        maxIter=params.trees,
        maxDepth=params.depth,
        stepSize=params.step_size,
        minInstancesPerNode=params.least_leaf_examples,
        maxBins=params.bins,
        seed=0,
    )
    return classifier.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            labelled
        )
    )


def as_tree_model(
    ensemble: GBTClassificationModel, features: Sequence[str]
) -> TreeModel:
    """Convert an ensemble to a ``TreeModel`` with the same probabilities. MLlib's trees sum to half the log-odds."""
    return TreeModel(
        tuple(
            Leaf(tree_no, conditions, 2 * weight * prediction)
            for tree_no, (tree, weight) in enumerate(
                zip(ensemble.trees, ensemble.treeWeights, strict=True)
            )
            for conditions, prediction in _parse_leaf_paths(
                tree.toDebugString, features
            )
        )
    )


def train_matcher(
    examples: DataFrame, spec: PassSpec, params: BoostingParams = BoostingParams()
) -> Matcher | None:
    """Train a matcher on its pass's rows from ``build_labelled_examples``. Return ``None`` if a class is missing."""
    ensemble = fit_ensemble(
        examples.filter(F.col("pass_no") == spec.number), spec.features, params
    )
    if ensemble is None:
        logger.warning(
            "pass %d has no true or no false verdict to train on", spec.number
        )
        return None
    return Matcher(spec, as_tree_model(ensemble, spec.features))


def model_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the model table in ``folder``. Previously saved models remain readable as earlier versions."""
    return VersionedTable(spark, folder, ["leaf_id"], SCHEMAS[MODEL_TABLE])


def save_matchers(
    spark: SparkSession, matchers: Sequence[Matcher], folder: str
) -> list[Matcher]:
    """Save the matchers' models and return the reloaded matchers."""
    table = model_table(spark, folder)
    table.replace(build_leaf_table(spark, matchers))
    return load_matchers(table.read(), [spec for spec, _ in matchers])


def train_strict_matcher(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the strict pass's matcher, then score the examples from the holdout states."""
    return _train_and_score_holdout(spark, data_dir, STRICT, output)


def train_relaxed_matcher(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the relaxed pass's matcher, then score the examples from the holdout states."""
    return _train_and_score_holdout(spark, data_dir, RELAXED, output)


def link_with_trained_matchers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save both matchers, then use them instead of the pretrained models to link records in all states."""
    linkage = Linkage.from_folder(spark, data_dir)
    training_examples = linkage.examples.filter(is_training_state())
    matchers = map_concurrently(
        spark, lambda spec: train_matcher(training_examples, spec), linkage.passes
    )
    if None in matchers:
        return literal_table(spark, [], LINK_SCHEMA)
    return Cascade(
        linkage.records,
        save_matchers(
            spark, matchers, output or create_scratch_folder(spark, "models")
        ),
    ).links


def _train_and_score_holdout(
    spark: SparkSession, data_dir: str, spec: PassSpec, output: str | None
) -> DataFrame:
    examples = Linkage(open_tables(spark, data_dir), passes=[spec]).examples
    matcher = train_matcher(examples.filter(is_training_state()), spec)
    if matcher is None:
        return literal_table(spark, [], _SCORED_SCHEMA)
    saved_matchers = save_matchers(
        spark, [matcher], output or create_scratch_folder(spark, "models")
    )
    return score_examples(examples.filter(~is_training_state()), saved_matchers).select(
        *PAIR_KEY, "is_match", "probability"
    )


def _parse_leaf_paths(
    debug_string: str, features: Sequence[str]
) -> Iterator[tuple[tuple[Condition, ...], float]]:
    """Parse each leaf's conditions and prediction from ``toDebugString``, the only way PySpark exposes a tree."""
    path: list[tuple[int, Condition]] = []
    for line in debug_string.splitlines()[1:]:
        if branch := _BRANCH.fullmatch(line):
            indent, keyword, feature_index, threshold = branch.groups()
            # MLlib splits on "<= threshold", which is equivalent to "< the next representable double".
            condition = Condition(
                features[int(feature_index)],
                math.nextafter(float(threshold), math.inf),
                keyword == "If",
            )
            path = [step for step in path if step[0] < len(indent)] + [
                (len(indent), condition)
            ]
        elif prediction := _PREDICTION.fullmatch(line):
            yield tuple(condition for _, condition in path), float(prediction[1])
        else:
            raise ValueError(f"unexpected line in the description of a tree: {line!r}")
