"""Pair labels from data stewards, used as ground truth for evaluation and training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.operators.candidates import shares_block, with_records
from placelink.operators.compare import with_features
from placelink.operators.frames import union_all
from placelink.operators.trees import Matcher
from placelink.sources.scratch import materialize
from placelink.specs import PAIR_KEY, PassSpec


def get_latest_pair_labels(labels: DataFrame, records: DataFrame) -> DataFrame:
    """Return each labelled pair of existing records with its latest non-null label (``is_match``, ``label_id``)."""
    latest_labels = (
        labels.filter("is_match IS NOT NULL")
        .groupBy(*PAIR_KEY)
        .agg(
            F.max_by("is_match", "label_id").alias("is_match"),
            F.max("label_id").alias("label_id"),
        )
    )
    return with_records(latest_labels, records)


def build_labelled_examples(
    labelled_pairs: DataFrame, passes: Sequence[PassSpec]
) -> DataFrame:
    """Build one row of features and ``pass_no`` per labelled pair and pass whose blocking keys the pair matches on."""
    comparisons = list(
        dict.fromkeys(comparison for spec in passes for comparison in spec.comparisons)
    )
    features = [comparison.feature for comparison in comparisons]
    if len(set(features)) < len(features):
        raise ValueError("the passes use one feature name for different comparisons")
    matching_passes = F.array_compact(
        F.array(*(F.when(shares_block(spec.keys), spec.number) for spec in passes))
    )
    examples = with_features(labelled_pairs, comparisons).withColumn(
        "pass_no", F.explode(matching_passes)
    )
    return materialize(
        examples.select("pass_no", *PAIR_KEY, "is_match", *features), "examples"
    )


def score_examples(examples: DataFrame, matchers: Sequence[Matcher]) -> DataFrame:
    """Score the examples of each matcher's pass, adding ``model_version`` and ``probability``."""
    return union_all(
        examples.filter(F.col("pass_no") == spec.number).withColumns(
            {
                "model_version": F.lit(spec.model_version),
                "probability": model.probability(),
            }
        )
        for spec, model in matchers
    )
