"""Similarity features for candidate pairs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.functions import similarity
from placelink.operators.candidates import Blocks
from placelink.specs import PAIR_KEY, Comparison, ComparisonMethod, PassSpec


def with_features(pairs: DataFrame, comparisons: Iterable[Comparison]) -> DataFrame:
    """Add one feature column per comparison. All text comparisons share a single JVM-to-Python round trip."""
    return pairs.withColumns(
        {comparison.feature: _build_feature(comparison) for comparison in comparisons}
    )


def pair_features(records: DataFrame, spec: PassSpec) -> DataFrame:
    """Return the ids and features of every candidate pair in a pass."""
    return with_features(Blocks(records, spec.keys).pairs(), spec.comparisons).select(
        *PAIR_KEY, *spec.features
    )


def _build_feature(comparison: Comparison) -> Column:
    external = F.col(comparison.field)
    anchor = F.col(f"anchor_{comparison.field}")
    if comparison.method == ComparisonMethod.TEXT:
        return similarity.text_similarity(external, anchor)
    if comparison.method == ComparisonMethod.EXACT:
        return similarity.exact_similarity(external, anchor)
    return similarity.numeric_similarity(
        external, anchor, comparison.scale, comparison.offset, comparison.origin
    )
