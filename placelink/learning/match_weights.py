"""Unsupervised match weights: the Fellegi-Sunter model (1969), fitted by expectation maximisation (EM)."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.operators.candidates import Blocks, pair_count
from placelink.operators.compare import with_features
from placelink.operators.frames import alias_columns
from placelink.plans.linkage import Linkage
from placelink.sources.tables import literal_table
from placelink.specs import STRICT

MAX_FEATURES = 16

_SCHEMA = "feature string, m double, u double, match_share double, agree_weight double"
_MIN_PROBABILITY = 1e-6


def fit_match_weights(
    pairs: DataFrame,
    agreements: Mapping[str, Column],
    iterations: int = 20,
    copies: Column | int = 1,
) -> DataFrame:
    """Estimate each feature's agreement probability among matches (``m``) and non-matches (``u``).

    Pairs with the same agreement pattern are equivalent under the model. A single aggregation counts
    the patterns (at most ``2 ** features``), and the EM iterations run on those counts alone. Each row
    represents ``copies`` identical pairs.
    """
    if len(agreements) > MAX_FEATURES:
        raise ValueError(f"at most {MAX_FEATURES} features are supported")
    comparison_vectors = pairs.select(
        *alias_columns(agreements), F.lit(copies).cast("decimal(19, 0)").alias("copies")
    )
    patterns = sorted(
        comparison_vectors.groupBy(*agreements).agg(F.sum("copies")).collect()
    )
    if not patterns:
        return literal_table(pairs.sparkSession, [], _SCHEMA)
    agreement_matrix = np.array([pattern[:-1] for pattern in patterns], bool)
    counts = np.array([pattern[-1] for pattern in patterns], float)

    def clamp(probability: np.ndarray) -> np.ndarray:
        return np.clip(probability, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)

    match_prior = 0.5
    m = np.full(len(agreements), 0.9)
    u = np.full(len(agreements), 0.1)
    for _ in range(iterations):
        joint_match = match_prior * np.where(agreement_matrix, m, 1 - m).prod(axis=1)
        joint_nonmatch = (1 - match_prior) * np.where(agreement_matrix, u, 1 - u).prod(
            axis=1
        )
        matches, nonmatches = (
            counts * joint / (joint_match + joint_nonmatch)
            for joint in (joint_match, joint_nonmatch)
        )
        match_prior = clamp(matches.sum() / counts.sum())
        m = clamp(matches @ agreement_matrix / matches.sum())
        u = clamp(nonmatches @ agreement_matrix / nonmatches.sum())
    rows = zip(
        agreements, m, u, [match_prior] * len(agreements), np.log2(m / u), strict=True
    )
    return literal_table(pairs.sparkSession, rows, _SCHEMA)


def unsupervised_match_weights(
    spark: SparkSession, data_dir: str, least_similarity: float = 0.9
) -> DataFrame:
    """Estimate each feature's agreement weight from the strict pass's candidate pairs."""
    agreements = {
        field: F.col(f"{field}_sim") >= least_similarity
        for field in ("name", "street", "phone", "category")
    }
    agreements["point"] = (F.col("lat_eq") == 1) & (F.col("lon_eq") == 1)
    pairs = Blocks.of_pass(Linkage.from_folder(spark, data_dir).records, STRICT).pairs()
    return fit_match_weights(
        with_features(pairs, STRICT.comparisons), agreements, copies=pair_count()
    )
