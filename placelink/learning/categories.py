"""Classify external records into the anchor table's categories, using linked records as training data.

The model is a table of weighted votes. Each feature of a record (its source category, each word of its name)
votes for the anchor category it co-occurs with most, weighted by its confidence. Training is two
aggregations and prediction is a join, so neither the vocabulary nor the categories have to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.functions.text import words
from placelink.learning.boosting import is_training_state
from placelink.operators.candidates import with_records
from placelink.operators.frames import alias_columns, union_all
from placelink.plans.linkage import Linkage
from placelink.sources.scratch import materialize
from placelink.specs import RECORD_KEY

# The per-source and global majority classes are fallbacks for when no more specific feature matches.
FEATURE_WEIGHTS = {"category": 2.0, "word": 1.0, "source": 1e-4, "any": 1e-9}

# Pseudo-count of negative examples per feature, which prevents overconfidence in rare features.
VOTE_SMOOTHING = 2.0


def learn_category_votes(examples: DataFrame) -> DataFrame:
    """Compute each feature's most frequent ``target_category`` and its vote weight from labelled records."""
    weights = F.create_map(
        *(F.lit(part) for entry in FEATURE_WEIGHTS.items() for part in entry)
    )
    confidence = F.max("seen") / (F.sum("seen") + VOTE_SMOOTHING)
    return (
        examples.select("target_category", F.inline(_extract_features()))
        .groupBy("kind", "clue", "target_category")
        .agg(F.count("*").alias("seen"))
        .groupBy("kind", "clue")
        .agg(
            F.min_by(
                "target_category", F.struct(-F.col("seen"), "target_category")
            ).alias("candidate"),
            (weights[F.col("kind")] * confidence**2)
            .cast("decimal(20, 18)")
            .alias("vote"),
        )
    )


def predict_categories(records: DataFrame, votes: DataFrame) -> DataFrame:
    """Return each record's key and ``predicted_category``. Votes are summed as decimals to avoid floating-point error."""
    features = records.select(*RECORD_KEY, F.inline(_extract_features()))
    votes = materialize(votes, "votes")
    # Every record has the fallback features, so broadcast their votes: one row per source plus one global row.
    is_fallback = F.col("kind").isin("source", "any")
    fallback_votes = features.join(
        F.broadcast(votes.filter(is_fallback)), ["kind", "clue"]
    )
    return (
        fallback_votes.union(
            features.filter(~is_fallback).join(votes, ["kind", "clue"])
        )
        .groupBy(*RECORD_KEY, "candidate")
        .agg(F.sum("vote").alias("support"))
        .groupBy(*RECORD_KEY)
        .agg(
            F.min_by("candidate", F.struct(-F.col("support"), "candidate")).alias(
                "predicted_category"
            )
        )
    )


def predict_prospect_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the anchor category of new prospects and, for validation, of linked records in the holdout states."""
    linkage = Linkage.from_folder(spark, data_dir)
    columns = [*RECORD_KEY, "name", "category"]
    linked = with_records(linkage.links, linkage.records).filter(
        "anchor_category != ''"
    )
    records = union_all(
        [
            linked.selectExpr(*columns, "anchor_category target_category"),
            linkage.prospects.select(columns),
        ]
    )
    records = materialize(records, "category-cases")
    is_training = F.col("target_category").isNotNull() & is_training_state()
    inference_records = records.filter(~is_training)
    predictions = predict_categories(
        inference_records, learn_category_votes(records.filter(is_training))
    )
    return inference_records.select(*RECORD_KEY, "target_category").join(
        predictions, list(RECORD_KEY)
    )


def _extract_features() -> Column:
    def to_feature(kind: str, value: Column | str) -> Column:
        return F.struct(*alias_columns({"kind": kind, "clue": value}))

    base_features = F.array(
        to_feature("category", F.to_json(F.array("source", "category"))),
        to_feature("source", F.col("source")),
        to_feature("any", ""),
    )
    return F.concat(
        base_features,
        F.transform(
            F.coalesce(words("name"), F.array()), lambda word: to_feature("word", word)
        ),
    )
