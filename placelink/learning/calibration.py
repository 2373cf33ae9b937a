"""Calibrate model probabilities against observed match rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.operators.frames import union_all
from placelink.operators.trees import Matcher
from placelink.operators.verdicts import score_examples
from placelink.parallel import map_concurrently
from placelink.plans.linkage import Linkage
from placelink.sources.scratch import materialize


def calibrate(examples: DataFrame, matchers: Sequence[Matcher]) -> DataFrame:
    """Calibrate each pass's distinct probabilities against the labels using isotonic regression.

    Examples are grouped by probability first, so the regression is fitted on one weighted point per
    distinct score rather than one per example.
    """
    score_counts = (
        score_examples(examples, matchers)
        .groupBy("pass_no", "probability")
        .agg(F.count("*").alias("examples"), F.count_if("is_match").alias("matches"))
    )
    score_counts = materialize(
        score_counts.withColumn("share", F.col("matches") / F.col("examples")), "levels"
    )

    def calibrate_pass(matcher: Matcher) -> DataFrame:
        pass_counts = score_counts.filter(F.col("pass_no") == matcher.spec.number)
        regression = IsotonicRegression(
            featuresCol="probability",
            labelCol="share",
            weightCol="examples",
            predictionCol="calibrated",
        )
        return regression.fit(pass_counts).transform(pass_counts)

    return union_all(
        map_concurrently(examples.sparkSession, calibrate_pass, matchers)
    ).drop("share")


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibrated match rate for each probability predicted by the saved models."""
    linkage = Linkage.from_folder(spark, data_dir)
    return calibrate(linkage.examples, linkage.matchers)
