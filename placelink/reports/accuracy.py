"""Evaluation of models and links against the data stewards' labels."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.operators.candidates import shares_block
from placelink.operators.compare import with_features
from placelink.operators.frames import attach, alias_columns, union_all
from placelink.operators.numbering import with_cumulative_weights
from placelink.operators.trees import Matcher, load_matchers
from placelink.operators.verdicts import score_examples
from placelink.plans.linkage import Linkage
from placelink.sources.tables import MODEL_TABLE, literal_table
from placelink.specs import EXTERNAL_SOURCES, PAIR_KEY, RECORD_KEY


def confusion_counts(predicted: Column) -> list[Column]:
    """Return the aggregates ``tp``, ``fp``, ``fn`` and ``tn``, ignoring unlabelled rows."""
    actual = F.col("is_match")
    cells = {
        "tp": predicted & actual,
        "fp": predicted & ~actual,
        "fn": ~predicted & actual,
        "tn": ~predicted & ~actual,
    }
    return alias_columns({name: F.count_if(cell) for name, cell in cells.items()})


def derive_metrics(*names: str) -> list[Column]:
    """Derive the named metrics from ``confusion_counts``; each is null when its denominator is 0."""
    formulas = {
        "match_precision": "try_divide(tp, tp + fp)",
        "match_recall": "try_divide(tp, tp + fn)",
        "accuracy": "try_divide(tp + tn, tp + fp + fn + tn)",
        "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
    }
    return alias_columns({name: F.expr(formulas[name]) for name in names})


def sweep_thresholds(
    examples: DataFrame,
    matchers: Sequence[Matcher],
    threshold_pcts: Iterable[int] = range(5, 100, 5),
) -> DataFrame:
    """Compute each pass's confusion counts and metrics at each threshold, without the rescue rule."""
    all_passes = literal_table(
        examples.sparkSession, [(spec.number,) for spec, _ in matchers], "pass_no int"
    )
    return (
        union_all([score_examples(examples, matchers), all_passes])
        .withColumn("threshold_pct", F.explode(F.lit(list(threshold_pcts))))
        .groupBy("pass_no", "threshold_pct")
        .agg(*confusion_counts(F.col("probability") > F.col("threshold_pct") / 100))
        .select("*", *derive_metrics("match_precision", "match_recall", "accuracy"))
    )


def measure_links(
    links: DataFrame,
    labelled_pairs: DataFrame,
    sources: Sequence[str] = EXTERNAL_SOURCES,
) -> DataFrame:
    """Compute precision, recall and F1 of the final links, per feed and overall (``all``)."""
    outcomes = links.join(
        labelled_pairs.select(*PAIR_KEY, "is_match"), list(PAIR_KEY), "full"
    )
    all_sources = literal_table(
        links.sparkSession, [(source,) for source in sources], "source string"
    )
    is_linked = F.col("pass_no").isNotNull()
    return (
        union_all([outcomes, all_sources])
        .withColumn("source", F.explode(F.array("source", F.lit("all"))))
        .groupBy("source")
        .agg(
            *confusion_counts(is_linked),
            F.count_if(is_linked & F.col("is_match").isNull()).alias("unjudged_links"),
        )
        .select("*", *derive_metrics("match_precision", "match_recall", "f1"))
    )


def explain_misses(
    links: DataFrame, labelled_pairs: DataFrame, strict: Matcher, relaxed: Matcher
) -> DataFrame:
    """Return each false negative with the reason it was missed and its score from each pass that considered it.

    Only these pairs are rescored; the links are used to infer whether a pair reached a pass.
    """
    record_links = links.selectExpr(
        *RECORD_KEY, "anchor_id AS linked_anchor_id", "pass_no"
    )
    strict_links = links.filter(F.col("pass_no") == strict.spec.number)
    strict_linked_anchors = strict_links.selectExpr(
        "state", "anchor_id", "true AS closed"
    ).distinct()
    true_matches = labelled_pairs.filter("is_match").join(
        record_links, list(RECORD_KEY), "left"
    )
    false_negatives = attach(
        true_matches.filter("NOT linked_anchor_id <=> anchor_id"),
        strict_linked_anchors,
        ["state", "anchor_id"],
        "left",
    )
    reason = (
        F.when(F.col("zip").isNull() | F.col("anchor_zip").isNull(), "no_zip")
        .when(F.col("zip") != F.col("anchor_zip"), "other_zip")
        .when(F.col("linked_anchor_id").isNotNull(), "linked_elsewhere")
        .when(F.col("closed"), "anchor_closed")
        .otherwise("low_score")
    )
    reached_relaxed_pass = F.col("closed").isNull() & ~F.col("pass_no").eqNullSafe(
        strict.spec.number
    )
    return with_features(
        false_negatives, [*strict.spec.comparisons, *relaxed.spec.comparisons]
    ).select(
        *PAIR_KEY,
        "linked_anchor_id",
        reason.alias("reason"),
        F.when(shares_block(strict.spec.keys), strict.model.probability()).alias(
            "strict_probability"
        ),
        F.when(
            shares_block(relaxed.spec.keys) & reached_relaxed_pass,
            relaxed.model.probability(),
        ).alias("relaxed_probability"),
    )


def measure_ranking(examples: DataFrame, matchers: Sequence[Matcher]) -> DataFrame:
    """Compute each matcher's exact ROC AUC and Brier score from its label counts at each distinct probability."""
    model_keys = ["model_version", "pass_no"]
    label_counts = (
        score_examples(examples, matchers)
        .groupBy(*model_keys, "probability")
        .agg(
            F.count_if("is_match").alias("trues"),
            F.count_if(~F.col("is_match")).alias("falses"),
        )
    )
    totals = (
        with_cumulative_weights(label_counts, model_keys, "falses")
        .groupBy(*model_keys)
        .agg(
            F.sum("trues").alias("trues"),
            F.sum("falses").alias("falses"),
            F.expr("sum(trues * (below + falses / 2)) AS wins"),
            F.expr(
                "sum(trues * pow(1 - probability, 2) + falses * pow(probability, 2)) AS loss"
            ),
        )
    )
    model_rows = [(spec.model_version, spec.number) for spec, _ in matchers]
    all_models = literal_table(
        examples.sparkSession, model_rows, "model_version int, pass_no int"
    )
    return all_models.join(totals, model_keys, "left").selectExpr(
        *model_keys,
        "zeroifnull(trues + falses) AS examples",
        "zeroifnull(trues) AS matches",
        "try_divide(wins, double(trues) * falses) AS roc_auc",
        "loss / (trues + falses) AS brier",
    )


def evaluate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each pass's saved model against the labels at thresholds from 5% to 95%, for threshold tuning."""
    linkage = Linkage.from_folder(spark, data_dir)
    return sweep_thresholds(linkage.examples, linkage.matchers)


def link_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision and recall of the final links against the labels, per feed."""
    linkage = Linkage.from_folder(spark, data_dir)
    return measure_links(linkage.links, linkage.judged)


def missed_match_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stage at which each false negative was dropped."""
    linkage = Linkage.from_folder(spark, data_dir)
    return explain_misses(linkage.links, linkage.judged, *linkage.matchers)


def matcher_ranking_quality(
    spark: SparkSession, data_dir: str, versions: Sequence[int] = (1, 2)
) -> DataFrame:
    """Compare saved model versions on threshold-independent metrics."""
    linkage = Linkage.from_folder(spark, data_dir)
    passes = [
        replace(spec, model_version=version)
        for version in versions
        for spec in linkage.passes
    ]
    return measure_ranking(
        linkage.examples, load_matchers(linkage.tables[MODEL_TABLE], passes)
    )
