"""Tune each matcher's tree depth, number of trees and threshold using cross-validation grouped by state."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelink.learning.boosting import BoostingParams, model_table, train_matcher
from placelink.operators.frames import alias_columns, union_all
from placelink.operators.trees import Matcher, build_leaf_table, load_matchers
from placelink.parallel import map_concurrently
from placelink.plans.linkage import Linkage
from placelink.reports.accuracy import confusion_counts, derive_metrics
from placelink.sources.scratch import create_scratch_folder
from placelink.sources.tables import literal_table
from placelink.sources.versioned import VersionedTable
from placelink.specs import PASSES, PassSpec

SETTING_KEY = ("pass_no", "depth", "trees", "threshold_pct")

_RESULT_SCHEMA = (
    "pass_no int, depth int, trees int, threshold_pct int, tp bigint, fp bigint, fn bigint, tn bigint, "
    "match_precision double, match_recall double, f1 double, is_best boolean"
)


@dataclass(frozen=True)
class ParamGrid:
    """Hyperparameter values to search, and the number of folds to split the states into."""

    depths: Sequence[int] = (2, 4)
    tree_counts: Sequence[int] = (4, 8, 12)
    threshold_percents: Sequence[int] = (30, 40, 50, 60, 70, 80, 90)
    folds: int = 3


def cross_validate(
    examples: DataFrame, passes: Sequence[PassSpec], grid: ParamGrid = ParamGrid()
) -> DataFrame:
    """Return out-of-fold metrics for each parameter combination. ``is_best`` marks the highest F1 per pass.

    Ties go to the smaller model, then the higher threshold. Boosting is additive, so one ensemble per
    fold and depth is reused for all tree counts and thresholds.
    """
    spark = examples.sparkSession
    fold_no = F.pmod(F.xxhash64("state"), grid.folds)

    def score_fold(trial: tuple[PassSpec, int, int]) -> list[DataFrame]:
        spec, depth, fold = trial
        matcher = train_matcher(
            examples.filter(fold_no != fold),
            spec,
            BoostingParams(max(grid.tree_counts), depth),
        )
        if matcher is None:
            return []
        holdout = examples.filter((fold_no == fold) & (F.col("pass_no") == spec.number))
        stages = (
            {"trees": n, "probability": matcher.model.first_trees(n).probability()}
            for n in grid.tree_counts
        )
        return [
            holdout.select(
                "pass_no", "is_match", *alias_columns({"depth": depth, **stage})
            )
            for stage in stages
        ]

    fold_scores = map_concurrently(
        spark, score_fold, itertools.product(passes, grid.depths, range(grid.folds))
    )
    empty_scores = literal_table(
        spark,
        [],
        "pass_no int, is_match boolean, depth int, trees int, probability double",
    )
    rank_window = Window.partitionBy("pass_no").orderBy(
        F.desc("f1"), "depth", "trees", F.desc("threshold_pct")
    )
    return (
        union_all([empty_scores, *itertools.chain.from_iterable(fold_scores)])
        .withColumn("threshold_pct", F.explode(F.lit(list(grid.threshold_percents))))
        .groupBy(*SETTING_KEY)
        .agg(*confusion_counts(F.col("probability") > F.col("threshold_pct") / 100))
        .select("*", *derive_metrics("match_precision", "match_recall", "f1"))
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )


def tune(
    examples: DataFrame,
    passes: Sequence[PassSpec],
    folder: str,
    grid: ParamGrid = ParamGrid(),
) -> DataFrame:
    """Cross-validate, refit each pass on all its examples with the best parameters, and save the results and models."""
    spark = examples.sparkSession
    results = _result_table(spark, folder)
    results.replace(cross_validate(examples, passes, grid))
    best_matchers = map_concurrently(
        spark,
        lambda setting: train_matcher(examples, *setting),
        _best_settings(results, passes),
    )
    model_table(spark, f"{folder}/models").replace(
        build_leaf_table(spark, best_matchers)
    )
    return results.read()


def load_tuned_matchers(
    spark: SparkSession, folder: str, passes: Sequence[PassSpec] = PASSES
) -> list[Matcher]:
    """Load the best matchers saved by ``tune``, each with its tuned threshold."""
    specs = [spec for spec, _ in _best_settings(_result_table(spark, folder), passes)]
    if len(specs) < len(passes):
        raise ValueError(f"{folder} does not hold a tuned matcher for every pass")
    return load_matchers(model_table(spark, f"{folder}/models").read(), specs)


def tune_matchers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid: ParamGrid = ParamGrid(),
) -> DataFrame:
    """Run a cross-validated grid search and save the best matchers to ``output``."""
    linkage = Linkage.from_folder(spark, data_dir)
    return tune(
        linkage.examples,
        linkage.passes,
        output or create_scratch_folder(spark, "tuning"),
        grid,
    )


def _result_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/results", SETTING_KEY, _RESULT_SCHEMA)


def _best_settings(
    results: VersionedTable, passes: Sequence[PassSpec]
) -> list[tuple[PassSpec, BoostingParams]]:
    best_per_pass = results.read().filter("is_best").collect()
    return [
        (
            replace(spec, threshold=best.threshold_pct / 100),
            BoostingParams(best.trees, best.depth),
        )
        for spec in passes
        for best in best_per_pass
        if best.pass_no == spec.number
    ]
