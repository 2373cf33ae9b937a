"""Data stewardship reports: manual review queues, audit samples and score explanations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelink.operators.candidates import Blocks
from placelink.operators.frames import prevent_inlining, explode_rows, union_all
from placelink.operators.link import (
    find_accepted_pairs,
    is_accepted,
    run_link_pass,
    unlinked,
    with_scores,
)
from placelink.operators.trees import Matcher
from placelink.plans.linkage import Linkage
from placelink.session import get_shuffle_partition_count
from placelink.sources.scratch import materialize
from placelink.specs import PAIR_KEY, RECORD_KEY


def find_doubts(
    records: DataFrame,
    matchers: Sequence[Matcher],
    near_miss: float = 0.6,
    close_call: float = 0.05,
) -> DataFrame:
    """Return external records that need manual review, with the proposed anchor and the best alternative.

    Each record is evaluated in the pass that linked it, or in the last pass if it is unlinked. The reason is
    ``near_miss`` if it is unlinked but has a pair above that probability, ``close_call`` if its link beats
    the best alternative by less than that margin, and ``rescued`` if only the rescue rule linked it.
    """
    pass_links = []
    for matcher in matchers[:-1]:
        pass_links.append(
            materialize(
                _select_review_candidates(records, matcher, near_miss=1.0).filter(
                    "linked"
                ),
                "shortlists",
            )
        )
        records = materialize(unlinked(records, pass_links[-1]), "leftovers")
    candidates = union_all(
        [*pass_links, _select_review_candidates(records, matchers[-1], near_miss)]
    )

    is_linked = F.col("linked")
    probability = F.col("probability")
    reason = (
        F.when(~is_linked & (probability > near_miss), "near_miss")
        .when(
            is_linked
            & (F.round(probability - F.col("rival_probability"), 9) < close_call),
            "close_call",
        )
        .when(is_linked & (probability <= F.col("threshold")), "rescued")
    )
    queue = candidates.select(
        *PAIR_KEY,
        "probability",
        "rival_anchor_id",
        "rival_probability",
        reason.alias("reason"),
    )
    return queue.filter("reason IS NOT NULL")


def sample_links(links: DataFrame, size: int = 50, seed: int = 0) -> DataFrame:
    """Return a uniform sample of up to ``size`` links per feed and pass, with sampling weights.

    Links are selected by a hash of the record key, so the sample does not depend on row order or partitioning.
    """
    group_keys = ["source", "pass_no"]
    sample_window = Window.partitionBy(*group_keys).orderBy(
        F.xxhash64(F.lit(seed), *RECORD_KEY), *RECORD_KEY
    )
    sampled = links.withColumn("draw_no", F.row_number().over(sample_window)).filter(
        F.col("draw_no") <= size
    )
    group_sizes = links.groupBy(*group_keys).agg(F.count("*").alias("group_links"))
    weight = F.col("group_links") / F.least("group_links", F.lit(size))
    return sampled.join(group_sizes, group_keys).select(
        *links.columns, "group_links", weight.alias("sample_weight")
    )


def compute_shapley_values(pairs: DataFrame, matcher: Matcher) -> DataFrame:
    """Compute each feature's exact Shapley value for each pair's margin, against an all-zero baseline.

    The model is evaluated once for every subset of the features, and a Shapley value is a fixed weighted
    sum of those margins.
    """
    features = matcher.spec.features
    n_features = len(features)
    subsets = range(2 ** len(features))

    def get_shapley_weight(index: int, subset: int) -> int:
        """Return the subset's weight as a permutation count, negated if the subset excludes the feature."""
        n_preceding = (subset & ~(1 << index)).bit_count()
        return (
            (1 if subset >> index & 1 else -1)
            * factorial(n_preceding)
            * factorial(n_features - n_preceding - 1)
        )

    def build_contribution(index: int) -> Column:
        weights = ", ".join(
            str(get_shapley_weight(index, subset)) for subset in subsets
        )
        return F.expr(
            f"round(sum(worth * array({weights})[subset]) / {factorial(n_features)}, 9) AS contribution_{index}"
        )

    value_exprs = [
        f"{feature} AS value_{index}" for index, feature in enumerate(features)
    ]
    masked_exprs = [
        f"getbit(subset, {index}) * value_{index} AS {feature}"
        for index, feature in enumerate(features)
    ]
    contributions = (
        pairs.repartition(get_shuffle_partition_count(pairs.sparkSession), *PAIR_KEY)
        .selectExpr(
            *PAIR_KEY, *value_exprs, f"explode(sequence(0, {subsets[-1]})) AS subset"
        )
        .selectExpr("*", *masked_exprs)
        .withColumn("worth", prevent_inlining(matcher.model.margin()))
        .groupBy(*PAIR_KEY, *(f"value_{index}" for index in range(n_features)))
        .agg(
            F.expr("sum(IF(subset = 0, worth, 0)) AS base_margin"),
            *map(build_contribution, range(n_features)),
        )
    )
    feature_rows = explode_rows(
        {
            "feature": feature,
            "feature_value": F.col(f"value_{index}"),
            "base_margin": F.col("base_margin"),
            "contribution": F.col(f"contribution_{index}"),
        }
        for index, feature in enumerate(features)
    )
    return contributions.select(*PAIR_KEY, feature_rows)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manual review queue: rescue-rule links, ambiguous matches and near misses."""
    linkage = Linkage.from_folder(spark, data_dir)
    return find_doubts(linkage.records, linkage.matchers)


def audit_sample_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 50 links per feed and pass, for an accuracy audit."""
    return sample_links(Linkage.from_folder(spark, data_dir).links)


def explain_strict_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each strict link's log-odds into the contributions of its six features."""
    linkage = Linkage.from_folder(spark, data_dir)
    strict, _ = linkage.matchers
    return compute_shapley_values(
        run_link_pass(linkage.records, strict, keep=strict.spec.features), strict
    )


def _select_review_candidates(
    records: DataFrame, matcher: Matcher, near_miss: float
) -> DataFrame:
    """Return each external record's link in a pass (or its best pair if unlinked) and the best alternative.

    A screened pass returns only records with an accepted pair or one above ``near_miss``. After that prefilter,
    all their pairs are scored, so the best alternative is exact however low its score is.
    """
    spec = matcher.spec
    blocks = Blocks(records, spec.keys, fold_on=spec.fields, second_anchors=True)
    screening_matcher = Matcher(
        replace(spec, threshold=min(spec.threshold, near_miss)), matcher.model
    )
    screened_pairs = (
        find_accepted_pairs(blocks, screening_matcher) if spec.screened else None
    )
    rank_window = Window.partitionBy(*RECORD_KEY, "accepted").orderBy(
        F.desc("probability"), "anchor_id"
    )
    # The top two accepted and top two rejected pairs always include the proposed match and its best alternative.
    return blocks.unfold(
        with_scores(blocks.pairs(of=screened_pairs), matcher)
        .select(
            *PAIR_KEY,
            "probability",
            is_accepted(spec.threshold, spec.rescue).alias("accepted"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place <= 2")
        .groupBy(*RECORD_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(-probability, anchor_id, probability, accepted))) AS best"
            )
        )
        .selectExpr(
            "*",
            "coalesce(get(filter(best, pair -> pair.accepted), 0), best[0]) AS proposal",
        )
        .selectExpr(
            "*",
            "get(filter(best, pair -> pair.anchor_id != proposal.anchor_id), 0) AS rival",
        )
        .selectExpr(
            *RECORD_KEY,
            *(
                "proposal.anchor_id",
                "proposal.probability",
                "proposal.accepted AS linked",
            ),
            *(
                "rival.anchor_id AS rival_anchor_id",
                "rival.probability AS rival_probability",
            ),
        )
        .withColumns(
            {"pass_no": F.lit(spec.number), "threshold": F.lit(spec.threshold)}
        )
    )
