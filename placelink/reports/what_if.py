"""What-if analysis of how links change with different thresholds, different models or repaired input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.operators.candidates import Blocks
from placelink.operators.frames import union_all
from placelink.operators.link import (
    Cascade,
    find_accepted_pairs,
    select_best_matches,
    is_accepted,
    diff_links,
    run_link_pass,
)
from placelink.operators.trees import Matcher, load_matchers
from placelink.parallel import map_concurrently
from placelink.plans.linkage import Linkage
from placelink.sources.scratch import materialize
from placelink.sources.tables import MODEL_TABLE
from placelink.specs import ANCHOR_SOURCE, PAIR_KEY, RECORD_KEY, with_repairs


def count_links_by_threshold(
    records: DataFrame,
    strict: Matcher,
    relaxed: Matcher,
    threshold_pcts: Sequence[int] = (70, 80, 90, 95),
) -> DataFrame:
    """Count the outcomes of two-pass linkage at each threshold, scoring every pair only once.

    A record's best strict pair does not depend on the threshold, so its probability (``hold``) is the cutoff
    below which the first pass links the record. The second pass scores the records unlinked at the highest
    threshold, then keeps, for each threshold, the pairs in which both records are still unlinked.
    """

    def with_min_threshold(matcher: Matcher) -> Matcher:
        return matcher._replace(
            spec=replace(matcher.spec, threshold=min(threshold_pcts) / 100)
        )

    strict_links = materialize(
        run_link_pass(records, with_min_threshold(strict)), "links"
    )
    anchor_cutoffs = strict_links.groupBy(
        "state", F.lit(ANCHOR_SOURCE), "anchor_id"
    ).agg(F.max("probability"))
    cutoffs = strict_links.selectExpr(*RECORD_KEY, "probability AS hold").union(
        anchor_cutoffs
    )
    records_with_cutoff = records.join(cutoffs, list(RECORD_KEY), "left").fillna(
        {"hold": 0.0}
    )
    unlinked_records = materialize(
        records_with_cutoff.filter(F.col("hold") <= max(threshold_pcts) / 100),
        "leftovers",
    )
    blocks = Blocks(
        unlinked_records, relaxed.spec.keys, fold_on=[*relaxed.spec.fields, "hold"]
    )

    exploded_pcts = F.explode(F.lit(list(threshold_pcts)))
    threshold = F.col("threshold_pct") / 100
    eligible_pairs = (
        find_accepted_pairs(blocks, with_min_threshold(relaxed))
        .withColumn("threshold_pct", exploded_pcts)
        .filter(
            (F.greatest("hold", "anchor_hold") <= threshold)
            & is_accepted(threshold, relaxed.spec.rescue)
        )
    )
    links = union_all(
        [
            strict_links.withColumn("threshold_pct", exploded_pcts).filter(
                F.col("probability") > threshold
            ),
            blocks.unfold(
                select_best_matches(eligible_pairs, keys=["threshold_pct", *RECORD_KEY])
            ),
        ]
    )
    link_counts = links.groupBy("threshold_pct").agg(
        F.count("pass_no").alias("strict_links"),
        F.count_if(F.col("pass_no").isNull()).alias("relaxed_links"),
        F.count_if(F.col("probability") <= threshold).alias("rescued_links"),
        F.count_distinct("state", "anchor_id").alias("linked_anchors"),
    )
    is_anchor = F.col("source") == ANCHOR_SOURCE
    record_counts = records.agg(
        F.count_if(~is_anchor).alias("externals"),
        F.count_if(is_anchor).alias("anchors"),
    )
    return (
        record_counts.withColumn("threshold_pct", exploded_pcts)
        .join(link_counts, "threshold_pct", "left")
        .fillna(0)
        .selectExpr(
            *("threshold_pct", "strict_links", "relaxed_links", "rescued_links"),
            "externals - strict_links - relaxed_links AS unlinked_externals",
            "anchors - linked_anchors AS unlinked_anchors",
        )
    )


def threshold_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links, prospects and unmatched anchors at thresholds of 70%, 80%, 90% and 95%."""
    linkage = Linkage.from_folder(spark, data_dir)
    return count_links_by_threshold(linkage.records, *linkage.matchers)


def compare_model_versions(
    spark: SparkSession, data_dir: str, trial_version: int = 2
) -> DataFrame:
    """Return the links that would change if the trial models replaced the current ones."""
    linkage = Linkage.from_folder(spark, data_dir)
    trial_passes = [
        replace(spec, model_version=trial_version) for spec in linkage.passes
    ]
    trial_cascade = Cascade(
        linkage.records, load_matchers(linkage.tables[MODEL_TABLE], trial_passes)
    )
    link_diff = diff_links(
        *map_concurrently(
            spark, lambda run: run.links, [linkage.cascade, trial_cascade]
        )
    )
    new_columns = ("anchor_id AS new_anchor_id", "probability AS new_probability")
    changed_links = link_diff.filter("outcome != 'kept'")
    return changed_links.selectExpr(
        *RECORD_KEY, "old_anchor_id", "old_probability", *new_columns, "outcome"
    )


def link_with_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare links before and after input repairs, marking each as added, removed, moved or kept."""
    baseline = Linkage.from_folder(spark, data_dir)
    repaired = Linkage(
        baseline.tables, with_repairs(baseline.feeds), states=baseline.states
    )
    link_diff = diff_links(
        *map_concurrently(spark, lambda run: run.links, [baseline, repaired])
    )
    return link_diff.select(
        *PAIR_KEY, "probability", "pass_no", "old_anchor_id", "outcome"
    )
