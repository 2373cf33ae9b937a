"""Jobs for each step of linking the standard feeds: candidate pairs, scores, links and unmatched records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from placelink.logs import log_match_counts
from placelink.operators.assignment import link_one_to_one
from placelink.operators.candidates import with_records
from placelink.operators.compare import pair_features
from placelink.operators.crosswalk import match_counts, rank_links, translate_ids
from placelink.operators.link import decision, score_candidate_pairs
from placelink.operators.master import CONTACT_FIELDS
from placelink.operators.standardize import filter_anchor_records
from placelink.plans.linkage import Linkage
from placelink.sources.tables import open_tables
from placelink.specs import PAIR_KEY, PASSES, RECORD_KEY, RELAXED, STRICT, PassSpec

ENRICHED_COLUMNS = ("name", "address", "city", "phone", "category")


def strict_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six comparison features for candidate pairs blocked on zip and house number."""
    return pair_features(Linkage.from_folder(spark, data_dir).records, STRICT)


def score_strict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-odds and match probability of each strict pair under the saved model."""
    linkage = Linkage.from_folder(spark, data_dir)
    strict, _ = linkage.matchers
    return score_candidate_pairs(linkage.records, strict).select(
        *PAIR_KEY, strict.model.margin().alias("margin"), "probability"
    )


def relaxed_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven comparison features for pairs of records unmatched by the strict pass, blocked on zip."""
    return pair_features(
        Linkage.from_folder(spark, data_dir).cascade.input_of(1), RELAXED
    )


def score_relaxed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match probability of each relaxed pair, and whether it is accepted, rescued or rejected."""
    linkage = Linkage.from_folder(spark, data_dir)
    _, relaxed = linkage.matchers
    scored = score_candidate_pairs(linkage.cascade.input_of(1), relaxed)
    return scored.select(
        *PAIR_KEY, "probability", decision(relaxed.spec).alias("decision")
    )


def link_strict_pass(
    spark: SparkSession, data_dir: str, spec: PassSpec = STRICT
) -> DataFrame:
    """Link each external record to its most probable anchor at the same zip and house number."""
    return _build_logged_linkage(spark, data_dir, [spec]).links


def link_two_passes(
    spark: SparkSession, data_dir: str, passes: Sequence[PassSpec] = PASSES
) -> DataFrame:
    """Run the strict pass, then the relaxed pass on the unmatched records, and return the links from both."""
    return _build_logged_linkage(spark, data_dir, passes).links


def links_with_fields(
    spark: SparkSession,
    data_dir: str,
    passes: Sequence[PassSpec],
    fields: Sequence[str],
    anchor_fields: Sequence[str],
) -> DataFrame:
    """Return the links from ``passes``, which may reference model files, with selected standardized fields.

    The external record's ``fields`` keep their names, and the ``anchor_fields`` are prefixed with ``anchor_``. Nulls
    and empty strings are preserved.
    """
    linkage = _build_logged_linkage(spark, data_dir, passes)
    output_columns = dict.fromkeys(
        [
            *linkage.links.columns,
            *fields,
            *(f"anchor_{field}" for field in anchor_fields),
        ]
    )
    return with_records(linkage.links, linkage.records).select(*output_columns)


def one_to_one_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict pass, assigning each anchor at most one record from each feed."""
    linkage = Linkage.from_folder(spark, data_dir)
    strict, _ = linkage.matchers
    return link_one_to_one(linkage.records, strict)


def enrich_links(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ENRICHED_COLUMNS
) -> DataFrame:
    """Rank links by confidence and add the zip and the given ``columns`` from both standardized records."""
    linkage = Linkage.from_folder(spark, data_dir)
    record_columns = dict.fromkeys(
        ["zip", *columns, *(f"anchor_{column}" for column in columns)]
    )
    enriched = with_records(rank_links(linkage.links), linkage.records)
    return enriched.select(
        *PAIR_KEY, "probability", "pass_no", "link_rank", *record_columns
    )


def translate_feed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate a business's id in one external feed to its ids in the others."""
    return translate_ids(Linkage.from_folder(spark, data_dir).links)


def unmatched_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchor places with no match in any external feed."""
    anchors = filter_anchor_records(
        Linkage.from_folder(spark, data_dir).cascade.leftovers
    )
    return anchors.selectExpr(
        "state", "source_id AS anchor_id", *CONTACT_FIELDS, "lat", "lon"
    )


def new_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external records with no match in the anchor table, with their contact fields."""
    return Linkage.from_folder(spark, data_dir).prospects.select(
        *RECORD_KEY, *CONTACT_FIELDS, "lat", "lon"
    )


def _build_logged_linkage(
    spark: SparkSession, data_dir: str, passes: Sequence[PassSpec]
) -> Linkage:
    linkage = Linkage(open_tables(spark, data_dir), passes=passes)
    log_match_counts(
        match_counts(linkage.links, linkage.cascade.leftovers, linkage.states.frame)
    )
    return linkage
