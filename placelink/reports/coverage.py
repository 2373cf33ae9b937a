"""Reports on anchor table coverage, overlap between feeds and prospect locations."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelink.functions.contact import (
    is_full_zip,
    null_if_unknown_phone,
    null_if_unknown,
)
from placelink.operators.candidates import anchor_side, with_records
from placelink.operators.frames import explode_rows, union_all
from placelink.operators.link import get_linked_record_keys
from placelink.operators.standardize import filter_anchor_records
from placelink.plans.linkage import Linkage
from placelink.specs import ANCHOR_SOURCE, EXTERNAL_SOURCES


def summarise_linkage(linkage: Linkage) -> DataFrame:
    """Count raw rows, records and link outcomes for every listed state and feed, including empty ones."""
    sources = F.explode(F.lit([feed.source for feed in linkage.feeds])).alias("source")
    combined = union_all(
        [
            linkage.states.frame.select("state", sources),
            linkage.raw_rows.selectExpr("state", "source", "true AS is_row"),
            linkage.records.selectExpr("state", "source", "true AS is_record"),
            get_linked_record_keys(linkage.links).select("state", "source", "pass_no"),
        ]
    )
    record_count = F.count("is_record")
    return combined.groupBy("state", "source").agg(
        F.count("is_row").alias("raw_rows"),
        record_count.alias("records"),
        *(
            F.count_if(F.col("pass_no") == spec.number).alias(
                f"linked_pass_{spec.number}"
            )
            for spec in linkage.passes
        ),
        (record_count - F.count("pass_no")).alias("unlinked"),
        (record_count == 0).alias("is_empty"),
    )


def find_covered_anchors(
    links: DataFrame, sources: Sequence[str] = EXTERNAL_SOURCES
) -> DataFrame:
    """Return one row per linked anchor, with a ``with_<source>`` flag for each feed."""
    flags = (
        F.bool_or(F.col("source") == source).alias(f"with_{source}")
        for source in sources
    )
    return links.groupBy("state", "anchor_id").agg(*flags)


def count_overlap(
    links: DataFrame, sources: Sequence[str] = EXTERNAL_SOURCES
) -> DataFrame:
    """For each pair of feeds, count the anchors covered by each and by both, and compute the Jaccard index."""

    def build_overlap_metrics(a: str, b: str) -> dict[str, object]:
        in_a = F.col(f"with_{a}")
        in_b = F.col(f"with_{b}")
        return {
            "source_a": a,
            "source_b": b,
            "anchors_a": F.count_if(in_a),
            "anchors_b": F.count_if(in_b),
            "shared": F.count_if(in_a & in_b),
            "jaccard": F.try_divide(F.count_if(in_a & in_b), F.count_if(in_a | in_b)),
        }

    pairs = itertools.combinations(sorted(sources), 2)
    return find_covered_anchors(links, sources).agg(
        explode_rows(build_overlap_metrics(a, b) for a, b in pairs)
    )


def count_coverage(
    records: DataFrame, links: DataFrame, sources: Sequence[str] = EXTERNAL_SOURCES
) -> DataFrame:
    """Count anchors and per-feed coverage by state and category, with subtotals and a grand total."""
    anchors = anchor_side(records, ["state", "category"])
    covered_anchors = find_covered_anchors(links, sources).withColumn(
        "is_linked", F.lit(True)
    )
    grain = F.get(
        F.lit(["state_category", "state", "category", "all"]),
        F.grouping_id().cast("int"),
    )
    flags = [f"with_{source}" for source in sources]
    counts = (
        anchors.join(covered_anchors, ["state", "anchor_id"], "left")
        .cube("state", "category")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("anchors"),
            F.count("is_linked").alias("linked"),
            *(F.count_if(flag).alias(flag) for flag in flags),
        )
    )
    return counts.selectExpr(
        "grain",
        "state",
        "category",
        "anchors",
        "linked",
        *flags,
        "linked / anchors AS linked_share",
    )


def count_field_agreement(records: DataFrame, links: DataFrame) -> DataFrame:
    """Count links whose values match, differ or are missing on one or both sides, by feed, pass and field."""

    def compare(field: str) -> Column:
        external = null_if_unknown(field)
        anchor = null_if_unknown(field, "anchor_")
        return (
            F.when(external == anchor, "agreeing")
            .when(external != anchor, "differing")
            .when(external.isNotNull(), "only_external")
            .when(anchor.isNotNull(), "only_anchor")
            .otherwise("neither")
        )

    fields = explode_rows(
        {"field": f, "verdict": compare(f)}
        for f in ("name", "address", "city", "category", "phone")
    )
    labels = ("agreeing", "differing", "only_external", "only_anchor", "neither")
    return (
        with_records(links, records)
        .select("source", "pass_no", fields)
        .groupBy("source", "pass_no", "field")
        .agg(
            F.count("*").alias("links"),
            *(F.count_if(F.col("verdict") == label).alias(label) for label in labels),
        )
    )


def map_categories(records: DataFrame, links: DataFrame) -> DataFrame:
    """Map each feed category to its most frequently linked anchor category."""
    pairs = with_records(links, records).filter(
        "category != '' AND anchor_category != ''"
    )
    return (
        pairs.groupBy("source", "category", "anchor_category")
        .agg(F.count("*").alias("votes"))
        .groupBy("source", "category")
        .agg(
            F.min_by(
                "anchor_category", F.struct(-F.col("votes"), "anchor_category")
            ).alias("anchor_category"),
            F.sum("votes").alias("links"),
            F.max("votes").alias("agreeing"),
            (F.max("votes") / F.sum("votes")).alias("agreeing_share"),
        )
    )


def rank_hotspots(
    prospects: DataFrame, records: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each state's ``top_n`` well-formed ZIP codes by prospect count."""
    is_prospect = F.col("source") != ANCHOR_SOURCE
    rank = F.row_number().over(
        Window.partitionBy("state").orderBy(F.desc("prospects"), "zip")
    )
    return (
        prospects.unionByName(filter_anchor_records(records))
        .filter(is_full_zip(F.col("zip")))
        .groupBy("state", "zip")
        .agg(
            F.count_if(is_prospect).alias("prospects"),
            F.count_if(is_prospect & null_if_unknown_phone("phone").isNotNull()).alias(
                "with_phone"
            ),
            F.count_if(~is_prospect).alias("anchors"),
            (F.count_if(is_prospect) / F.count("*")).alias("untapped_share"),
        )
        .filter("prospects > 0")
        .select(
            "state",
            "zip",
            rank.alias("zip_rank"),
            "prospects",
            "with_phone",
            "anchors",
            "untapped_share",
        )
        .filter(F.col("zip_rank") <= top_n)
    )


def linkage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input rows, records linked in each pass and unlinked records by state and feed."""
    return summarise_linkage(Linkage.from_folder(spark, data_dir))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of businesses shared by each pair of external feeds."""
    return count_overlap(Linkage.from_folder(spark, data_dir).links)


def coverage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's coverage of anchor places by state and category."""
    linkage = Linkage.from_folder(spark, data_dir)
    return count_coverage(linkage.records, linkage.links)


def link_field_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often linked records match, conflict with or enrich the anchor's contact data."""
    linkage = Linkage.from_folder(spark, data_dir)
    return count_field_agreement(linkage.records, linkage.links)


def category_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mapping from each feed's categories to anchor categories."""
    linkage = Linkage.from_folder(spark, data_dir)
    return map_categories(linkage.records, linkage.links)


def prospect_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten ZIP codes with the most new prospects in each state, for sales planning."""
    linkage = Linkage.from_folder(spark, data_dir)
    return rank_hotspots(linkage.prospects, linkage.records)
