"""Jobs that resolve records into businesses: master data, duplicate detection and operator groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelink.operators.clusters import (
    cluster_records,
    group_by_shared_phones,
    merge_prospects,
)
from placelink.operators.lookalikes import find_near_duplicate_pairs
from placelink.operators.master import (
    build_master_records,
    find_gap_fills,
    with_primary_record_key,
)
from placelink.operators.standardize import union_feeds
from placelink.plans.linkage import Linkage
from placelink.sources.scratch import create_scratch_folder
from placelink.sources.tables import open_tables
from placelink.sources.versioned import VersionedTable
from placelink.specs import CARE, HOTELS, RECORD_KEY


def master_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the master table: each business's best contact fields and all its feed ids."""
    linkage = Linkage.from_folder(spark, data_dir)
    businesses = build_master_records(linkage.records, linkage.links)
    table = VersionedTable(
        spark,
        output or create_scratch_folder(spark, "master"),
        RECORD_KEY,
        businesses.schema,
    )
    table.replace(businesses)
    return table.read()


def business_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record to its business's primary record, giving the master table's ids as fixed-size rows."""
    linkage = Linkage.from_folder(spark, data_dir)
    return with_primary_record_key(linkage.records, linkage.links).select(
        *RECORD_KEY, "lead_source", "lead_id", "probability"
    )


def anchor_gap_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing anchor contact values that linked feeds can fill, each with its source record."""
    linkage = Linkage.from_folder(spark, data_dir)
    return find_gap_fills(linkage.records, linkage.links)


def lookalike_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate records with different ids, among the anchors or among the external records."""
    return find_near_duplicate_pairs(Linkage.from_folder(spark, data_dir).records)


def business_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records into the connected components formed by links and near-duplicate pairs."""
    linkage = Linkage.from_folder(spark, data_dir)
    clustered = cluster_records(linkage.records, linkage.links)
    return clustered.select(
        *RECORD_KEY, "lead_source", "lead_id", "cluster_size", "cluster_anchors"
    )


def distinct_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the businesses missing from the anchor table, deduplicated across feeds and ids."""
    linkage = Linkage.from_folder(spark, data_dir)
    return merge_prospects(cluster_records(linkage.records, linkage.links))


def operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hotels and care facilities across states by owner or manager, inferred from shared phone numbers."""
    return group_by_shared_phones(
        union_feeds(open_tables(spark, data_dir), [CARE, HOTELS])
    )
