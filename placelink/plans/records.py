"""Jobs that turn the standard feeds into clean records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from placelink.logs import log_empty_feeds
from placelink.operators.standardize import standardize
from placelink.plans.linkage import Linkage
from placelink.specs import (
    ANCHOR,
    CARE,
    CHAINS,
    EXTERNAL_FEEDS,
    FEEDS,
    HOTELS,
    REVIEWS,
    FeedSpec,
    Repair,
    with_repairs,
)


def clean_records(
    spark: SparkSession, data_dir: str, feeds: Sequence[FeedSpec]
) -> DataFrame:
    """Standardize the feeds' records in the listed states, logging a warning for each state where a feed is empty."""
    linkage = Linkage.from_folder(spark, data_dir, feeds)
    rows_with_id = linkage.raw_rows.filter("source_id IS NOT NULL")
    log_empty_feeds(rows_with_id, linkage.states.frame, [feed.source for feed in feeds])
    return standardize(rows_with_id, feeds)


def standardize_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the anchor places, merging rows with the same id."""
    return clean_records(spark, data_dir, [ANCHOR])


def standardize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the review listings, which have two address lines and no phone."""
    return clean_records(spark, data_dir, [REVIEWS])


def standardize_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the chain stores, which have formatted phone numbers and code-prefixed categories."""
    return clean_records(spark, data_dir, [CHAINS])


def standardize_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the three care files as one feed, stripping notes from facility names."""
    return clean_records(spark, data_dir, [CARE])


def standardize_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the four hotel files as one feed with a single category."""
    return clean_records(spark, data_dir, [HOTELS])


def pool_external_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and standardize the four external feeds into one table, ready for linking."""
    return clean_records(spark, data_dir, EXTERNAL_FEEDS)


def standardize_with_repairs(
    spark: SparkSession, data_dir: str, repairs: Iterable[Repair] = Repair
) -> DataFrame:
    """Standardize all five feeds, repairing phones, zips, categories and coordinates."""
    return clean_records(spark, data_dir, with_repairs(FEEDS, repairs))
