"""Jobs that search for matches missed by blocking on zip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placelink.operators.extra_passes import (
    match_by_distance,
    match_by_phone,
    match_by_rare_words,
)
from placelink.operators.wide_search import (
    find_pairs_on_any_key,
    find_similar_text_pairs,
)
from placelink.plans.linkage import Linkage


def multi_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs that match on zip and house number, city and name, city and address, or coordinates."""
    return find_pairs_on_any_key(Linkage.from_folder(spark, data_dir).records)


def approx_text_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs anywhere within a state by fuzzy matching on name and address."""
    return find_similar_text_pairs(Linkage.from_folder(spark, data_dir).records)


def link_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link unmatched external records to anchors with the same phone number."""
    linkage = Linkage.from_folder(spark, data_dir)
    return match_by_phone(linkage.prospects, linkage.records)


def link_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link unmatched external records to similarly named anchors within 100 metres."""
    linkage = Linkage.from_folder(spark, data_dir)
    return match_by_distance(linkage.prospects, linkage.records)


def link_by_rare_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link unmatched external records to anchors in the same city that share their rare name tokens."""
    linkage = Linkage.from_folder(spark, data_dir)
    return match_by_rare_words(linkage.prospects, linkage.records)
