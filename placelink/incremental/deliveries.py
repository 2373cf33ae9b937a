"""Upsert partial CSV deliveries into a persisted table of cleansed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from placelink.operators.standardize import RECORD_SCHEMA, union_feeds, standardize
from placelink.operators.states import StateList
from placelink.plans.linkage import Linkage
from placelink.sources.deliveries import Delivery, open_quarantine_table
from placelink.sources.scratch import create_scratch_folder
from placelink.sources.tables import LINE_TABLE
from placelink.sources.versioned import VersionedTable
from placelink.specs import FILE_FEEDS, RECORD_KEY, FeedSpec


def upsert_delivery(
    records_table: VersionedTable,
    delivery: Delivery,
    states: StateList,
    feeds: Sequence[FeedSpec] = FILE_FEEDS,
) -> DataFrame:
    """Upsert the delivered records, overwriting matching rows in full. No rows are deleted.

    Returns the table with each record's ``outcome``: inserted, updated, unchanged or untouched.
    """
    tables = {
        table.name: delivery.table(table) for feed in feeds for table in feed.tables
    }
    incoming_df = standardize(states.restrict(union_feeds(tables, feeds)), feeds)
    outcomes_df = records_table.merge(incoming_df).select(*RECORD_KEY, "outcome")
    return (
        records_table.read()
        .join(outcomes_df, list(RECORD_KEY), "left")
        .fillna({"outcome": "untouched"})
    )


def upsert_csv_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered CSV files into the table of chain, care and hotel records in ``output``.

    The first call performs an initial load from the standard feeds.
    """
    linkage = Linkage.from_folder(spark, data_dir, FILE_FEEDS)
    output_dir = output or create_scratch_folder(spark, "stored-records")
    records_table = VersionedTable(
        spark, f"{output_dir}/records", RECORD_KEY, RECORD_SCHEMA
    )
    if not records_table.latest_version():
        records_table.replace(standardize(linkage.raw_rows, linkage.feeds))
    delivery = Delivery(linkage.tables[LINE_TABLE])
    delivery.set_aside(open_quarantine_table(spark, f"{output_dir}/quarantine"))
    return upsert_delivery(records_table, delivery, linkage.states)
