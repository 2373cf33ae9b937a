"""Streaming jobs over raw rows: file ingestion, deduplication, record merging and missing-value counts.

None of these uses a watermark, because late rows must never be dropped. Their state therefore grows
with the number of distinct keys, so use the RocksDB state store on a cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.operators.standardize import union_feeds, standardize
from placelink.operators.states import StateList
from placelink.sources.deliveries import (
    ROW_SCHEMA,
    Delivery,
    assign_line_ids,
    open_quarantine_table,
)
from placelink.sources.versioned import VersionedTable
from placelink.specs import (
    DATABASE_FEEDS,
    FILE_FEEDS,
    RECORD_KEY,
    REVIEW_LISTINGS,
    ROLES,
    FeedSpec,
    TableSpec,
)
from placelink.streaming.sinks import (
    AVAILABLE_NOW,
    MaintainedTable,
    Trigger,
    for_each_version,
)

CHANGE_TIME_COLUMN = "updated_at"


def ingest_deliveries(
    lines: DataFrame,
    states: StateList,
    folder: str,
    feeds: Sequence[FeedSpec] = FILE_FEEDS,
    trigger: Trigger = AVAILABLE_NOW,
) -> MaintainedTable:
    """Append valid rows from incoming CSV files to ``rows``, and malformed input to ``quarantine``.

    All lines of a file must arrive in one micro-batch, as they do from ``read_lines(spark.readStream, ...)``.
    Missing ids continue from the previous version's high-water mark, so they are unique and stable on replay.
    """
    spark = lines.sparkSession
    rows = VersionedTable(
        spark,
        f"{folder}/rows",
        keys=(),
        schema=f"{ROW_SCHEMA}, file_id bigint, path string",
    )
    quarantine = open_quarantine_table(spark, f"{folder}/quarantine", append_only=True)
    used_ids = VersionedTable(
        spark, f"{folder}/used_ids", keys=(), schema="line_id bigint, file_id bigint"
    )
    max_id_exprs = [
        F.zeroifnull(F.max(name)).alias(name) for name in used_ids.schema.names
    ]

    def ingest_batch(batch: DataFrame, version: int) -> None:
        if "line_id" not in batch.columns:
            batch = assign_line_ids(
                batch, *used_ids.read(version - 1).agg(*max_id_exprs).first()
            )
            used_ids.commit(batch.agg(*max_id_exprs), version=version)
        delivery = Delivery(batch, feeds)
        delivery.set_aside(quarantine, version)
        rows.commit(states.restrict(delivery.rows()), version=version)

    return MaintainedTable(
        for_each_version(lines, folder, ingest_batch, trigger), rows.read
    )


def drop_redeliveries(
    rows: DataFrame,
    folder: str,
    table: TableSpec = REVIEW_LISTINGS,
    trigger: Trigger = AVAILABLE_NOW,
) -> MaintainedTable:
    """Deduplicate a stream on the table's declared columns, appending each version of a listing once.

    Null equals null, and NaN equals NaN. Rows without an id are dropped. This uses an aggregation because
    streaming ``dropDuplicates`` shuffles every copy of a row to the same task.
    """
    columns = [table.roles[role] for role in ROLES if role in table.roles]
    new_versions = (
        rows.filter(F.col(table.roles["source_id"]).isNotNull())
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("in_one_batch"))
        .filter("in_one_batch")
    )
    return _start_upsert_query(new_versions.select(*columns), (), folder, trigger)


def maintain_records(
    streams: Mapping[str, DataFrame],
    feeds: Sequence[FeedSpec],
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> MaintainedTable:
    """Incrementally upsert the feeds' standardized records, each with its ``row_count`` and ``last_updated_at``."""
    raw_rows = union_feeds(streams, feeds, keep=[CHANGE_TIME_COLUMN])
    records = standardize(
        raw_rows,
        feeds,
        F.count("*").alias("row_count"),
        F.max(CHANGE_TIME_COLUMN).alias("last_updated_at"),
    )
    return _start_upsert_query(records, RECORD_KEY, folder, trigger)


def maintain_feed_health(
    streams: Mapping[str, DataFrame],
    folder: str,
    feeds: Sequence[FeedSpec] = DATABASE_FEEDS,
    trigger: Trigger = AVAILABLE_NOW,
) -> MaintainedTable:
    """Maintain counts of rows and of missing ids, ZIP codes and coordinates, by feed, raw state and UTC change date."""
    utc_day = F.date_from_unix_date(
        F.floor(F.unix_seconds(CHANGE_TIME_COLUMN) / 86_400).cast("int")
    )
    counts = (
        union_feeds(streams, feeds, keep=[CHANGE_TIME_COLUMN])
        .groupBy("source", "state", utc_day.alias("change_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(source_id IS NULL) AS no_id"),
            F.expr("count_if(zip IS NULL OR zip = '') AS no_zip"),
            F.expr("count_if(latitude IS NULL OR longitude IS NULL) AS no_point"),
        )
    )
    return _start_upsert_query(
        counts, ["source", "state", "change_date"], folder, trigger
    )


def _start_upsert_query(
    agg_df: DataFrame, keys: Sequence[str], folder: str, trigger: Trigger
) -> MaintainedTable:
    table = VersionedTable(agg_df.sparkSession, f"{folder}/rows", keys, agg_df.schema)
    query = for_each_version(
        agg_df,
        folder,
        lambda batch, version: table.commit(batch, version=version),
        trigger,
    )
    return MaintainedTable(query, table.read)
