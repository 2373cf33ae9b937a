"""Feed data quality reports: dropped rows, invalid values, ID conflicts and coordinate outliers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.functions import contact, geo
from placelink.functions.text import strip
from placelink.operators.frames import attach, explode_rows, union_all
from placelink.operators.numbering import compute_exact_medians
from placelink.operators.standardize import (
    filter_anchor_records,
    union_feeds,
    standardize,
)
from placelink.operators.states import StateList
from placelink.plans.linkage import Linkage, get_feed_states
from placelink.sources.scratch import create_scratch_folder
from placelink.sources.tables import open_tables
from placelink.sources.versioned import VersionedTable
from placelink.specs import FEEDS, RECORD_KEY, FeedSpec, TableSpec

_DROPPED_COLUMNS = (
    "table_name",
    "row_seq",
    "state",
    "source_id",
    "reason",
    "suggested_state",
)


def find_dropped_rows(
    tables: Mapping[str, DataFrame],
    states: StateList,
    feeds: Sequence[FeedSpec] = FEEDS,
) -> DataFrame:
    """Return raw rows excluded from linkage, with the reason and the full row in a struct named after its table.

    If trimming and uppercasing an unlisted state yields a listed one, it is returned as ``suggested_state``.
    """

    def select_with_metadata(table: TableSpec) -> DataFrame:
        return tables[table.name].select(
            F.lit(table.name).alias("table_name"),
            (F.col(table.order_column) if table.order_column else F.lit(None))
            .cast("long")
            .alias("row_seq"),
            *(
                F.col(table.roles[role]).cast("string").alias(role)
                for role in ("state", "source_id")
            ),
            F.struct("*").alias(table.name),
        )

    specs = [table for feed in feeds for table in feed.tables]
    rows = states.mark(union_all(map(select_with_metadata, specs)), "state", "listed")
    dropped = rows.filter("NOT listed OR source_id IS NULL").withColumn(
        "mended", F.upper(strip(F.col("state")))
    )
    reason = (
        F.when(F.col("listed"), "no_id")
        .when(F.col("state") != "", "unlisted_state")
        .otherwise("no_state")
    )
    return (
        states.mark(dropped, "mended", "mendable")
        .withColumns(
            {
                "reason": reason,
                "suggested_state": F.expr("IF(mendable AND NOT listed, mended, NULL)"),
            }
        )
        .select(*_DROPPED_COLUMNS, *(table.name for table in specs))
    )


def profile_quality(records: DataFrame) -> DataFrame:
    """Count missing or invalid values in each field used for matching, by feed and state."""
    checks = {
        "no_name": F.col("name") != "",
        "no_address": F.col("address") != "",
        "no_category": F.col("category") != "",
        "odd_house_number": contact.is_digits(F.col("house_number")),
        "bad_zip": contact.is_full_zip(F.col("zip")),
        "bad_phone": F.col("phone") >= contact.MIN_FULL_PHONE,
        "bad_point": geo.is_valid_point(F.col("lat"), F.col("lon")),
    }
    invalid_counts = (
        (F.count("*") - F.count_if(is_valid)).alias(name)
        for name, is_valid in checks.items()
    )
    return records.groupBy("source", "state").agg(
        F.count("*").alias("records"), *invalid_counts
    )


def find_id_conflicts(raw_rows: DataFrame) -> DataFrame:
    """Return IDs whose raw rows conflict on state, name, address or ZIP code, with distinct counts per field."""
    distinct_counts = {
        f"{role}_count": F.count_distinct(role)
        for role in ("state", "name", "address", "zip")
    }
    key_columns = ["source", "source_id"]
    # Each distinct count shuffles another copy of the rows, so filter out single-row IDs first.
    duplicate_ids = (
        raw_rows.groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )
    return (
        attach(raw_rows, duplicate_ids, key_columns)
        .groupBy(*key_columns, "row_count")
        .agg(*(count.alias(name) for name, count in distinct_counts.items()))
        .filter(F.greatest(*distinct_counts) > 1)
    )


def find_coordinate_outliers(
    records: DataFrame, max_distance_m: float = 25_000.0, min_anchors: int = 3
) -> DataFrame:
    """Return records more than ``max_distance_m`` from the median anchor coordinates of their ZIP code."""
    lat, lon = F.col("lat"), F.col("lon")
    geocoded = records.filter(F.col("zip").isNotNull() & geo.is_valid_point(lat, lon))
    axes = explode_rows(
        {"axis": axis, "degrees": F.col(axis)} for axis in ("lat", "lon")
    )
    medians = compute_exact_medians(
        filter_anchor_records(geocoded).select("*", axes),
        ["state", "zip", "axis"],
        "degrees",
        ["source_id"],
    )

    def pivot_median(axis: str) -> Column:
        return F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(
            f"centre_{axis}"
        )

    eligible_medians = medians.filter(F.col("group_rows") >= min_anchors)
    zip_centres = eligible_medians.groupBy("state", "zip").agg(
        pivot_median("lat"), pivot_median("lon")
    )
    distance = geo.distance_m(lat, lon, F.col("centre_lat"), F.col("centre_lon")).alias(
        "distance_m"
    )
    return (
        attach(geocoded, zip_centres, ["state", "zip"])
        .select(*RECORD_KEY, "zip", "lat", "lon", "centre_lat", "centre_lon", distance)
        .filter(F.col("distance_m") > max_distance_m)
    )


def quarantine_dropped_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw rows that linkage would silently drop to a quarantine table in ``output`` and list them."""
    tables = open_tables(spark, data_dir)
    dropped = find_dropped_rows(tables, get_feed_states(tables))
    folder = output or create_scratch_folder(spark, "quarantine")
    quarantine = VersionedTable(
        spark, folder, ["table_name", "row_seq"], dropped.schema
    )
    quarantine.replace(dropped)
    return quarantine.read().select(*_DROPPED_COLUMNS)


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records lack valid values for matching, by feed and state."""
    linkage = Linkage.from_folder(spark, data_dir)
    return profile_quality(standardize(linkage.raw_rows, linkage.feeds))


def repeated_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed IDs with conflicting rows, where merging mixes values or leaves duplicates across states."""
    return find_id_conflicts(union_feeds(open_tables(spark, data_dir), FEEDS))


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records over 25 km from their ZIP code's centre, e.g. due to swapped coordinates or a missing sign."""
    return find_coordinate_outliers(Linkage.from_folder(spark, data_dir).records)
