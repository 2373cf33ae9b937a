"""Standardize raw feed tables: align schemas, merge duplicate ids and cleanse values.

All feeds go through one aggregation and one projection of built-in expressions, so standardization
requires a single shuffle regardless of the number of feeds.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from placelink.functions import contact, text
from placelink.functions.numeric import finite_or_null, parse_decimal
from placelink.operators.frames import alias_columns, union_all
from placelink.sources.sieves import BloomFilter
from placelink.specs import (
    ANCHOR_SOURCE,
    COORDINATE_ROLES,
    RECORD_KEY,
    ROLES,
    VALUE_ROLES,
    FeedSpec,
    Repair,
    TableSpec,
)

ARRIVAL_COLUMNS = tuple(f"{role}_arrival" for role in VALUE_ROLES)
COORDINATE_DECIMALS = 6
RECORD_SCHEMA = (
    "state string, source string, source_id string, state_code string, name string, address string, "
    "street string, house_number string, city string, zip string, category string, phone bigint, "
    "lat double, lon double"
)


def align_columns(
    rows: DataFrame, table: TableSpec, feed: FeedSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Rename a raw table's declared columns to their roles, without cleansing the values.

    Missing roles are null. Coordinates keep their type and all other roles are cast to string.
    Undeclared columns are read only if listed in ``keep``.
    """

    def build_column_sql(column: str | None, data_type: str | None) -> str:
        if column is None:
            return f"CAST(NULL AS {data_type or 'double'})"
        quoted = "`" + column.replace("`", "``") + "`"
        return f"CAST({quoted} AS {data_type})" if data_type else quoted

    exprs = {
        role: build_column_sql(
            table.roles.get(role), None if role in COORDINATE_ROLES else "string"
        )
        for role in ROLES
    }
    order_expr = (
        build_column_sql(table.order_column, "bigint")
        if table.order_column
        else f"xxhash64({', '.join(exprs.values())})"
    )
    return rows.selectExpr(
        f"{feed.tables.index(table)} AS table_no",
        f"{build_column_sql(table.file_column, 'bigint')} AS file_no",
        f"{order_expr} AS row_seq",
        *(f"{expr} AS {role}" for role, expr in exprs.items()),
        *keep,
    ).withColumn("source", F.lit(feed.source))


def union_feeds(
    tables: Mapping[str, DataFrame], feeds: Sequence[FeedSpec], keep: Sequence[str] = ()
) -> DataFrame:
    """Union the raw rows of all feeds, with aligned columns and numeric coordinates."""

    def union_feed_tables(feed: FeedSpec) -> DataFrame:
        dfs_by_schema = defaultdict(list)
        for table in feed.tables:
            rows = align_columns(tables[table.name], table, feed, keep)
            dfs_by_schema[tuple(rows.dtypes)].append(rows)
        return union_all(
            _parse_coordinates(union_all(dfs), feed) for dfs in dfs_by_schema.values()
        )

    return union_all(union_feed_tables(feed) for feed in feeds)


def _parse_coordinates(rows: DataFrame, feed: FeedSpec) -> DataFrame:
    """Parse coordinates as doubles, producing null only for missing values.

    An unparseable string counts as present and takes precedence over later rows when ids are merged.
    It is mapped to infinity, which cleansing later replaces with null.
    """

    def parse_coordinate(role: str) -> Column:
        raw = F.col(role)
        if not isinstance(rows.schema[role].dataType, StringType):
            return F.nanvl(raw.cast("double"), F.lit(None))
        strip_parens = role == "longitude" and feed.parenthesised_longitudes
        value = parse_decimal(
            text.strip(F.btrim(raw, F.lit("()")) if strip_parens else raw)
        )
        if strip_parens and Repair.LONGITUDE_SIGNS in feed.repairs:
            value = F.when(raw.startswith("("), -F.abs(value)).otherwise(value)
        return F.when(raw.isNotNull(), F.coalesce(value, F.lit(math.inf)))

    coordinates = {role: parse_coordinate(role) for role in COORDINATE_ROLES}
    if feed.zero_missing_coordinates and Repair.MISSING_COORDINATES not in feed.repairs:
        coordinates = {
            role: F.coalesce(value, F.lit(0.0)) for role, value in coordinates.items()
        }
    return rows.withColumns(coordinates)


def with_arrival_order(raw_rows: DataFrame) -> DataFrame:
    """Drop rows without a state or id and add ``<role>_arrival``, the arrival order of each non-null value."""
    return (
        raw_rows.filter("state != '' AND source_id IS NOT NULL")
        .selectExpr("*", "struct(table_no, file_no, row_seq) AS arrival")
        .selectExpr(
            "*",
            *(
                f"IF({role} IS NULL, NULL, arrival) AS {role}_arrival"
                for role in VALUE_ROLES
            ),
        )
    )


def first_values(rows: DataFrame, *extra: Column) -> DataFrame:
    """Return each column's earliest non-null value and arrival order per record, plus any ``extra`` aggregates.

    Columns are merged independently, so a record can combine values from several rows. The result can be merged
    again with more rows, which allows map-side aggregation of heavily duplicated ids before the shuffle and
    lets late or redelivered rows be merged into stored records.
    """
    values = (
        F.expr(f"min_by({role}, {role}_arrival) AS {role}") for role in VALUE_ROLES
    )
    arrivals = (F.expr(f"min({arrival}) AS {arrival}") for arrival in ARRIVAL_COLUMNS)
    # The output is sorted by these keys. With source first, stored anchor and external records can be read separately.
    return rows.groupBy("source", "state", "source_id").agg(*values, *arrivals, *extra)


def merge_duplicate_ids(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Apply ``first_values`` to a batch DataFrame, keeping the maximum of each column in ``extra_cols``.

    Rows with a unique id bypass the aggregation, so only the remaining rows are shuffled. This requires three
    scans of the input, one of which reads only the key columns.
    """
    duplicate_rows, unique_rows = BloomFilter.of_repeats(rows, RECORD_KEY).split(
        rows, RECORD_KEY
    )
    merged = first_values(
        duplicate_rows, *(F.max(column).alias(column) for column in extra_cols)
    )
    return merged.union(unique_rows.select(merged.columns))


def cleanse(merged: DataFrame, feeds: Sequence[FeedSpec]) -> DataFrame:
    """Convert the output of ``first_values`` to clean records, passing extra columns through."""
    extra = [
        column
        for column in merged.columns
        if column not in (*RECORD_KEY, *VALUE_ROLES, *ARRIVAL_COLUMNS)
    ]
    fields = {
        "name": _clean_name(feeds),
        "address": _clean_address(feeds),
        "city": contact.normalize_city(F.col("city")),
        "zip": _clean_zip(feeds),
        "category": _clean_category(feeds),
        "phone": _clean_phone(feeds),
        "lat": F.round(finite_or_null(F.col("latitude")), COORDINATE_DECIMALS),
        "lon": F.round(finite_or_null(F.col("longitude")), COORDINATE_DECIMALS),
    }
    return merged.select(*RECORD_KEY, *alias_columns(fields), *extra).select(
        *RECORD_KEY,
        text.strip(F.col("state")).alias("state_code"),
        "name",
        "address",
        contact.street(F.col("address")).alias("street"),
        contact.house_number(F.col("address")).alias("house_number"),
        *("city", "zip", "category", "phone", "lat", "lon"),
        *extra,
    )


def standardize(
    raw_rows: DataFrame, feeds: Sequence[FeedSpec], *extra: Column
) -> DataFrame:
    """Return one clean record per state, source and id from batch or streaming ``union_feeds`` output."""
    return cleanse(first_values(with_arrival_order(raw_rows), *extra), feeds)


def standardize_stored(raw_rows: DataFrame, feeds: Sequence[FeedSpec]) -> DataFrame:
    """Return the same records as ``standardize``, shuffling only duplicate ids. The input must be re-readable."""
    return cleanse(merge_duplicate_ids(with_arrival_order(raw_rows)), feeds)


def filter_anchor_records(records: DataFrame) -> DataFrame:
    """Return the records from the anchor table."""
    return records.filter(F.col("source") == ANCHOR_SOURCE)


def filter_external_records(records: DataFrame) -> DataFrame:
    """Return the records from all non-anchor feeds."""
    return records.filter(F.col("source") != ANCHOR_SOURCE)


def _apply_feed_rule(
    feeds: Sequence[FeedSpec],
    get_option: Callable[[FeedSpec], Any],
    rule: Callable[[Any], Column],
) -> Column:
    """Apply ``rule`` using the option of each row's feed. Feeds with equal options share a ``when`` branch."""
    sources_by_option = defaultdict(list)
    for feed in feeds:
        sources_by_option[get_option(feed)].append(feed.source)
    default_option, *other_options = sources_by_option
    result = rule(default_option)
    for option in other_options:
        result = F.when(
            F.col("source").isin(sources_by_option[option]), rule(option)
        ).otherwise(result)
    return result


def _when_feed(
    feeds: Sequence[FeedSpec],
    predicate: Callable[[FeedSpec], bool],
    then: Column,
    otherwise: Column,
) -> Column:
    return _apply_feed_rule(
        feeds, predicate, lambda matches: then if matches else otherwise
    )


def _clean_name(feeds: Sequence[FeedSpec]) -> Column:
    name = F.col("name")
    return text.normalize_text(
        _when_feed(
            feeds,
            lambda feed: feed.notes_in_names,
            text.remove_parentheticals(name),
            name,
        )
    )


def _clean_address(feeds: Sequence[FeedSpec]) -> Column:
    full_address = F.concat_ws(" ", "address", "address_2")
    return text.normalize_text(
        _when_feed(
            feeds, lambda feed: feed.two_address_lines, full_address, F.col("address")
        )
    )


def _clean_zip(feeds: Sequence[FeedSpec]) -> Column:
    raw = F.col("zip")
    return _when_feed(
        feeds,
        lambda feed: Repair.ZIPS in feed.repairs,
        contact.normalize_zip(raw),
        contact.truncate_zip(raw),
    )


def _clean_category(feeds: Sequence[FeedSpec]) -> Column:
    def should_normalize(feed: FeedSpec) -> bool:
        return Repair.CATEGORIES in feed.repairs or not (
            feed.coded_categories or feed.fixed_category
        )

    def build_category(options: tuple[str | None, bool, bool]) -> Column:
        fixed_category, has_code_prefix, normalize = options
        category = F.lit(fixed_category) if fixed_category else F.col("category")
        category = text.strip_code_prefix(category) if has_code_prefix else category
        return text.normalize_text(category) if normalize else category

    return _apply_feed_rule(
        feeds,
        lambda feed: (
            feed.fixed_category,
            feed.coded_categories,
            should_normalize(feed),
        ),
        build_category,
    )


def _clean_phone(feeds: Sequence[FeedSpec]) -> Column:
    raw = F.col("phone")
    stripped = _apply_feed_rule(
        feeds,
        lambda feed: feed.phone_separators,
        lambda chars: text.delete_characters(raw, chars),
    )
    normalized = contact.normalize_phone(raw)
    return _when_feed(
        feeds,
        lambda feed: Repair.PHONES in feed.repairs,
        normalized,
        contact.phone_number(stripped),
    )
