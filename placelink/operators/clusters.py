"""Transitive clustering of records by business and of facilities by operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.functions.contact import null_if_unknown, phone_digits
from placelink.operators.components import connected_components
from placelink.operators.frames import attach
from placelink.operators.lookalikes import build_near_duplicate_edges
from placelink.operators.master import PRIMARY_RECORD_KEY, first_non_null
from placelink.specs import ANCHOR_SOURCE, RECORD_KEY


def cluster_records(records: DataFrame, links: DataFrame) -> DataFrame:
    """Cluster records by links and near-duplicates, adding each cluster's lowest record key, size and anchor count."""
    link_edges = links.select(
        "state", "source", "source_id", F.lit(ANCHOR_SOURCE), "anchor_id"
    )
    flat_edges = build_near_duplicate_edges(records).union(link_edges)
    edges = flat_edges.selectExpr(
        *(
            f"struct(state, source_{side} AS source, id_{side} AS source_id) {side}"
            for side in "ab"
        )
    )
    is_anchor = F.col("source") == ANCHOR_SOURCE
    clustered = _with_component_aggregates(
        edges,
        F.min(F.struct("source", "source_id")).alias("lead"),
        F.count("*").alias("size"),
        F.count_if(is_anchor).alias("anchors"),
    )
    return records.join(clustered, list(RECORD_KEY), "left").select(
        *records.columns,
        F.coalesce("lead.source", "source").alias("lead_source"),
        F.coalesce("lead.source_id", "source_id").alias("lead_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
        F.coalesce("anchors", is_anchor.cast("long")).alias("cluster_anchors"),
    )


def merge_prospects(clustered: DataFrame) -> DataFrame:
    """Merge each ``cluster_records`` cluster that has no anchor into one row, taking the first known contact values."""
    sort_key = F.struct("source", "source_id")
    contact_columns = (
        first_non_null(null_if_unknown(f), sort_key).alias(f)
        for f in ("name", "address", "city", "zip", "phone")
    )
    return (
        clustered.filter("cluster_anchors = 0")
        .groupBy(*PRIMARY_RECORD_KEY)
        .agg(
            F.count("*").alias("records"),
            F.sort_array(F.collect_set("source")).alias("sources"),
            *contact_columns,
        )
    )


def group_by_shared_phones(raw_rows: DataFrame) -> DataFrame:
    """Group the ids of raw rows that are transitively connected by shared phone numbers, across states.

    Phone numbers are graph nodes, so an office number needs one edge per facility rather than one per pair.
    Placeholder numbers of ten identical digits are ignored.
    """
    digits = phone_digits(F.col("phone"))
    phones = raw_rows.filter("source_id IS NOT NULL").select(
        "source",
        "source_id",
        F.when(~digits.rlike(r"^(.)\1{9}"), digits).alias("number"),
    )
    facility_node = "struct(false AS is_number, source, source_id)"
    phone_node = "struct(true AS is_number, '' AS source, number AS source_id)"
    edges = phones.distinct().selectExpr(
        f"{facility_node} AS a",
        f"IF(number IS NULL, {facility_node}, {phone_node}) AS b",
    )
    grouped = _with_component_aggregates(
        edges,
        F.min(F.struct("is_number", "source", "source_id")).alias("lead"),
        F.count_if(~F.col("is_number")).alias("group_size"),
        F.count_if("is_number").alias("group_phones"),
    )
    return grouped.filter("NOT is_number").selectExpr(
        "source",
        "source_id",
        "lead.source AS lead_source",
        "lead.source_id AS lead_id",
        "group_size",
        "group_phones",
    )


def _with_component_aggregates(edges: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each node's fields with aggregates over its connected component."""
    members = connected_components(edges).select("node.*", "component")
    return attach(members, members.groupBy("component").agg(*aggregates), ["component"])
