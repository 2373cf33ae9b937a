"""Business master records. A business is an anchor with its linked records, or an unlinked external record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.functions.contact import null_if_unknown
from placelink.functions.geo import has_coordinates
from placelink.operators.candidates import with_records
from placelink.operators.crosswalk import source_rank
from placelink.operators.frames import alias_columns, explode_rows, union_all
from placelink.specs import ANCHOR_SOURCE, EXTERNAL_SOURCES, PAIR_KEY, RECORD_KEY

PRIMARY_RECORD_KEY = ("state", "lead_source", "lead_id")
CONTACT_FIELDS = ("name", "address", "city", "zip", "category", "phone")


def with_primary_record_key(records: DataFrame, links: DataFrame) -> DataFrame:
    """Add each record's link, if any, and the ``lead_source`` and ``lead_id`` of its business's primary record."""
    return records.join(links, list(RECORD_KEY), "left").withColumns(
        {
            "lead_source": F.when(
                F.col("anchor_id").isNull(), F.col("source")
            ).otherwise(ANCHOR_SOURCE),
            "lead_id": F.coalesce("anchor_id", "source_id"),
        }
    )


def first_non_null(value: Column, order_by: Column) -> Column:
    """Build an aggregate that returns the first non-null value in the given order."""
    return F.min_by(value, F.when(value.isNotNull(), order_by))


def build_master_records(
    records: DataFrame, links: DataFrame, sources: Sequence[str] = EXTERNAL_SOURCES
) -> DataFrame:
    """Build one row per business with all feed ids, filling the primary record's missing fields from its best links.

    The id arrays are unbounded. If an anchor may have millions of links, use ``with_primary_record_key``
    to get the same membership with one row per record.
    """
    values = {field: null_if_unknown(field) for field in CONTACT_FIELDS}
    values["point"] = F.when(
        has_coordinates(F.col("lat"), F.col("lon")), F.struct("lat", "lon")
    )
    ids = {
        f"{source}_ids": F.when(F.col("source") == source, F.col("source_id"))
        for source in sources
    }

    anchors = links.selectExpr(
        "state", f"'{ANCHOR_SOURCE}' AS source", "anchor_id AS source_id", "anchor_id"
    ).distinct()
    membership = union_all([links.select(*PAIR_KEY, "probability"), anchors])
    members = records.join(membership, list(RECORD_KEY)).withColumn(
        "trust", _survivorship_order(sources)
    )
    linked = members.groupBy("state", "anchor_id").agg(
        F.lit(ANCHOR_SOURCE).alias("source"),
        *(
            first_non_null(value, F.col("trust")).alias(name)
            for name, value in values.items()
        ),
        *(
            F.sort_array(F.collect_list(id_col)).alias(name)
            for name, id_col in ids.items()
        ),
    )
    # Each unlinked record is its own business, so it can skip the aggregation.
    id_arrays = {
        name: F.when(id_col.isNotNull(), F.array("source_id")).otherwise(F.array())
        for name, id_col in ids.items()
    }
    unlinked = records.join(membership, list(RECORD_KEY), "left_anti").select(
        *RECORD_KEY, *alias_columns(values | id_arrays)
    )
    businesses = unlinked.unionByName(
        linked.withColumnRenamed("anchor_id", "source_id")
    )
    return businesses.select(*RECORD_KEY, *CONTACT_FIELDS, "point.*", *ids)


def find_gap_fills(
    records: DataFrame, links: DataFrame, sources: Sequence[str] = EXTERNAL_SOURCES
) -> DataFrame:
    """For each contact field missing from an anchor, return the best value among its links and its provenance."""

    def build_candidate(field: str) -> dict[str, object]:
        is_missing = null_if_unknown(field, "anchor_").isNull()
        return {
            "field": field,
            "value": F.when(is_missing, null_if_unknown(field).cast("string")),
        }

    candidates = with_records(links, records).select(
        *links.columns, explode_rows(map(build_candidate, CONTACT_FIELDS))
    )
    best = F.min_by(
        F.struct("value", "source", "source_id", "probability"),
        _survivorship_order(sources),
    ).alias("best")
    return (
        candidates.filter("value IS NOT NULL")
        .groupBy("state", "anchor_id", "field")
        .agg(best, (F.min("value") != F.max("value")).alias("is_disputed"))
        .select("state", "anchor_id", "field", "best.*", "is_disputed")
    )


def _survivorship_order(sources: Sequence[str]) -> Column:
    """Build a sort key from most to least trusted record. The primary record's null probability sorts first."""
    return F.struct(-F.col("probability"), source_rank(sources), "source_id")
