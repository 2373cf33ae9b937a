"""Deduplicate records before a similarity join, so identical records are compared only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.specs import ANCHOR_SOURCE


def with_anchor_flag(records: DataFrame) -> DataFrame:
    """Add a boolean ``is_anchor`` column."""
    return records.withColumn("is_anchor", F.col("source") == ANCHOR_SOURCE)


def variants(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Deduplicate by state, ``is_anchor`` and ``fields``, keeping the lowest record key and a ``copies`` count."""
    group_by = ["state", "is_anchor", *fields]
    min_key = F.min(F.struct("source", "source_id")).alias("least")
    grouped = (
        with_anchor_flag(records)
        .groupBy(*group_by)
        .agg(min_key, F.count("*").alias("copies"))
    )
    return grouped.select(*group_by, "least.*", "copies")
