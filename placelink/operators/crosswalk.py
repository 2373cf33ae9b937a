"""Views of the final links: the numbered crosswalk, ranked and enriched links, id translation and counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.operators.blocking import block_join
from placelink.operators.frames import union_all
from placelink.operators.numbering import with_group_row_numbers
from placelink.specs import ANCHOR_SOURCE, EXTERNAL_SOURCES, RECORD_KEY

MATCH_ID_DIGITS = 8


def source_rank(sources: Sequence[str] = EXTERNAL_SOURCES) -> Column:
    """Return the 1-based position of a row's source in the external ``sources``, or 0 for the anchor table."""
    return F.array_position(F.lit(list(sources)), F.col("source"))


def crosswalk_columns(sources: Sequence[str] = EXTERNAL_SOURCES) -> list[str]:
    """Return the names of the published columns, all of which have string type."""
    return ["state", "anchor_id", *(f"{source}_id" for source in sources), "match_id"]


def build_crosswalk(
    links: DataFrame, unmatched: DataFrame, sources: Sequence[str] = EXTERNAL_SOURCES
) -> DataFrame:
    """Build one row per link and per unmatched record, with ``crosswalk_columns`` and its ``position`` in the state.

    Links come first, ordered by pass and confidence, then unmatched anchors, then unmatched external records.
    A match id identifies a row, not a business, and is not stable when the input changes.
    """
    rows = union_all([links, unmatched.select(*RECORD_KEY)])
    numbered = with_group_row_numbers(
        rows, ["state"], [F.asc_nulls_last("pass_no"), *_confidence_order(sources)]
    )

    def get_source_id(source: str) -> Column:
        return F.when(F.col("source") == source, F.col("source_id"))

    digits = F.col("position").cast("string")
    padding = F.repeat(F.lit("0"), MATCH_ID_DIGITS - F.length(digits))
    return numbered.select(
        "state",
        F.coalesce("anchor_id", get_source_id(ANCHOR_SOURCE)).alias("anchor_id"),
        *(get_source_id(source).alias(f"{source}_id") for source in sources),
        F.concat("state", padding, digits).alias("match_id"),
        "position",
    )


def rank_links(
    links: DataFrame, sources: Sequence[str] = EXTERNAL_SOURCES
) -> DataFrame:
    """Add ``link_rank``, the link's rank within its state and pass by descending confidence."""
    numbered = with_group_row_numbers(
        links, ["state", "pass_no"], _confidence_order(sources)
    )
    return numbered.selectExpr(*links.columns, "position AS link_rank")


def translate_ids(
    links: DataFrame, sources: Sequence[str] = EXTERNAL_SOURCES
) -> DataFrame:
    """Map each linked record to other sources' records with the same anchor, keeping the lower probability.

    The target source is part of the join key, so an anchor with many links from one source does not
    generate same-source pairs that would be discarded.
    """
    origins = links.selectExpr(
        "state",
        "anchor_id",
        "source AS from_source",
        "source_id AS from_id",
        "probability AS from_probability",
    ).withColumn(
        "to_source",
        F.explode(F.array_remove(F.lit(list(sources)), F.col("from_source"))),
    )
    targets = links.selectExpr(
        "state", "anchor_id", "source AS to_source", "source_id AS to_id", "probability"
    )
    pairs = block_join(
        origins,
        targets,
        ["state", "anchor_id", "to_source"],
        ["from_source", "from_id"],
        ["to_id"],
    )
    min_probability = F.least("from_probability", "probability").alias("probability")
    return pairs.select(
        "state",
        "from_source",
        "from_id",
        "to_source",
        "to_id",
        "anchor_id",
        min_probability,
    )


def match_counts(
    links: DataFrame, unmatched: DataFrame, states: DataFrame
) -> DataFrame:
    """Count ``links``, ``unmatched_anchors`` and ``unmatched_externals`` per state, including empty states."""
    combined = union_all(
        [states, links.select("state", "pass_no"), unmatched.select("state", "source")]
    )
    return combined.groupBy("state").agg(
        F.count("pass_no").alias("links"),
        F.count_if(F.col("source") == ANCHOR_SOURCE).alias("unmatched_anchors"),
        F.count_if(F.col("source") != ANCHOR_SOURCE).alias("unmatched_externals"),
    )


def crosswalk_counts(
    crosswalk: DataFrame, states: DataFrame, sources: Sequence[str] = EXTERNAL_SOURCES
) -> DataFrame:
    """Compute the same counts as ``match_counts`` from an existing crosswalk."""
    has_anchor = F.isnotnull("anchor_id")
    has_external = F.coalesce(*(f"{source}_id" for source in sources)).isNotNull()
    by_state = union_all([states, crosswalk]).groupBy("state")
    return by_state.agg(
        F.count_if(has_anchor & has_external).alias("links"),
        F.count_if(has_anchor & ~has_external).alias("unmatched_anchors"),
        F.count_if(has_external & ~has_anchor).alias("unmatched_externals"),
    )


def _confidence_order(sources: Sequence[str]) -> list[Column]:
    return [F.desc("probability"), source_rank(sources), F.col("source_id")]
