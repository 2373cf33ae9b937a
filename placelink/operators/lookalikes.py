"""Near-duplicates: records on the same side and in the same zip with equal name or address and the other similar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.functions.similarity import (
    may_be_similar,
    text_similarity,
    with_text_signatures,
)
from placelink.operators.blocking import block_self_join
from placelink.operators.frames import explode_rows
from placelink.operators.variants import variants, with_anchor_flag
from placelink.sources.scratch import materialize
from placelink.sources.sieves import BloomFilter

MIN_NAME_SIMILARITY = 0.8
MIN_ADDRESS_SIMILARITY = 0.75

_MATCH_FIELDS = ("zip", "name", "address")
_PAIR_COLUMNS = ("state", "source_a", "id_a", "source_b", "id_b")


def find_near_duplicate_pairs(
    records: DataFrame,
    name_threshold: float = MIN_NAME_SIMILARITY,
    address_threshold: float = MIN_ADDRESS_SIMILARITY,
) -> DataFrame:
    """Return each near-duplicate pair once, lower record key first, with its ``name_sim`` and ``address_sim``.

    Records are self-joined on the field that matches exactly. Mail-drop addresses cause heavy skew, so the
    join is tiled and uses text signatures to prune dissimilar pairs before emitting them.
    """
    blocking_rows = explode_rows(
        [
            {"same_address": True, "shared": F.col("address"), "text": F.col("name")},
            {"same_address": False, "shared": F.col("name"), "text": F.col("address")},
        ]
    )
    join_keys = ["state", "zip", "is_anchor", "same_address", "shared"]
    keyed = with_anchor_flag(_filter_complete_records(records)).select(
        "*", blocking_rows
    )

    def prepare_join_side(df: DataFrame, suffix: str) -> DataFrame:
        aliased = df.selectExpr(
            "*",
            f"struct(source, source_id) AS record_{suffix}",
            f"text AS text_{suffix}",
        )
        return with_text_signatures(aliased, f"text_{suffix}")

    threshold = F.when(F.col("same_address"), name_threshold).otherwise(
        address_threshold
    )
    members = [
        F.struct(f"record_{suffix}.*", F.col(f"text_{suffix}").alias("text"))
        for suffix in "ab"
    ]
    return (
        block_self_join(keyed, join_keys, ["source", "source_id"], prepare_join_side)
        .filter(may_be_similar("text_a", "text_b", threshold))
        # Records with equal name and address are paired twice; keep only the pair joined on address.
        .filter("same_address OR text_a != text_b")
        .select(
            "state",
            "same_address",
            F.least(*members).alias("a"),
            F.greatest(*members).alias("b"),
        )
        .selectExpr(
            "*",
            "a.source AS source_a",
            "a.source_id AS id_a",
            "b.source AS source_b",
            "b.source_id AS id_b",
        )
        .withColumn("similarity", text_similarity("a.text", "b.text"))
        .filter(F.col("similarity") > threshold)
        .selectExpr(
            *_PAIR_COLUMNS,
            "IF(same_address, similarity, 1D) AS name_sim",
            "IF(same_address, 1D, similarity) AS address_sim",
        )
    )


def build_near_duplicate_edges(records: DataFrame) -> DataFrame:
    """Build a reduced edge list with the same connected components as ``find_near_duplicate_pairs``.

    Exact duplicates connect to the record with the lowest key rather than pairwise, and only that record is compared.
    """
    complete = _filter_complete_records(records)
    deduplicated = materialize(variants(complete, _MATCH_FIELDS), "variants")
    representatives = deduplicated.filter("copies > 1").withColumnsRenamed(
        {"source": "source_a", "source_id": "id_a"}
    )
    join_keys = ["state", "is_anchor", *_MATCH_FIELDS]
    candidates = BloomFilter.of(representatives, join_keys).catch(
        with_anchor_flag(complete), join_keys
    )
    exact_edges = candidates.withColumnsRenamed(
        {"source": "source_b", "source_id": "id_b"}
    ).join(representatives, join_keys)
    return exact_edges.select(*_PAIR_COLUMNS).union(
        find_near_duplicate_pairs(deduplicated).select(*_PAIR_COLUMNS)
    )


def _filter_complete_records(records: DataFrame) -> DataFrame:
    return records.filter("zip != '' AND name != '' AND address != ''")
