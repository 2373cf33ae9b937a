"""Candidate generation beyond a pass's single blocking key: multi-key blocking and MinHash LSH."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.functions.geo import has_coordinates
from placelink.functions.shingles import (
    band_keys,
    jaccard,
    jaccard_upper_bound,
    shingles,
    sketch_texts,
)
from placelink.operators.blocking import Tiling, block_hash, block_join
from placelink.operators.candidates import anchor_side, shares_block
from placelink.operators.frames import prevent_inlining, explode_rows
from placelink.operators.standardize import filter_external_records
from placelink.operators.variants import variants
from placelink.session import get_shuffle_partition_count
from placelink.sources.scratch import materialize
from placelink.specs import PAIR_KEY, RECORD_KEY

SEARCH_KEYS = {
    "by_zip_number": ("zip", "house_number"),
    "by_city_name": ("city", "name"),
    "by_city_address": ("city", "address"),
    "by_point": ("point",),
}

# These two trade hashing cost against shuffle size. The number of band families offsets the per-family miss rate.
_ROUTING_HASH_COUNT = 2
_ROUTING_MISS_RATE = 0.25

# Routing keys are bucketed into shards of about _TEXTS_PER_SHARD texts. A shard side above TILE_TEXTS is split.
_TEXTS_PER_SHARD = 20_000
TILE_TEXTS = 50_000
_TEXTS_PER_TASK = 500_000


def find_pairs_on_any_key(
    records: DataFrame, search_keys: Mapping[str, Sequence[str]] = SEARCH_KEYS
) -> DataFrame:
    """Find pairs within a state that match on all fields of at least one search key, with a flag per key.

    All keys share one join. A pair is kept only for the first key it matches on, so no deduplication
    is needed afterwards. The ``point`` field holds coordinates other than (0, 0).
    """
    with_point = records.withColumn(
        "point",
        F.when(has_coordinates(F.col("lat"), F.col("lon")), F.struct("lat", "lon")),
    )
    keyed = with_point.select(
        "*",
        explode_rows(
            {"search": name, "key": block_hash(search_keys[name])}
            for name in search_keys
        ),
    )
    keys = ["state", "search", "key"]
    pairs = block_join(
        filter_external_records(keyed),
        anchor_side(keyed, keys),
        keys,
        ["source", "source_id"],
        ["anchor_id"],
    )
    flagged = pairs.withColumns(
        {name: shares_block(fields) for name, fields in search_keys.items()}
    )
    first_matching_key = F.coalesce(
        *(F.when(F.col(name), name) for name in search_keys)
    )
    return flagged.filter(first_matching_key == F.col("search")).select(
        *PAIR_KEY, *search_keys
    )


def find_similar_text_pairs(
    records: DataFrame,
    min_jaccard: float = 0.7,
    miss_rate: float = 0.015,
    band_size: int = 8,
) -> DataFrame:
    """Find pairs within a state whose ``name address`` texts have an exact ``jaccard`` of at least ``min_jaccard``.

    MinHash LSH generates the candidates. It misses a pair at the threshold with probability ``miss_rate``,
    more similar pairs far less often, and identical shingle sets never. Whether a pair is found depends only on its
    two texts. Texts sharing a street or business type also collide in a band of ``band_size`` hashes, increasingly so
    in larger states. A cheap bitwise check discards these false positives in place, before they become rows.
    """
    texts = records.filter("name != '' AND address != ''").selectExpr(
        *RECORD_KEY, "concat(name, ' ', address) AS text"
    )
    distinct_texts = variants(texts, ["text"]).select("state", "is_anchor", "text")
    verified_pairs = (
        generate_lsh_candidates(distinct_texts, min_jaccard, miss_rate, band_size)
        .withColumn(
            "jaccard",
            prevent_inlining(jaccard(shingles("text"), shingles("anchor_text"))),
        )
        .filter(F.col("jaccard") >= min_jaccard)
    )
    matched_externals = (
        filter_external_records(texts)
        .join(verified_pairs, ["state", "text"])
        .select(*RECORD_KEY, "anchor_text", "jaccard")
    )
    pairs = block_join(
        materialize(matched_externals, "similar"),
        anchor_side(texts),
        ["state", "anchor_text"],
        RECORD_KEY,
        ["anchor_id"],
    )
    return pairs.select(*PAIR_KEY, "jaccard")


def generate_lsh_candidates(
    texts: DataFrame, min_jaccard: float, miss_rate: float, band_size: int
) -> DataFrame:
    """Return the (``state``, ``text``, ``anchor_text``) rows that collide in a band and could reach ``min_jaccard``.

    Bands are grouped into families that share their first hashes, the routing key. Each text is shuffled once per
    family, by state and routing key, and the rest of each band is hashed after the shuffle. Hot keys are tiled.
    """
    routing_hash_count = min(_ROUTING_HASH_COUNT, band_size - 1)
    local_hash_count = band_size - routing_hash_count
    band_count = compute_band_count(local_hash_count, min_jaccard, _ROUTING_MISS_RATE)
    family_recall = min_jaccard**routing_hash_count * (
        1 - (1 - min_jaccard**local_hash_count) ** band_count
    )
    family_count = compute_band_count(1, family_recall, miss_rate)

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_tile_candidates(
            pa.Table.from_batches(list(batches)),
            band_count,
            local_hash_count,
            min_jaccard,
        )

    keyed_texts = texts.withColumn(
        "routes", band_keys("text", family_count, routing_hash_count)
    )
    keyed_texts = materialize(
        keyed_texts.withColumn(
            "routes", F.expr("transform(routes, key -> hash(state, key))")
        ),
        "texts",
    )
    text_count = keyed_texts.count()
    exploded = keyed_texts.select(
        "state", "is_anchor", "text", F.posexplode("routes").alias("family", "route")
    )
    exploded = exploded.withColumn(
        "share", F.pmod("route", F.lit(text_count // _TEXTS_PER_SHARD + 1))
    )
    sides = (exploded.filter("NOT is_anchor"), exploded.filter("is_anchor"))
    keys = ["family", "share"]
    externals, anchors, tile_keys = Tiling(*sides, keys, TILE_TEXTS).cut(
        *sides, ["text"], ["text"]
    )
    partition_count = max(
        get_shuffle_partition_count(texts.sparkSession),
        text_count * family_count // _TEXTS_PER_TASK,
    )
    tiles = (
        externals.unionByName(anchors)
        .repartition(partition_count, *tile_keys, *keys)
        .groupBy(*tile_keys, *keys)
    )
    return tiles.applyInArrow(
        process_tile, "state string, text string, anchor_text string"
    ).distinct()


def compute_band_count(band_size: int, min_jaccard: float, miss_rate: float) -> int:
    """Return the fewest bands for which a pair at the threshold is missed with probability at most ``miss_rate``."""
    return (
        1
        if min_jaccard >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(min_jaccard**band_size)))
    )


def _find_tile_candidates(
    tile: pa.Table, band_count: int, band_size: int, min_jaccard: float
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate pairs of one tile, emitting each only for the first band in which its texts collide."""
    anchor_routes, external_routes = (
        tile["route"].filter(pc.equal(tile["is_anchor"], side))
        for side in (True, False)
    )
    tile = tile.filter(
        pc.and_(
            pc.is_in(tile["route"], anchor_routes),
            pc.is_in(tile["route"], external_routes),
        )
    )
    if not len(tile):
        return
    states, texts = (tile[column].combine_chunks() for column in ("state", "text"))
    keys, bitmaps = sketch_texts(
        texts, band_count, band_size, family=1 + tile["family"][0].as_py()
    )
    keys ^= tile["route"].to_numpy().astype(np.uint64)[:, None]
    shingle_counts = pc.utf8_length(texts).to_numpy() - 2
    is_anchor = tile["is_anchor"].to_numpy()
    for band in range(band_count):
        for left, right in _iter_key_matches(keys[:, band], is_anchor):
            candidate_idx = np.flatnonzero(
                jaccard_upper_bound(bitmaps, shingle_counts, left, right) >= min_jaccard
            )
            new_idx = candidate_idx[
                (
                    keys[left[candidate_idx], :band]
                    != keys[right[candidate_idx], :band]
                ).all(axis=1)
            ]
            arrays = (
                states.take(left[new_idx]),
                texts.take(left[new_idx]),
                texts.take(right[new_idx]),
            )
            yield pa.record_batch(list(arrays), ["state", "text", "anchor_text"])


def _iter_key_matches(
    keys: np.ndarray, is_right: np.ndarray, step: int = 1 << 16
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all left/right text pairs with equal keys, in batches of up to ``step`` pairs."""
    order = np.argsort(keys)
    left_idx = order[~is_right[order]]
    right_idx = order[is_right[order]]
    starts, stops = (
        np.searchsorted(keys[right_idx], keys[left_idx], side)
        for side in ("left", "right")
    )
    end_offsets = np.cumsum(stops - starts)
    for batch_start in range(0, end_offsets[-1], step):
        pair_idx = np.arange(batch_start, min(batch_start + step, end_offsets[-1]))
        left_pos = np.searchsorted(end_offsets, pair_idx, "right")
        yield left_idx[left_pos], right_idx[
            pair_idx - end_offsets[left_pos] + stops[left_pos]
        ]
