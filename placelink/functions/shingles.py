"""Character trigram shingles: exact Jaccard similarity and MinHash LSH keys for candidate generation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from placelink.functions.code_points import to_code_points

_CODE_POINT_BITS = 21
_HASH_SEED = 1
_BITMAP_BITS = 256

# Sized so that a batch of shingles stays in the CPU cache across repeated hashing passes.
_SHINGLES_PER_BATCH = 1 << 16


def shingles(text: Column | str) -> Column:
    """Return the distinct shingles of three code points."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def jaccard(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two arrays, neither of which may contain duplicates."""
    intersection_size = F.size(F.array_intersect(left, right))
    return intersection_size / (F.size(left) + F.size(right) - intersection_size)


def band_keys(text: Column | str, num_bands: int, band_size: int) -> Column:
    """Compute one LSH key per band for a string of at least three characters.

    Two strings with Jaccard similarity ``j`` collide in a given band with probability ``j ** band_size``.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        keys = (
            sketch_texts(texts, num_bands, band_size, family=0)[0]
            .ravel()
            .view(np.int64)
        )
        return pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, num_bands, dtype=np.int32), keys
        )

    return F.arrow_udf(hash_batch, "array<bigint>")(text)


def sketch_texts(
    texts: pa.Array, num_bands: int, band_size: int, family: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's LSH band keys and shingle bitmap. Each hash ``family`` produces independent keys."""
    seeds = np.arange(num_bands * band_size, dtype=np.uint64) + (
        _HASH_SEED + (family << 32)
    )
    multipliers = _splitmix64(seeds).astype(np.uint32) | 1
    weights = _splitmix64(~seeds) | 1
    keys = np.empty((len(texts), num_bands), np.uint64)
    bitmaps = np.zeros(len(texts) * _BITMAP_BITS, bool)
    for text_ids, hashes in _hash_shingles(texts):
        min_hashes = np.empty((seeds.size, text_ids.size), np.uint32)
        permuted = np.empty_like(hashes)
        for multiplier, row in zip(multipliers, min_hashes):
            np.minimum.reduce(np.multiply(hashes, multiplier, out=permuted), out=row)
        keys[text_ids] = (
            (min_hashes * weights[:, None])
            .reshape(num_bands, band_size, text_ids.size)
            .sum(axis=1)
            .T
        )
        bitmaps[text_ids * _BITMAP_BITS + (hashes & (_BITMAP_BITS - 1))] = True
    return (
        keys,
        np.packbits(bitmaps.reshape(-1, _BITMAP_BITS), axis=1).view(np.uint64).T.copy(),
    )


def jaccard_upper_bound(
    bitmaps: np.ndarray, set_sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return an upper bound on ``jaccard`` for pairs of string indices, using shingle bitmaps and set sizes.

    Each bit set in only one bitmap implies at least one shingle that the other string lacks.
    """
    hamming_dist = sum(
        np.bitwise_count(word.take(left) ^ word.take(right)).astype(np.int16)
        for word in bitmaps
    )
    total_size = set_sizes.take(left) + set_sizes.take(right)
    return (total_size - hamming_dist) / (total_size + hamming_dist)


def _hash_shingles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (indices, shingle hashes) batched by similar length: a column per string, padded with its last shingle."""
    code_points, starts, lengths = to_code_points(texts)
    codes_u64 = code_points.astype(np.uint64)
    trigrams = (
        (codes_u64[:-2] << (2 * _CODE_POINT_BITS))
        | (codes_u64[1:-1] << _CODE_POINT_BITS)
        | codes_u64[2:]
    )
    last_offsets = lengths - 3
    padded_sizes = (last_offsets | 7) + 1
    for padded_size in np.unique(padded_sizes):
        group_ids = np.flatnonzero(padded_sizes == padded_size)
        batch_size = max(_SHINGLES_PER_BATCH // padded_size, 1)
        for text_ids in np.split(
            group_ids, range(batch_size, group_ids.size, batch_size)
        ):
            positions = starts[text_ids] + np.minimum(
                np.arange(padded_size)[:, None], last_offsets[text_ids]
            )
            yield text_ids, _splitmix64(trigrams.take(positions)).astype(np.uint32)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
