"""Pairwise similarity scores from 0 to 1. A null on either side scores 0.

Spark has no Jaro-Winkler function, so it is computed with NumPy over Arrow batches. Joins can avoid
most of that work: ``may_be_similar`` prefilters pairs using compact signatures, with no false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from placelink.functions.code_points import to_code_points
from placelink.functions.numeric import SCORE_SCALE, round_score

# Winkler prefix bonus: a Jaro score above 0.7 gains 0.1 * (1 - jaro) for each character of the
# common prefix, up to four characters.
PREFIX_BONUS_THRESHOLD = 0.7
PREFIX_BONUS_WEIGHT = 0.1
MAX_PREFIX_LENGTH = 4

_SIGNATURE_FIELDS = ("length", "initial", "low", "high")
_WORD_BITS = 64
_MAX_MASK_CELLS = 1 << 23


def text_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute case-sensitive Jaro-Winkler similarity over code points. Empty strings score 0."""
    # Marked nondeterministic, or Catalyst would inline the UDF into each filter on its result and evaluate it twice.
    return F.arrow_udf(jaro_winkler, DoubleType()).asNondeterministic()(left, right)


def numeric_similarity(
    left: Column,
    right: Column,
    scale: float = 100.0,
    offset: float = 0.0,
    origin: float = 0.0,
) -> Column:
    """Return 1 if the difference is within ``offset`` of ``origin``, then decay linearly by 0.5 per ``scale``."""
    excess = F.greatest(F.abs(left - right - origin) - offset, F.lit(0.0))
    score = round_score(F.greatest(1.0 - excess / (2.0 * scale), F.lit(0.0)))
    return F.when(left.isNotNull() & right.isNotNull(), score).otherwise(0.0)


def exact_similarity(left: Column, right: Column) -> Column:
    """Return 1 if the values are equal, otherwise 0."""
    return F.when(left == right, 1.0).otherwise(0.0)


def with_text_signatures(df: DataFrame, *texts: str) -> DataFrame:
    """Add the signature ``may_be_similar`` needs for each text column: length, first character and character counts.

    Signatures are flat, non-nullable columns, because null checks would otherwise dominate a join's inner loop.
    """
    signature = F.arrow_udf(
        _outlines, "length double, initial long, low long, high long"
    ).asNondeterministic()
    exprs = (
        f"coalesce({name}_outline.{field}, 0) AS {name}_{field}"
        for name in texts
        for field in _SIGNATURE_FIELDS
    )
    return df.withColumns(
        {f"{name}_outline": signature(name) for name in texts}
    ).selectExpr(*df.columns, *exprs)


def may_be_similar(left: str, right: str, threshold: Column | float) -> Column:
    """Check from their signatures whether two text columns could have a ``text_similarity`` of at least ``threshold``.

    Each count bit set in only one signature implies an unmatched character. This bounds the match count and
    therefore the Jaro score. Strings with different first characters get no prefix bonus.
    """

    def build_bound_sql(name: str, other: str) -> str:
        return f"{name}_length - bit_count({name}_low & ~{other}_low) - bit_count({name}_high & ~{other}_high)"

    max_matches = (
        f"least({build_bound_sql(left, right)}, {build_bound_sql(right, left)})"
    )
    jaro = f"({max_matches} * ({left}_length + {right}_length) / greatest({left}_length * {right}_length, 1) + 1) / 3"
    prefix_factor = f"IF({left}_initial = {right}_initial, {1 - PREFIX_BONUS_WEIGHT * MAX_PREFIX_LENGTH!r}D, 1D)"
    return F.expr(f"1 - {prefix_factor} * (1 - {jaro})") + 1 / SCORE_SCALE >= threshold


def _outlines(texts: pa.Array) -> pa.Array:
    """Build text signatures. Characters are counted in 32 buckets, each a four-bit unary counter capped at four."""
    code_points, starts, lengths = to_code_points(texts.fill_null(""))
    bucket_ids = np.repeat(np.arange(len(texts)) * 32, lengths) + code_points % 32
    counts = np.bincount(bucket_ids, minlength=32 * len(texts)).reshape(-1, 2, 16)
    low, high = (
        (((1 << np.minimum(counts, 4)) - 1) << np.arange(0, _WORD_BITS, 4))
        .sum(axis=2)
        .T
    )
    initials = np.append(code_points.astype(np.int64), 0)[starts]
    return pa.StructArray.from_arrays(
        [lengths.astype(float), initials, low, high], _SIGNATURE_FIELDS
    )


def jaro_winkler(left: pa.Array, right: pa.Array) -> pa.Array:
    """Score one Arrow batch. Streets and categories repeat within blocks, so each distinct pair is scored once."""
    encoded = pc.dictionary_encode(pa.concat_arrays([left, right]).fill_null(""))
    texts = encoded.dictionary
    left_encoded, right_encoded = (
        encoded.indices.to_numpy().astype(np.int64).reshape(2, -1)
    )
    pairs = pc.dictionary_encode(pa.array(left_encoded * len(texts) + right_encoded))
    left_ids, right_ids = np.divmod(pairs.dictionary.to_numpy(), max(len(texts), 1))

    lengths = pc.utf8_length(texts).to_numpy()
    scores = ((left_ids == right_ids) & (lengths[left_ids] > 0)).astype(np.float64)
    unequal = np.flatnonzero(
        (left_ids != right_ids) & (lengths[left_ids] > 0) & (lengths[right_ids] > 0)
    )
    if unequal.size:
        scores[unequal] = _score_unequal(texts, left_ids[unequal], right_ids[unequal])
    return pa.array(scores[pairs.indices.to_numpy()])


def _score_unequal(texts: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute Jaro-Winkler scores for pairs of unequal, non-empty strings, given as indices into ``texts``."""
    code_points, starts, lengths = to_code_points(texts)
    max_len = np.maximum(lengths[left], lengths[right])
    min_len = np.minimum(lengths[left], lengths[right])
    max_dist = np.maximum(max_len // 2 - 1, 0)

    counts = np.zeros((2, left.size), np.int64)
    short_pairs = np.flatnonzero(max_len <= _WORD_BITS)
    short_pairs = short_pairs[
        np.argsort(-lengths[left[short_pairs]].astype(np.int8), kind="stable")
    ]
    symbols = np.cumsum(np.bincount(code_points) > 0)[code_points] - 1
    batch_size = max(_MAX_MASK_CELLS // (int(symbols.max()) + 1), 1)
    for batch_start in range(0, short_pairs.size, batch_size):
        batch = short_pairs[batch_start : batch_start + batch_size]
        counts[:, batch] = _match_short(
            symbols, starts, lengths, left[batch], right[batch], max_dist[batch]
        )
    for pair in np.flatnonzero(max_len > _WORD_BITS):
        counts[:, pair] = _match_long(
            texts[left[pair]].as_py(), texts[right[pair]].as_py(), int(max_dist[pair])
        )

    matches, out_of_order = counts
    in_order_ratio = (matches - out_of_order // 2) / np.maximum(matches, 1)
    jaro = (matches / lengths[left] + matches / lengths[right] + in_order_ratio) / 3

    prefixes = code_points.take(
        starts + np.arange(MAX_PREFIX_LENGTH)[:, None], mode="clip"
    )
    prefix_matches = (prefixes[:, left] == prefixes[:, right]) & (
        np.arange(MAX_PREFIX_LENGTH)[:, None] < min_len
    )
    prefix_len = np.logical_and.accumulate(prefix_matches).sum(axis=0)
    score = np.where(
        jaro > PREFIX_BONUS_THRESHOLD,
        jaro + prefix_len * PREFIX_BONUS_WEIGHT * (1 - jaro),
        jaro,
    )
    return np.floor(score * SCORE_SCALE + 0.5) / SCORE_SCALE


def _match_short(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_dist: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Count matches and out-of-order matches for a batch of pairs, which must be sorted by descending left length.

    The algorithm is bit-parallel: positions in the right string are the bits of a 64-bit word, so the first
    unmatched equal character in the match window is the lowest set bit of a bitwise AND.
    """
    one = np.uint64(1)
    alphabet_size = int(symbols.max()) + 1
    targets, pair_to_target = np.unique(right, return_inverse=True)
    target, position = np.nonzero(np.arange(_WORD_BITS) < lengths[targets][:, None])
    masks = np.zeros(targets.size * alphabet_size, np.uint64)
    mask_indices = target * alphabet_size + symbols[starts[targets][target] + position]
    np.add.at(masks, mask_indices, one << position.astype(np.uint64))

    left_starts = starts[left]
    left_lengths = lengths[left]
    mask_offsets = pair_to_target * alphabet_size
    window = (one << (max_dist + 1).astype(np.uint64)) - one
    matched_mask = np.zeros(left.size, np.uint64)
    steps = []
    for index in range(left_lengths[0]):
        num_active = np.count_nonzero(left_lengths > index)
        char_mask = masks[
            mask_offsets[:num_active] + symbols[left_starts[:num_active] + index]
        ]
        candidates = char_mask & window[:num_active] & ~matched_mask[:num_active]
        matched_mask[:num_active] |= candidates & -candidates
        steps.append((char_mask, candidates != 0))
        window = (window[:num_active] << one) | (index < max_dist[:num_active])

    matches = np.bitwise_count(matched_mask)
    out_of_order = np.zeros(left.size, np.uint8)
    for char_mask, has_match in steps:
        remaining = matched_mask[: char_mask.size]
        match_bit = (remaining & -remaining) * has_match
        out_of_order[: char_mask.size] += (match_bit & ~char_mask) != 0
        remaining ^= match_bit
    return matches, out_of_order


def _match_long(left: str, right: str, max_dist: int) -> tuple[int, int]:
    """Count matches and out-of-order matches for one pair that is too long for a 64-bit mask."""
    next_start: dict[str, int] = {}
    positions = []
    for index, char in enumerate(left):
        position = right.find(
            char, max(index - max_dist, next_start.get(char, 0)), index + max_dist + 1
        )
        if position >= 0:
            next_start[char] = position + 1
            positions.append(position)
    return len(positions), sum(
        right[a] != right[b] for a, b in zip(positions, sorted(positions))
    )
