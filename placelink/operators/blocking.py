"""A salted equi-join for heavily skewed keys.

A block (all rows with the same key) produces left rows times right rows pairs. Adaptive query execution detects skew
by input bytes and misses this, so large blocks are split into tiles: each side is salted into slices by a hash of
its ids, and every combination of slices becomes a separate join key. Each pair is still produced exactly once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.session import get_shuffle_partition_count
from placelink.sources.scratch import materialize
from placelink.sources.sieves import BloomFilter

TILE_ROWS = 500

# Broadcast the list of large blocks up to this size. Above it, the list is materialized and joined normally.
MAX_BROADCAST_BLOCKS = 50_000

# More slices per task would only increase replication of the other side.
_SLICES_PER_TASK = 8

# Target rows and pairs per join task, and the maximum number of tasks.
_TASK_ROWS = 1_000_000
_TASK_PAIRS = 20_000_000
_MAX_TASKS = 200_000

# Rows with no matching key on the other side are dropped before the shuffle if there are enough to justify the cost.
MIN_PREFILTER_ROWS = 10_000
_MIN_PREFILTER_FRACTION = 0.2

_SIDES = ("left", "right")
_HAS_PAIRS = "left_rows > 0 AND right_rows > 0"


def block_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns, returning null if any of them is null. Collisions are possible."""
    return F.expr(f"IF({_all_not_null(keys)}, xxhash64({', '.join(keys)}), NULL)")


def block_sizes(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` for each non-null key, without joining the two sides."""
    combined = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    counts = F.expr("count_if(is_left) AS left_rows"), F.expr(
        "count_if(NOT is_left) AS right_rows"
    )
    return combined.filter(_all_not_null(keys)).groupBy(*keys).agg(*counts)


class Tiling:
    """A plan for splitting the large blocks of two DataFrames into tiles. Computing block sizes scans the keys once.

    Blocks are identified by ``block_hash``, which is compact regardless of key length and fast to sort by.
    The join still compares the actual keys.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        tile_rows: int = TILE_ROWS,
    ) -> None:
        self._keys = list(keys)
        self._tile_rows = tile_rows
        # One row per large block, plus a grand total row with a null hash.
        grouping_keys = f"IF(greatest(left_rows, right_rows) > {tile_rows}, array(NULL, block_hash), array(NULL))"
        blocks = block_sizes(self._hashed(left), self._hashed(right), ["block_hash"])
        sizes = (
            blocks.selectExpr(
                f"explode({grouping_keys}) AS block_hash", "left_rows", "right_rows"
            )
            .groupBy("block_hash")
            .agg(
                *(
                    F.sum(column).alias(column)
                    for column in ("left_rows", "right_rows")
                ),
                F.expr("sum(double(left_rows) * right_rows) AS pairs"),
                F.expr(
                    f"sum(IF({_HAS_PAIRS}, 0, left_rows + right_rows)) AS lone_rows"
                ),
            )
        )
        collected = (
            sizes.orderBy("block_hash").limit(MAX_BROADCAST_BLOCKS + 2).toArrow()
        )
        left_rows, right_rows, pairs, unmatched_rows = (
            sum(total.to_pylist()) for total in collected[:1].columns[1:]
        )
        self._paired: BloomFilter | None = None
        if unmatched_rows > max(
            MIN_PREFILTER_ROWS, _MIN_PREFILTER_FRACTION * (left_rows + right_rows)
        ):
            self._paired = BloomFilter(blocks.filter(_HAS_PAIRS).select("block_hash"))
        self._width = _join_partition_count(
            left.sparkSession, left_rows + right_rows, pairs
        )
        self._large: DataFrame | None = None
        self._most_pairs = pc.max(collected[1:]["pairs"]).as_py() or 0
        if len(collected) - 1 > MAX_BROADCAST_BLOCKS:
            self._large = materialize(sizes.filter("block_hash IS NOT NULL"), "blocks")
            self._most_pairs = self._large.agg(F.max("pairs")).first()[0]
        elif len(collected) > 1:
            self._large = F.broadcast(left.sparkSession.createDataFrame(collected[1:]))

    def blocks_above(self, pairs: float) -> DataFrame | None:
        """Return the ``block_hash`` of large blocks with more than ``pairs`` pairs, or ``None`` if there are none."""
        return (
            self._large.filter(F.col("pairs") > pairs).select("block_hash")
            if self._most_pairs > pairs
            else None
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        left_id: Sequence[str],
        right_id: Sequence[str],
    ) -> DataFrame:
        """Inner join on the keys, which must be the only shared columns. The ids identify rows within a block."""
        return _join_tiles(
            *self.cut(left, right, left_id, right_id), self._keys, self._width
        )

    def cut(
        self,
        left: DataFrame,
        right: DataFrame,
        left_id: Sequence[str],
        right_id: Sequence[str],
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return both DataFrames with rows replicated per tile, and the extra join columns that identify a tile."""
        if self._paired is not None:
            left, right = (
                self._paired.catch(side, self._keys) for side in (left, right)
            )
        left, right, tile_columns = (
            self._hashed(left),
            self._hashed(right),
            ["block_hash"],
        )
        if self._large is not None:
            counts = (
                _slices(f"{side}_rows", self._tile_rows, self._width).alias(
                    f"{side}_slices"
                )
                for side in _SIDES
            )
            slice_counts = self._large.select("block_hash", *counts)
            left = _salt_and_replicate(
                left.join(slice_counts, "block_hash", "left"), left_id, "left", "right"
            )
            right = _salt_and_replicate(
                right.join(slice_counts, "block_hash", "left"),
                right_id,
                "right",
                "left",
            )
            tile_columns += ["left_slice", "right_slice"]
        return left, right, tile_columns

    def _hashed(self, rows: DataFrame) -> DataFrame:
        return rows.filter(_all_not_null(self._keys)).withColumn(
            "block_hash", block_hash(self._keys)
        )


def block_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: Sequence[str],
    right_id: Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a tiled inner join. Both inputs are scanned twice, so they should be materialized or cheap to recompute."""
    return Tiling(left, right, keys, tile_rows).join(left, right, left_id, right_id)


def block_self_join(
    rows: DataFrame,
    keys: Sequence[str],
    ids: Sequence[str],
    prepare_side: Callable[[DataFrame, str], DataFrame],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each unordered pair of rows within a block once, in either order. The input is scanned three times.

    ``prepare_side`` adds the columns the pairs need, under distinct names for sides "a" and "b". It never receives
    rows from single-row blocks. For large blocks, only the tiles on and above the diagonal are joined.
    """
    hashed = rows.filter(_all_not_null(keys)).withColumn("block_hash", block_hash(keys))
    sizes = materialize(
        hashed.groupBy("block_hash").agg(F.count("*").alias("size")).filter("size > 1"),
        "blocks",
    )
    totals = sizes.selectExpr(
        "zeroifnull(2 * sum(size))", "zeroifnull(sum(size / 2 * size))"
    ).first()
    num_partitions = _join_partition_count(rows.sparkSession, *totals)

    num_slices = _slices("size", tile_rows, num_partitions)
    salt = F.pmod(F.xxhash64(*ids), num_slices)
    pairable = (
        BloomFilter(sizes.select("block_hash"))
        .catch(hashed, keys)
        .join(sizes, "block_hash")
    )
    drop_columns = ["size", *(name for name in rows.columns if name not in keys)]
    left = {
        "left_slice": salt,
        "right_slice": F.explode(F.sequence(salt, num_slices - 1)),
        "left_id": F.struct(*ids),
    }
    right = {
        "right_slice": salt,
        "left_slice": F.explode(F.sequence(F.lit(0), salt)),
        "right_id": F.struct(*ids),
    }
    left, right = (
        prepare_side(pairable, side).withColumns(columns).drop(*drop_columns)
        for side, columns in zip("ab", (left, right))
    )
    left = left.withColumn("is_diagonal", F.col("left_slice") == F.col("right_slice"))
    pairs = _join_tiles(
        left, right, ["block_hash", "left_slice", "right_slice"], keys, num_partitions
    )
    return pairs.filter("NOT is_diagonal OR left_id < right_id").drop(
        "is_diagonal", "left_id", "right_id"
    )


def _join_partition_count(spark: SparkSession, rows: int, pairs: float) -> int:
    return max(
        get_shuffle_partition_count(spark),
        min(math.ceil(rows / _TASK_ROWS + pairs / _TASK_PAIRS), _MAX_TASKS),
    )


def _slices(rows: str, tile_rows: int, width: int) -> Column:
    return F.expr(
        f"least(greatest(ceil({rows} / {tile_rows}), 1), {_SLICES_PER_TASK * width})"
    )


def _join_tiles(
    left: DataFrame,
    right: DataFrame,
    tile: Sequence[str],
    keys: Sequence[str],
    width: int,
) -> DataFrame:
    """Join in ``width`` fixed partitions, so small inputs with a large output are not coalesced into one task."""
    left, right = (side.repartition(width, *tile, *keys) for side in (left, right))
    return left.join(right.hint("merge"), [*tile, *keys]).drop(*tile)


def _all_not_null(keys: Sequence[str]) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in keys)


def _salt_and_replicate(
    rows: DataFrame, ids: Sequence[str], side: str, other_side: str
) -> DataFrame:
    """Salt each row into one slice of its own side and replicate it for every slice of the other side."""
    return rows.selectExpr(
        "* EXCEPT (left_slices, right_slices)",
        f"pmod(xxhash64({', '.join(ids)}), coalesce({side}_slices, 1)) AS {side}_slice",
        f"explode(sequence(0, coalesce({other_side}_slices, 1) - 1)) AS {other_side}_slice",
    )
