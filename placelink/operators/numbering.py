"""Row numbers, running totals and medians within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelink.operators.frames import attach
from placelink.sources.scratch import materialize

_PROBABILITY_BANDS = 10_000


def with_group_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the 1-based row number (``position``) and row count (``group_rows``) within each non-null group.

    A ``row_number`` window sorts each group in a single task. This range-partitions the rows instead, so
    a large group spans many tasks, and offsets each partition's row numbers by the group's row count in
    the preceding partitions.
    """
    ordered = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    indexed = materialize(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS serial",
        ),
        "ordered",
    )
    partition_stats = indexed.groupBy("range_no", *group_by).agg(
        F.min("serial").alias("first"), F.count("*").alias("rows")
    )
    group_window = Window.partitionBy(*group_by)
    preceding_rows = F.sum("rows").over(group_window.orderBy("range_no")) - F.col(
        "rows"
    )
    offsets = partition_stats.select(
        "range_no",
        *group_by,
        (preceding_rows + 1 - F.col("first")).alias("shift"),
        F.sum("rows").over(group_window).alias("group_rows"),
    )
    numbered = attach(indexed, offsets, ["range_no", *group_by])
    return numbered.selectExpr(*df.columns, "serial + shift AS position", "group_rows")


def with_cumulative_weights(
    df: DataFrame, group_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Add each group's ``total`` weight and its cumulative weight strictly ``below`` each row's ``probability``.

    Expects one row per group and probability. Weights are summed within narrow probability buckets and then
    across buckets. Probabilities have nine decimal places, so both windows are bounded regardless of data volume.
    """

    def sum_preceding(
        column: str, partition_by: Sequence[str], order_by: str
    ) -> Column:
        return F.sum(column).over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - F.col(column)

    bucketed = materialize(
        df.withColumn("band", F.floor(F.col("probability") * _PROBABILITY_BANDS)),
        "levels",
    )
    bucket_totals = bucketed.groupBy(*group_by, "band").agg(
        F.sum(weight_col).alias("weight")
    )
    offsets = bucket_totals.select(
        *group_by,
        "band",
        sum_preceding("weight", group_by, "band").alias("start"),
        F.sum("weight").over(Window.partitionBy(*group_by)).alias("total"),
    )
    weight_below = F.col("start") + sum_preceding(
        weight_col, [*group_by, "band"], "probability"
    )
    return bucketed.join(offsets, [*group_by, "band"]).select(
        *df.columns, weight_below.alias("below"), "total"
    )


def compute_exact_medians(
    df: DataFrame, group_by: Sequence[str], value_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's exact ``median`` without holding its values in memory as the built-in does."""
    numbered = with_group_row_numbers(
        df.select(*group_by, value_col, *id_cols), group_by, [value_col, *id_cols]
    )
    middle_rows = numbered.filter(
        F.abs(2 * F.col("position") - F.col("group_rows") - 1) <= 1
    )
    return middle_rows.groupBy(*group_by).agg(
        F.avg(value_col).alias("median"), F.max("group_rows").alias("group_rows")
    )
