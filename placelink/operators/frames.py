"""General DataFrame helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.sources.scratch import materialize


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column that a frame lacks is null there."""
    return reduce(
        lambda upper, lower: upper.unionByName(lower, allowMissingColumns=True), frames
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Whether all the conditions hold."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Whether any of the conditions holds."""
    return reduce(operator.or_, conditions, F.lit(False))


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Columns or constants under the given names."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """A generator that turns each input row into the given rows of columns or constants."""
    return F.inline(F.array(*(F.struct(*alias_columns(row)) for row in rows)))


def prevent_inlining(value: Column) -> Column:
    """Keep Catalyst from copying a costly expression into the filters that test its result."""
    return F.explode(F.array(value))


def attach(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a summary with one or a few rows per key onto rows among which one key may dominate.

    Adaptive execution cannot split a skewed join that reads straight from an aggregation. Written out
    first, the summary is broadcast if its measured size allows, and otherwise takes part in a plain
    shuffled join whose hot partitions do get split.
    """
    return rows.join(materialize(summary, "summary"), list(keys), how)
