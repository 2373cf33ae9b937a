"""The states included in a run. Values are compared exactly: ``CA``, ``ca`` and `` CA`` all differ."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.operators.frames import attach
from placelink.sources.tables import literal_table

# States come from a dirty column, so check the cardinality before inlining them in a filter.
MAX_INLINE_STATES = 1000


def distinct_states(df: DataFrame) -> DataFrame:
    """Return the distinct non-null, non-empty states."""
    return df.select("state").filter("state != ''").distinct()


class StateList:
    """Distinct states backed by a DataFrame. Small lists are also inlined to allow predicate pushdown."""

    def __init__(self, states: DataFrame, max_inline: int = MAX_INLINE_STATES) -> None:
        self._states = states
        state_rows = states.limit(max_inline + 1).collect()
        self._inline = (
            sorted(row.state for row in state_rows)
            if len(state_rows) <= max_inline
            else None
        )

    @classmethod
    def of(cls, spark: SparkSession, states: Iterable[str]) -> StateList:
        return cls(
            literal_table(spark, [(state,) for state in set(states)], "state string")
        )

    @property
    def is_empty(self) -> bool:
        return self._inline == []

    @cached_property
    def frame(self) -> DataFrame:
        """A DataFrame with one row per state."""
        if self._inline is None:
            return self._states
        return literal_table(
            self._states.sparkSession,
            [(state,) for state in self._inline],
            "state string",
        )

    def split(self, boundaries: Iterable[str]) -> list[StateList]:
        """Split the states into consecutive ranges, starting a new range at each of the ``boundaries``."""
        if not (boundaries := list(boundaries)):
            return [self]
        group_no = sum(
            (F.col("state") >= boundary).cast("int") for boundary in boundaries
        )
        return [
            StateList(self.frame.filter(group_no == group))
            for group in range(len(boundaries) + 1)
        ]

    def mark(self, df: DataFrame, state_col: str, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` indicating whether ``state_col`` is in this list."""
        if self._inline is None:
            df = attach(
                df,
                self._states.selectExpr(f"state AS {state_col}", f"true AS {flag_col}"),
                [state_col],
                "left",
            )
        else:
            df = df.withColumn(
                flag_col, F.expr(_build_in_predicate(state_col, self._inline))
            )
        return df.withColumn(flag_col, F.coalesce(flag_col, F.lit(False)))

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``state`` is in this list."""
        if self._inline is None:
            return attach(df, self._states, ["state"], "left_semi").select(*df.columns)
        # The first predicate is pushed down to the source. A database may ignore case or padding, so the
        # second, which cannot be pushed down, enforces an exact match. The extra empty string stops Catalyst
        # from rewriting a single-value IN as an equality and pruning the second predicate as redundant.
        pushdown_predicate = _build_in_predicate("state", ["", *self._inline])
        exact_predicate = _build_in_predicate(
            "concat_ws('', state, '$')", [f"{state}$" for state in self._inline]
        )
        return df.filter(f"{pushdown_predicate} AND {exact_predicate}")


def _build_in_predicate(expression: str, values: Sequence[str]) -> str:
    """Build a SQL ``IN`` predicate. The values come from the data and are hex-encoded so they need no escaping."""
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return f"{expression} IN ({literals})" if values else "false"
