"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import datetime
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from placelink.sources.tables import SCHEMAS, table_path
from placelink.sql_definitions import SqlDefinitions

DEFINITIONS = SqlDefinitions()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a config value on the shared Spark session."""
    original_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB query against the standard tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return its result."""
    return run_sql(data_dir, DEFINITIONS.statement(name))


def rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect a result as a list of tuples, sorted deterministically by value."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(map(_normalize_value, row)) for row in result), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that both results contain the same rows in any order, within floating-point tolerance."""
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that rounds floats so numerical noise does not reorder rows; exact values only break ties."""
    rounded_key = tuple(
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    )
    return rounded_key, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


@contextmanager
def task_totals(spark: SparkSession) -> Iterator[Counter]:
    """Yield the block's task metrics (``shuffled_rows``, ``shuffled_bytes``, ``buffered_bytes``), populated on exit."""
    sc = spark.sparkContext
    totals = Counter()
    job_tag = uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        yield totals
    finally:
        sc.removeJobTag(job_tag)
    jvm_context = sc._jsc.sc()
    tracker = sc.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(job_tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # Stage info may be missing: Spark evicts skipped stages from the status store first.
        if tracker.getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            totals["shuffled_rows"] += stage.shuffleWriteRecords()
            totals["shuffled_bytes"] += stage.shuffleWriteBytes()
            totals["buffered_bytes"] += stage.peakExecutionMemory()


@contextmanager
def rows_entering(module: object, function: str) -> Iterator[list[int]]:
    """Temporarily patch a function to record the row count of its first DataFrame argument on each call."""
    row_counts = []
    original = getattr(module, function)

    def counting_wrapper(*args: object, **kwargs: object) -> object:
        row_counts.append(
            next(arg for arg in args if isinstance(arg, DataFrame)).count()
        )
        return original(*args, **kwargs)

    with patch.object(module, function, counting_wrapper):
        yield row_counts
