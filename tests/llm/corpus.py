"""Synthetic text, edge-case columns and assertion helpers for the corpus tests."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.llm.tables import SCHEMAS
from placelink.sources.tables import table_path
from tests.support import DEFINITIONS

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_text(seed: object, num_words: int) -> str:
    """Generate ``num_words`` synthetic words. Texts with different seeds have no passages in common."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns for ``names``, the operators' internal column names, and a name that requires quoting."""
    default_names = (
        "document",
        "_document",
        "_finding",
        "_fields",
        "_rank",
        "count",
        "row",
        "words",
        "a.b c",
    )
    return df.withColumns(dict.fromkeys([*default_names, *names], F.lit("clutter")))


def assert_extra_columns_preserved(result: DataFrame) -> None:
    """Assert that column names are unique and the default columns from ``with_extra_columns`` are unchanged."""
    assert len(set(result.columns)) == len(result.columns)
    extras = result.select(
        "document",
        "_document",
        "_finding",
        "_fields",
        "_rank",
        "count",
        "row",
        "words",
        "`a.b c`",
    )
    assert {value for row in extras.collect() for value in row} == {"clutter"}


def assert_no_python_udfs(result: DataFrame) -> None:
    """Assert that the physical plan contains no Python execution nodes."""
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(marker in plan for marker in ("Python", "InArrow", "InPandas"))


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(DEFINITIONS.statement(name)).to_arrow_table()
