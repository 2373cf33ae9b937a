"""DataFrame helpers for joining operator results back to input rows with arbitrary extra columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from placelink.operators.frames import prevent_inlining
from placelink.session import get_shuffle_partition_count
from placelink.sources.scratch import materialize, create_scratch_folder

# Caps the per-language models that every task holds in memory. Higher than the number of real languages.
MAX_LANGUAGES = 8000

# Maximum number of 64-bit Bloom filter blocks: 16 MB including their keys, regardless of input size.
_PREFILTER_ROWS = 1 << 20

# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000


def document_key() -> Column:
    """Build a document join key that tolerates duplicate or null ids. It is a struct, so joins on it are null-safe."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and expand its fields into columns, replacing any with the same names."""
    temp_name = unique_column_name(rows, "_fields")
    with_struct = rows.withColumn(temp_name, prevent_inlining(struct_col))
    columns = {
        field: F.col(temp_name)[field]
        for field in with_struct.schema[temp_name].dataType.names
    }
    return with_struct.withColumns(columns).drop(temp_name)


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Set the columns that ``build_columns`` derives from each document's result struct (null if unmatched).

    ``results`` must have at most one row per ``document`` key. It is materialized first so that Spark can broadcast
    it if its measured size allows. Otherwise a Bloom filter keeps most unmatched documents out of the shuffle.
    """
    key, key_hash, result_col = (
        unique_column_name(docs, name) for name in ("_document", "_hash", "_finding")
    )
    materialized = materialize(results, "findings").select(
        F.col("document").alias(key), F.struct("*").alias(result_col)
    )
    hashes = materialized.select(F.xxhash64(key).alias(key_hash))
    keyed_docs = docs.withColumn(key, prevent_inlining(document_key())).withColumn(
        key_hash, F.xxhash64(key)
    )
    candidates, unmatched = (
        sift(keyed_docs, hashes, key_hash, keep_matches)
        for keep_matches in (True, False)
    )
    joined = candidates.join(materialized, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return joined.withColumns(build_columns(F.col(result_col))).drop(
        key, key_hash, result_col
    )


def sift(
    rows: DataFrame, lookup_keys: DataFrame, key: str, keep_matches: bool = True
) -> DataFrame:
    """Prefilter ``rows``, without shuffling them, to those whose 64-bit hash ``key`` may be in ``lookup_keys``.

    Uses a blocked Bloom filter of bounded size, so false positives are possible but false negatives are not.
    A subsequent exact join then shuffles few rows. If ``keep_matches`` is false, return the rejected rows instead.
    """
    block_col = unique_column_name(rows, "_slot")
    bits_col = unique_column_name(rows, "_bits")
    block_index = F.pmod(key, F.lit(_PREFILTER_ROWS))
    key_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )
    bloom_filter = lookup_keys.groupBy(block_index.alias(block_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    might_contain = (block_index == F.col(block_col)) & (
        F.col(bits_col).bitwiseAND(key_mask) == key_mask
    )
    return rows.join(
        F.broadcast(bloom_filter),
        might_contain,
        "left_semi" if keep_matches else "left_anti",
    )


def materialize_bucketed(df: DataFrame, label: str, key: str) -> DataFrame:
    """Like ``materialize``, but bucketed by ``key`` so that joins on it do not shuffle this side."""
    spark = df.sparkSession
    table_name = f"placelink_{label}_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(
        min(get_shuffle_partition_count(spark), _MAX_BUCKETS), key
    )
    writer.option("parquet.enable.dictionary", False).saveAsTable(
        table_name, "parquet", path=create_scratch_folder(spark, label)
    )
    bucketed = spark.table(table_name)
    # Spark only gets bucketing metadata from the catalog. The table is external, so dropping it keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to 2 MB for jobs run in this context, since a task holds several copies of each batch."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "2m")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def collect_languages(models: DataFrame) -> list[Row]:
    """Collect a DataFrame with one bounded-size row per ``lang`` to the driver, sorted by language."""
    rows = models.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} distinct values, so it cannot be a column of languages"
        )
    return rows
