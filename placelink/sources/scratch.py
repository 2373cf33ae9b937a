"""Intermediate tables in the cluster's shared checkpoint folder.

A result that several steps read is materialized once as Parquet. This truncates the lineage, survives
executor loss, allows column pruning, and gives the planner an accurate size for choosing between a
broadcast join and a shuffle join.

Only the randomly named folders created by this module are ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from placelink.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Unlike the default codec, zstd also compresses unique ids and names.
CODEC = "zstd"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)
_folder_by_frame: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    context = spark.sparkContext
    if (
        configured_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="placelink-")
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    file_system.deleteOnExit(hadoop_path)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def create_scratch_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> str:
    """Create an empty folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = f"{parent or get_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    if (scope_folders := _scoped_folders.get()) is not None:
        scope_folders.append(folder)
    return folder


def materialize(
    df: DataFrame,
    label: str,
    spark: SparkSession | None = None,
    repetitive: bool = False,
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it is computed only once.

    Pass ``spark`` to move a micro-batch out of its streaming session, where adaptive query execution is disabled.
    Names and ids have high cardinality, so Parquet dictionary encoding is enabled only if ``repetitive`` is set.
    """
    spark = spark or df.sparkSession
    folder = create_scratch_folder(spark, label)
    df.write.option("parquet.enable.dictionary", repetitive).parquet(
        folder, mode="append", compression=CODEC
    )
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _folder_by_frame[materialized_df] = folder
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete the files of a ``materialize`` result that will not be read again. No-op for any other DataFrame."""
    if folder := _folder_by_frame.pop(df, None):
        _delete_folder(df.sparkSession, folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's scratch folders on exit, so that they do not accumulate in a long-running job.

    Yields a function that transfers ownership of one of the block's ``materialize`` results to the enclosing scope.
    """
    outer_folders = _scoped_folders.get()
    scope_folders = []

    def move_to_outer_scope(df: DataFrame) -> DataFrame:
        scope_folders.remove(_folder_by_frame[df])
        if outer_folders is not None:
            outer_folders.append(_folder_by_frame[df])
        return df

    token = _scoped_folders.set(scope_folders)
    try:
        yield move_to_outer_scope
    finally:
        _scoped_folders.reset(token)
        for folder in scope_folders:
            _delete_folder(spark, folder)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)
