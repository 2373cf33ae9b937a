"""A versioned table that supports upserts and deletes by key, stored as plain Parquet folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placelink.sources.files import glob_paths, write_text
from placelink.sources.scratch import CODEC, materialize
from placelink.sources.sieves import BloomFilter
from placelink.sources.tables import literal_table

# Enough for tens of gigabytes. A larger table should have about one bucket per gigabyte.
BUCKETS = 32

_COMMIT_MARKER = "_COMMITTED"

# A task that writes to all buckets concurrently buffers one row group per bucket in memory.
_SMALL_ROW_GROUPS = {"parquet.block.size": 4 << 20, "parquet.enable.dictionary": False}


class _Commit(NamedTuple):
    version: int
    serial: int
    since: int
    """The earliest version that the folder covers; 0 for a full snapshot."""
    path: str


class VersionedTable:
    """A table in which each commit adds a folder of changed rows and becomes visible once its marker file exists.

    Files are never overwritten or deleted, so a failed write leaves the table unchanged, and a DataFrame from
    ``read`` stays pinned to its version. Committing the latest version again supersedes it, which makes
    micro-batch replays idempotent. Concurrent writers are not supported. A table without keys is
    append-only.

    With ``bucket_by``, which must be a subset of the keys if there are any, each commit is hash-partitioned on
    those columns into ``buckets`` folders, and ``lookup`` reads only the relevant ones. If ``gathered`` is set, rows
    are shuffled by bucket first. Otherwise they are written without a shuffle or sort, one file per task and bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType | str,
        snapshot_every: int = 16,
        bucket_by: Sequence[str] = (),
        buckets: int = BUCKETS,
        gathered: bool = True,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.snapshot_every = snapshot_every
        self.bucket_by = list(bucket_by)
        self.buckets = buckets if bucket_by else 1
        self.gathered = gathered

    def latest_version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        return max((commit.version for commit in self._commits()), default=0)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        return self._current_rows([commit.path for commit in self._needed(version)])

    def lookup(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows of ``read`` that match ``keys_df`` on ``bucket_by``. Scans ``keys_df`` three times.

        An exact anti-join on just the key columns finds the Bloom filter's false positives. These are few enough
        for Spark to broadcast, which avoids shuffling the full rows.
        """
        if not (commits := self._needed(version)):
            return self._current_rows([])
        buckets = [
            f"bucket={bucket}"
            for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        ]
        # The marker is never read, but including it guarantees that the glob has a match.
        pattern = "{" + ",".join([_COMMIT_MARKER, *buckets]) + "}"
        rows = self._current_rows([f"{commit.path}/{pattern}" for commit in commits])
        candidates = BloomFilter.of(keys_df, self.bucket_by).catch(rows, self.bucket_by)
        candidates = candidates.filter(
            " AND ".join(f"{key} IS NOT NULL" for key in self.bucket_by)
        )
        candidate_keys, lookup_keys = (
            df.select(self.bucket_by).distinct() for df in (candidates, keys_df)
        )
        false_positives = materialize(
            candidate_keys.join(lookup_keys, self.bucket_by, "left_anti"), "strays"
        )
        return candidates.join(false_positives, self.bucket_by, "left_anti").select(
            rows.columns
        )

    def commit(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Apply ``upserts`` and ``deletes`` by key. Each key may appear at most once across both."""
        latest = self.latest_version()
        version = latest + 1 if version is None else version
        if version < max(latest, 1):
            raise ValueError(
                f"cannot commit version {version} to {self.folder}, which is at version {latest}"
            )
        changes = upserts.selectExpr(*self.schema.names, "false AS _deleted")
        if deletes is not None:
            changes = changes.unionByName(
                deletes.selectExpr(*self.keys, "true AS _deleted"),
                allowMissingColumns=True,
            )
        self._write(changes, version, "changes")
        while to_compact := self._due_for_compaction():
            rows = self._current_rows(
                [commit.path for commit in to_compact]
            ).withColumn("_deleted", F.lit(False))
            self._write(
                rows,
                version,
                "snapshot" if self.keys else f"since{to_compact[0].since}",
            )

    def replace(self, rows: DataFrame) -> None:
        """Commit ``rows`` as a new version that replaces the table's entire contents."""
        self._write(
            rows.withColumn("_deleted", F.lit(False)),
            self.latest_version() + 1,
            "snapshot",
        )

    def merge(self, rows: DataFrame, deletes: DataFrame | None = None) -> DataFrame:
        """Commit only the differences from the existing rows, skipping the commit if there are none.

        Returns the rows with their ``outcome``: inserted, updated, unchanged or deleted.
        """
        existing = self.read()
        row_sql = f"struct({', '.join(self.schema.names)})"
        joined = self._join(
            rows.selectExpr(*self.keys, f"{row_sql} AS new"),
            existing.selectExpr(*self.keys, f"{row_sql} AS old"),
            "left",
        )
        diff = joined.selectExpr(
            "new.*",
            "CASE WHEN old IS NULL THEN 'inserted' WHEN old = new THEN 'unchanged' ELSE 'updated' END outcome",
        )
        if deletes is not None:
            diff = diff.union(
                self._join(existing, deletes, "left_semi").withColumn(
                    "outcome", F.lit("deleted")
                )
            )
        diff = materialize(diff, "merge")
        changed = diff.filter("outcome != 'unchanged'")
        if not changed.isEmpty():
            self.commit(
                changed.filter("outcome != 'deleted'"),
                changed.filter("outcome = 'deleted'"),
            )
        return diff

    def superseded_folders(self) -> list[str]:
        """List the folders that a retention job can delete: those unused by the latest version or a replay of it."""
        required = {*self._needed(None), *self._needed(self.latest_version() - 1)}
        return [commit.path for commit in self._commits() if commit not in required]

    def _commits(self) -> list[_Commit]:
        commits = []
        for marker in glob_paths(self.spark, f"{self.folder}/*/{_COMMIT_MARKER}"):
            path = marker.rpartition("/")[0]
            version, serial, commit_type, _, *buckets = path.rpartition("/")[2].split(
                "-"
            )
            if self.bucket_by and buckets != [str(self.buckets)]:
                raise ValueError(f"{path} was not written with {self.buckets} buckets")
            start_version = {"snapshot": 0, "changes": version}.get(
                commit_type, commit_type.removeprefix("since")
            )
            commits.append(_Commit(int(version), int(serial), int(start_version), path))
        return sorted(commits)

    def _needed(self, version: int | None) -> list[_Commit]:
        """Return the last commit of each version up to ``version``, skipping those covered by a later commit."""
        required: list[_Commit] = []
        for commit in reversed(self._commits()):
            if (version is None or commit.version <= version) and (
                not required or commit.version < required[-1].since
            ):
                required.append(commit)
        return required[::-1]

    def _due_for_compaction(self) -> list[_Commit]:
        """Return the commits to compact once more than ``snapshot_every`` are active.

        A keyed table compacts all of them. An append-only table compacts only the latest ones, if their version
        spans are equal, so an appended row is rewritten O(log n) times and the initial load is never rewritten.
        """
        commits = self._needed(None)
        if len(commits) <= self.snapshot_every:
            return []
        if self.keys:
            return commits
        latest = commits[-self.snapshot_every :]
        spans = {commit.version - commit.since for commit in latest}
        return latest if len(spans) == 1 and len(latest) > 1 else []

    def _write(self, rows: DataFrame, version: int, commit_type: str) -> None:
        serial = max((commit.serial for commit in self._commits()), default=0) + 1
        path = f"{self.folder}/{version:010d}-{serial:010d}-{commit_type}-{uuid.uuid4().hex}-{self.buckets}"
        output_df = rows.withColumn("_version", F.lit(version)).to(
            self._stored_schema()
        )
        if self.bucket_by:
            self._write_buckets(output_df.withColumn("bucket", self._bucket()), path)
        else:
            output_df.write.parquet(path, compression=CODEC)
        write_text(self.spark, f"{path}/{_COMMIT_MARKER}", "")

    def _write_buckets(self, rows: DataFrame, path: str) -> None:
        if self.gathered:
            rebalanced = rows.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", *self.bucket_by
            )
            rebalanced.write.parquet(path, partitionBy="bucket", compression=CODEC)
        else:
            with _concurrent_file_writers(rows.sparkSession, self.buckets):
                rows.write.options(**_SMALL_ROW_GROUPS).parquet(
                    path, partitionBy="bucket", compression=CODEC
                )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets))

    def _current_rows(self, paths: Sequence[str]) -> DataFrame:
        rows = (
            self._latest_rows(*paths)
            if self.keys and len(paths) > 1
            else self._scan(*paths)
        )
        return rows.filter("NOT _deleted").drop("_version", "_deleted")

    def _stored_schema(self) -> StructType:
        return (
            self.schema.toNullable().add("_deleted", "boolean").add("_version", "long")
        )

    def _scan(self, *paths: str) -> DataFrame:
        schema = self._stored_schema()
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(*paths) if paths else literal_table(self.spark, [], schema)
        )

    def _latest_rows(self, base_path: str, *change_paths: str) -> DataFrame:
        """Return the latest row per key, shuffling only the base and change rows whose key may be duplicated."""
        changes = latest = self._scan(*change_paths)
        if len(change_paths) > 1:
            duplicates, unique = BloomFilter.of_repeats(changes, self.keys).split(
                changes, self.keys
            )
            row_number = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
            )
            latest = (
                duplicates.withColumn("_age", row_number)
                .filter("_age = 1")
                .drop("_age")
                .unionByName(unique)
            )
        maybe_changed, unchanged = BloomFilter.of(changes, self.keys).split(
            self._scan(base_path), self.keys
        )
        return (
            self._join(maybe_changed, changes, "left_anti")
            .unionByName(unchanged)
            .unionByName(latest)
        )

    def _join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        """Join on the key columns using null-safe equality."""
        join_condition = " AND ".join(f"l.{key} <=> r.{key}" for key in self.keys)
        return left.alias("l").join(right.alias("r"), F.expr(join_condition), how)


@contextmanager
def _concurrent_file_writers(spark: SparkSession, count: int) -> Iterator[None]:
    """Allow ``count`` open files per task in a partitioned write, to avoid sorting and spilling rows."""
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    previous_value = spark.conf.get(config_key)
    # Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(config_key, count + 1)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)
