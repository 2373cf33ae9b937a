"""The output folder: per-state crosswalk CSV files and a ledger of fully published states."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.parallel import map_concurrently
from placelink.session import get_shuffle_partition_count
from placelink.sources.files import glob_paths, replace_file, write_text
from placelink.sources.scratch import create_scratch_folder, scratch_scope
from placelink.sources.versioned import VersionedTable

LEDGER_SCHEMA = "state string, run_no int, links bigint, unmatched_anchors bigint, unmatched_externals bigint"

# Preserve whitespace, quotes and line breaks in ids, and distinguish an empty id from null.
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PREFIX, _SUFFIX = "crosswalk_", ".csv"


class CrosswalkFolder:
    """Manages ``crosswalk_<state>.csv`` files, run markers in ``_runs``, and a ``_ledger`` of finished states.

    File names are stable across runs. Files are replaced individually and never deleted: a file that no
    longer has rows is truncated to its header.
    """

    def __init__(
        self, spark: SparkSession, folder: str, columns: Sequence[str]
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.columns = list(columns)
        self.schema = ", ".join(f"{column} string" for column in columns)
        self.ledger = VersionedTable(
            spark, f"{folder}/_ledger", ["state"], LEDGER_SCHEMA
        )

    def last_run(self, run_type: str = "*") -> int:
        """Return the number of the last started run, whether or not it finished, or 0 if there is none."""
        markers = glob_paths(self.spark, f"{self.folder}/_runs/{run_type}-*[0-9]")
        return max((int(marker.rpartition("-")[2]) for marker in markers), default=0)

    def register_run(self, run_no: int, resumed: bool) -> None:
        """Write a marker file recording the start of a fresh or resumed run."""
        write_text(
            self.spark,
            f"{self.folder}/_runs/{'resumed' if resumed else 'fresh'}-{run_no}",
            "",
        )

    def finished_states(self) -> DataFrame:
        """Return the ledger entries since the last fresh run. Older files may come from different input."""
        return self.ledger.read().filter(F.col("run_no") >= self.last_run("fresh"))

    def write(
        self, crosswalk: DataFrame, states: DataFrame, rows_per_file: int | None = None
    ) -> None:
        """Overwrite the files for ``states`` with a row-numbered crosswalk, leaving all other files untouched.

        By default, one task writes each state to a single file, regardless of size. With ``rows_per_file``, every
        state, however small, is written in parallel as ``crosswalk_CA.1.csv``, ``crosswalk_CA.2.csv`` and so on.
        """
        part_no = (
            F.ceil(F.col("position") / rows_per_file) if rows_per_file else F.lit(None)
        )
        partitioned_df = (
            crosswalk.withColumn("file", F.concat_ws(".", _file_stem(), part_no))
            .repartition(get_shuffle_partition_count(self.spark), "file")
            .sortWithinPartitions("file", "position")
            .select(*self.columns, "file")
        )
        with scratch_scope(self.spark):
            staging = create_scratch_folder(self.spark, "_staging", parent=self.folder)
            partitioned_df.write.partitionBy("file").options(
                maxRecordsPerFile=0, **_CSV_FORMAT
            ).csv(staging, mode="append")
            paths = glob_paths(self.spark, f"{staging}/file=*/part-*")
            staged = {path.split("/")[-2].removeprefix("file="): path for path in paths}
            map_concurrently(
                self.spark,
                lambda name: replace_file(self.spark, staged[name], self._path(name)),
                staged,
            )
        self.clear(states, keep=staged)

    def clear(self, states: DataFrame, keep: Iterable[str] = ()) -> None:
        """Truncate the files for ``states`` to their header, except for those named in ``keep``."""
        names_by_stem = defaultdict(set)
        for path in glob_paths(self.spark, self._path("*")):
            name = path.rpartition(f"/{_PREFIX}")[2].removesuffix(_SUFFIX)
            names_by_stem[name.partition(".")[0]].add(name)
        names_to_keep = set(keep)
        for (stem,) in states.select(_file_stem()).toLocalIterator():
            for name in (names_by_stem[stem] or {stem}) - names_to_keep:
                self._write_header(name)

    def write_placeholder(self) -> None:
        """Write a header-only file so that a run with no states still produces output."""
        self._write_header("none")

    def read(self) -> DataFrame:
        """Read all crosswalk files into one DataFrame."""
        # The default nullValue is the empty string, which would also turn a quoted empty id into null.
        reader = self.spark.read.schema(self.schema).options(
            multiLine=True, nullValue="\0null\0", **_CSV_FORMAT
        )
        return reader.csv(self.folder, pathGlobFilter=f"{_PREFIX}*{_SUFFIX}")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{_PREFIX}{name}{_SUFFIX}"

    def _write_header(self, name: str) -> None:
        write_text(self.spark, self._path(name), ",".join(self.columns) + "\n")


def _file_stem() -> Column:
    """Return a state code unchanged. Sanitize other values and add a hash to avoid collisions on any file system."""
    state = F.col("state")
    sanitized = F.substring(F.regexp_replace(state, "[^A-Za-z0-9]", "_"), 1, 20)
    return F.when(state.rlike(r"^[A-Z]{1,20}\z"), state).otherwise(
        F.concat_ws("-", sanitized, F.md5(state))
    )
