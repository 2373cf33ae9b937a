"""Parse vendor CSV files using each file's own header, and quarantine malformed input.

Spark's CSV reader applies one column order to all files in a read and silently repairs malformed quoting.
This module reads files as text, joins each line to its file's header and parses fields with built-in
expressions, so any number of files with different column orders can be read in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from placelink.logs import log_rows
from placelink.operators.frames import union_all
from placelink.session import get_shuffle_partition_count
from placelink.sources.scratch import materialize
from placelink.sources.tables import literal_table
from placelink.sources.versioned import VersionedTable
from placelink.specs import FILE_FEEDS, ROLES, FeedSpec, TableSpec

NULL_MARKERS = ("", "N/A", "NULL")
FILE_KEY = ("layout", "file_id")
ROW_SCHEMA = (
    "line_id bigint, layout string, source string, source_id string, name string, address string, city string, "
    "state string, zip string, phone string, latitude string, longitude string, category string"
)
ROW_COLUMNS = tuple(column.split()[0] for column in ROW_SCHEMA.split(", "))

# An RFC 4180 field. Possessive quantifiers avoid backtracking and recursion on long lines.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read ``<folder>/<layout>/*`` as text lines, using ``spark.read`` or ``spark.readStream``."""
    return reader.text(f"{folder}/*/*").selectExpr(
        "value AS line",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
    )


def open_quarantine_table(
    spark: SparkSession, folder: str, append_only: bool = False
) -> VersionedTable:
    """Open the table that stores rejected lines verbatim, with their source file and rejection reason.

    Quarantining a delivery is idempotent unless ``append_only`` is set.
    """
    schema = "layout string, file_id bigint, line_id bigint, path string, line string, reason string"
    keys = () if append_only else (*FILE_KEY, "line_id", "path")
    return VersionedTable(
        spark, folder, keys, f"{schema}, missing_columns array<string>"
    )


class Delivery:
    """A batch of complete CSV files. Each file's layout names the table that defines its required columns.

    The lines come from ``read_lines``, or from a table of ``layout``, ``file_id``, ``line_id`` and ``line``.
    """

    def __init__(
        self,
        lines: DataFrame,
        feeds: Sequence[FeedSpec] = FILE_FEEDS,
        null_markers: Sequence[str] = NULL_MARKERS,
    ) -> None:
        lines = lines if "line_id" in lines.columns else assign_line_ids(lines)
        self._lines = (
            lines
            if "path" in lines.columns
            else lines.withColumn("path", F.lit(None).cast("string"))
        )
        self._feeds = feeds
        self._null_markers = list(null_markers)

    @cached_property
    def files(self) -> DataFrame:
        """Per-file metadata: header line, column count, each role's column index and the ``refused`` flag."""
        layouts = literal_table(
            self._lines.sparkSession,
            [
                (t.name, feed.source, [t.roles.get(role) for role in ROLES])
                for feed in self._feeds
                for t in feed.tables
            ],
            "layout string, source string, declared array<string>",
        )
        first_line = F.min(
            F.when(F.col("line") != "", F.struct("line_id", "line"))
        ).alias("first")
        headers = F.transform(
            _split_csv_line(F.col("first.line")),
            lambda field: _normalize_header(_unquote(field)),
        )
        missing_columns = F.array_except(
            F.array_compact("declared"), F.coalesce("names", F.array())
        )
        files = (
            self._lines.groupBy(*FILE_KEY)
            .agg(first_line, F.min("path").alias("path"))
            .join(F.broadcast(layouts), "layout", "left")
            .withColumns(
                {
                    "names": headers,
                    "declared": F.transform("declared", _normalize_header),
                }
            )
            .select(
                *FILE_KEY,
                "path",
                "source",
                F.col("first.line_id").alias("header_id"),
                F.col("first.line").alias("header"),
                F.size("names").alias("width"),
                F.transform(
                    "declared",
                    lambda name: F.array_position("names", name).cast("int") - 1,
                ).alias("places"),
                F.coalesce(F.sort_array(missing_columns), F.array()).alias(
                    "missing_columns"
                ),
            )
        )
        return materialize(
            files.selectExpr(
                "*", "source IS NULL OR size(missing_columns) > 0 AS refused"
            ),
            "files",
        )

    @cached_property
    def data_lines(self) -> DataFrame:
        """Non-empty lines after each header, with their parsed values by role or a rejection ``reason``."""
        fields = F.col("fields")
        is_file_rejected = F.col("refused")
        reason = (
            F.when(is_file_rejected, "refused_file")
            .when(fields.isNull(), "wrong_quoting")
            .when(F.size(fields) > F.col("width"), "surplus_fields")
        )
        raw_values = F.transform(
            F.transform("places", lambda position: F.get(fields, position)), _unquote
        )
        values = F.transform(
            raw_values, lambda value: F.when(~value.isin(self._null_markers), value)
        )
        parsed = (
            self._lines.filter("line != ''")
            .join(self.files.drop("path"), list(FILE_KEY))
            .filter("line_id != header_id")
            # Parsing costs far more than this shuffle, and one unsplittable file may hold most of the lines.
            .repartition(
                get_shuffle_partition_count(self._lines.sparkSession), "line_id"
            )
            .withColumn(
                "fields", F.when(~is_file_rejected, _split_csv_line(F.col("line")))
            )
            .withColumn("reason", reason)
            .withColumn("values", F.when(F.col("reason").isNull(), values))
            .selectExpr(
                *FILE_KEY,
                *("line_id", "path", "source", "reason"),
                "IF(reason IS NULL, NULL, line) AS line",
                "reason IS NULL AND size(fields) < width AS is_short",
                *(f"values[{index}] AS {role}" for index, role in enumerate(ROLES)),
            )
        )
        return materialize(parsed, "delivery")

    def rows(self) -> DataFrame:
        """Return the valid rows of accepted files. Missing trailing fields are null."""
        return self.data_lines.filter("reason IS NULL")

    def table(self, table: TableSpec) -> DataFrame:
        """Return one layout's rows with its table's column names, using file and line IDs as ordering columns."""
        column_mapping = {table.order_column: "line_id", table.file_column: "file_id"}
        column_mapping |= {column: role for role, column in table.roles.items()}
        layout_rows = self.rows().filter(F.col("layout") == table.name)
        return layout_rows.select(
            *(
                F.col(source).alias(target)
                for target, source in column_mapping.items()
                if target
            )
        )

    def set_aside(self, quarantine: VersionedTable, version: int | None = None) -> None:
        """Log rejected files and write them, along with all malformed lines, to the quarantine table.

        Each rejected file gets a header row listing its ``missing_columns``, even if it has no data lines.
        """
        rejected_headers = self.files.filter("refused").selectExpr(
            *FILE_KEY,
            "path",
            "missing_columns",
            "header_id AS line_id",
            "header AS line",
            "'refused_file' AS reason",
        )
        log_template = "refused file {file_id} of layout {layout!r}; missing columns: {missing_columns}; path: {path}"
        log_rows(rejected_headers.drop("line"), log_template, warn=True)
        quarantine.commit(
            union_all([rejected_headers, self.data_lines.filter("reason IS NOT NULL")]),
            version=version,
        )


def assign_line_ids(
    lines: DataFrame, last_line_id: int = 0, last_file_id: int = 0
) -> DataFrame:
    """Add ``layout`` and sequential file and line IDs to ``read_lines`` output, in path and line order.

    IDs continue from ``last_line_id`` and ``last_file_id``. Lines are numbered within each input split, so only
    the split metadata passes through a single task.
    """
    lines = materialize(
        lines.withColumn("serial", F.monotonically_increasing_id()), "lines"
    )
    splits = lines.groupBy("path", "split_start").agg(
        F.min("serial").alias("first"), F.count("*").alias("lines")
    )
    preceding_line_count = F.sum("lines").over(
        Window.orderBy("path", "split_start")
    ) - F.col("lines")
    split_offsets = splits.select(
        "path",
        "split_start",
        (last_line_id + preceding_line_count + 1 - F.col("first")).alias("shift"),
        (last_file_id + F.dense_rank().over(Window.orderBy("path")).cast("long")).alias(
            "file_id"
        ),
    )
    return lines.join(
        materialize(split_offsets, "splits"), ["path", "split_start"]
    ).selectExpr(
        "serial + shift AS line_id",
        "file_id",
        "split_part(path, '/', -2) AS layout",
        "line",
        "path",
    )


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    is_well_formed = terminated_line.rlike(rf"^(?:(?:{_CSV_FIELD_PATTERN}),)*+\z")
    quoted_fields = F.when(
        is_well_formed,
        F.regexp_extract_all(terminated_line, F.lit(f"({_CSV_FIELD_PATTERN}),"), 1),
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _normalize_header(header: Column) -> Column:
    return F.replace(F.lower(header), F.lit(" "), F.lit("_"))
