"""The ``warc`` Spark data source, for any file system that PyArrow supports.

Reads bin-pack whole files into partitions of similar size. Files are not splittable: a payload may itself be an
archive, so no byte pattern reliably marks a record boundary. Predicates on header columns are evaluated before a
record's block is read, and payloads are skipped if the read schema omits ``payload``.
"""

from __future__ import annotations

import heapq
import io
import math
import operator
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import responses
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as sources
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placelink.llm.warc_records import (
    format_head,
    format_record,
    read_head,
    read_records,
)

# WARC headers with a dedicated column. All others go in ``warc_headers``, keyed by lowercase name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

# ``payload`` holds the raw body for HTTP messages, and the whole content block for other records.
COLUMNS = {
    "file": "string",
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "bigint",
    "warc_headers": "map<string, string>",
    "http_status": "int",
    "http_headers": "map<string, string>",
    "payload": "binary",
}

_PUSHDOWN_COLUMNS = {
    ("file",),
    ("content_length",),
    *((name,) for name in HEADER_COLUMNS),
}
_COMPARISONS = {
    sources.EqualTo: operator.eq,
    sources.GreaterThan: operator.gt,
    sources.GreaterThanOrEqual: operator.ge,
    sources.LessThan: operator.lt,
    sources.LessThanOrEqual: operator.le,
    sources.StringStartsWith: str.startswith,
    sources.StringEndsWith: str.endswith,
    sources.StringContains: operator.contains,
}

# Compression level and file suffix for each codec.
_COMPRESSIONS = {"gzip": (1, ".warc.gz"), "none": (None, ".warc")}

_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4096
_BUFFER_BYTES = 1 << 20


class WarcSource(sources.DataSource):
    """Data source that reads a WARC file or directory, and appends WARC files to a directory.

    Read options: ``maxPartitionBytes``, ``minPartitions`` and ``pushdown``; see ``warc.read_warc``.
    Write options: ``maxFileBytes`` and ``compression`` (``gzip`` or ``none``).
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return build_schema(COLUMNS)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only ever appended to; write to a new folder instead"
            )
        return WarcWriter(self.options)


class WarcReader(sources.DataSourceReader):
    """Plans input partitions and streams their records as Arrow batches. A corrupt file fails the read."""

    def __init__(self, schema: StructType, options: Mapping[str, str]) -> None:
        self._schema = to_arrow_schema(schema)
        self._path = options["path"]
        self._partition_bytes = int(options.get("maxPartitionBytes", 128 << 20))
        self._min_partitions = int(options.get("minPartitions", 1))
        self._pushdown = options.get("pushdown", "false") == "true"
        self._filters: list[sources.Filter] = []

    def pushFilters(self, filters: list[sources.Filter]) -> Iterable[sources.Filter]:
        self._filters = [
            f
            for f in filters
            if self._pushdown and _get_filter_column(f) in _PUSHDOWN_COLUMNS
        ]
        return [f for f in filters if f not in self._filters]

    def partitions(self) -> Sequence[sources.InputPartition]:
        files = sorted(
            _list_archives(self._path), key=lambda file: (-file.size, file.path)
        )
        target_count = max(
            math.ceil(sum(file.size for file in files) / self._partition_bytes),
            self._min_partitions,
        )
        partition_heap = [
            (0, index, []) for index in range(max(min(target_count, len(files)), 1))
        ]
        for file in files:
            size, index, paths = partition_heap[0]
            paths.append(file.path)
            heapq.heapreplace(partition_heap, (size + file.size, index, paths))
        return [sources.InputPartition(paths) for _, _, paths in partition_heap]

    def read(self, partition: sources.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str) -> Iterator[dict]:
        needs_block = not {"http_status", "http_headers", "payload"}.isdisjoint(
            self._schema.names
        )
        try:
            with io.BufferedReader(
                _resolve_path(self._path)[0].open_input_file(path), _BUFFER_BYTES
            ) as file:
                for headers, block in read_records(file):
                    row = {
                        column: headers.pop(header.lower(), None)
                        for column, header in HEADER_COLUMNS.items()
                    }
                    row |= {
                        "file": path,
                        "content_length": int(headers.pop("content-length")),
                        "warc_headers": headers,
                    }
                    if not all(
                        _evaluate_filter(predicate, row) for predicate in self._filters
                    ):
                        continue
                    if needs_block and (row["content_type"] or "").lower().startswith(
                        "application/http"
                    ):
                        start_line, row["http_headers"] = read_head(block)
                        status_match = re.match(r"HTTP/\S+ +([0-9]{3})", start_line)
                        row["http_status"] = status_match and int(status_match[1])
                    if "payload" in self._schema.names:
                        row["payload"] = block.read()
                    yield row
        except (EOFError, ValueError, zlib.error) as error:
            raise ValueError(f"{path} is damaged: {error}") from error


@dataclass
class WarcCommitMessage(sources.WriterCommitMessage):
    """The final names given to one task's hidden staging files when the job commits."""

    names: list[str]


class WarcWriter(sources.DataSourceArrowWriter):
    """Writes any subset of the source's columns. A row with an ``http_status`` is stored as an HTTP response.

    Tasks write uniquely named hidden staging files, and the commit renames the files from one attempt per task.
    Files orphaned by a lost executor therefore stay invisible to readers.
    """

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]
        self._file_bytes = int(options.get("maxFileBytes", 128 << 20))
        self._level, self._suffix = _COMPRESSIONS[options.get("compression", "gzip")]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        file_system, output_dir = _resolve_path(self._path)
        records = (
            self._record(row.as_py())
            for batch in iterator
            for row in batch.to_struct_array()
        )
        names = []
        for first_record in records:
            names.append(f"part-{uuid.uuid4().hex}{self._suffix}")
            file_system.create_dir(output_dir)
            with file_system.open_output_stream(
                f"{output_dir}/.{names[-1]}", None, _BUFFER_BYTES
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return WarcCommitMessage(names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        file_system, output_dir = _resolve_path(self._path)
        file_system.create_dir(output_dir)
        names = [name for message in messages for name in message.names]
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda name: file_system.move(
                        f"{output_dir}/.{name}", f"{output_dir}/{name}"
                    ),
                    names,
                )
            )

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        file_system, output_dir = _resolve_path(self._path)
        for name in (name for message in messages if message for name in message.names):
            if file_system.get_file_info(f"{output_dir}/.{name}").is_file:
                file_system.delete_file(f"{output_dir}/.{name}")

    def _record(self, row: dict) -> bytes:
        headers = {header: row.get(column) for column, header in HEADER_COLUMNS.items()}
        block = row.get("payload") or b""
        if status := row.get("http_status"):
            headers["Content-Type"] = "application/http; msgtype=response"
            status_line = f"HTTP/1.1 {status} {responses.get(status, '')}"
            block = (
                format_head(status_line, dict(row.get("http_headers") or ())) + block
            )
        return format_record(
            headers | dict(row.get("warc_headers") or ()), block, self._level
        )


def build_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema string for the given columns."""
    return ", ".join(f"{name} {COLUMNS[name]}" for name in columns)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    local_path = re.sub("^file:(//)?", "", path)
    if "://" in local_path:
        return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
    return fs.LocalFileSystem(), os.path.abspath(local_path)


def _list_archives(path: str) -> list[fs.FileInfo]:
    """List the file at ``path``, or recursively list the archives in a directory, skipping hidden paths."""
    file_system, root = _resolve_path(path)
    if (root_info := file_system.get_file_info(root)).is_file:
        return [root_info]
    files = file_system.get_file_info(fs.FileSelector(root, recursive=True))
    archives = (
        file
        for file in files
        if file.is_file and re.search(r"\.(warc|wet|wat)(\.gz)?$", file.path)
    )
    return [
        file
        for file in archives
        if not re.search("(^|/)[._]", file.path.removeprefix(root))
    ]


def _get_filter_column(predicate: sources.Filter) -> tuple[str, ...]:
    return (
        _get_filter_column(predicate.child)
        if isinstance(predicate, sources.Not)
        else predicate.attribute
    )


def _evaluate_filter(
    predicate: sources.Filter, row: Mapping[str, object]
) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    value = row[_get_filter_column(predicate)[0]]
    match predicate:
        case sources.Not(child):
            child_result = _evaluate_filter(child, row)
            return None if child_result is None else not child_result
        case sources.IsNull():
            return value is None
        case sources.IsNotNull():
            return value is not None
        case sources.EqualNullSafe(_, other):
            return value == other
        case _ if value is None or predicate.value is None:
            return None
        case sources.In(_, choices):
            return value in choices or (None if None in choices else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)
