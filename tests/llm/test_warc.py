"""Tests for reading and writing WARC archives. All pages and archives are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import datasource
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placelink.llm import jobs
from placelink.llm.tables import SCHEMAS
from placelink.llm.warc import archive_pages, audit_archive, read_warc, write_warc
from placelink.llm.warc_records import format_record, read_records
from placelink.llm.warc_source import WarcReader, WarcWriter, build_schema
from tests.llm.corpus import run_sql_definition, with_extra_columns
from tests.support import assert_same_rows, rows

HTTP_RESPONSE = b"HTTP/1.0 404 Not Found\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n\r\n"
NESTED_WARC_PAYLOAD = (
    b"\r\n\r\nWARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 0\r\n\r\n\r\n\r\n\xff"
)


def build_raw_warc_record(headers, block):
    return b"WARC/1.0\r\n%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


RAW_WARC_RECORDS = [
    build_raw_warc_record(
        b"WARC-Type: warcinfo\r\nX-Note: folded\r\n\tline", b"software: none"
    ),
    build_raw_warc_record(
        b"warc-type:response\r\nWARC-Target-URI: h://a/\r\nContent-Type: application/http",
        HTTP_RESPONSE + NESTED_WARC_PAYLOAD,
    ),
    build_raw_warc_record(b"WARC-Type: resource\r\nWARC-Target-URI: h://b/", b""),
]


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def make_reader(path, *columns, **options):
    return WarcReader(
        StructType.fromDDL(build_schema(columns)),
        {"path": str(path), "pushdown": "true", **options},
    )


@pytest.fixture(scope="module")
def foreign_dir(tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("foreign archives")
    (archive_dir / "plain.warc").write_bytes(b"".join(RAW_WARC_RECORDS))
    (archive_dir / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, RAW_WARC_RECORDS))
    )
    (archive_dir / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(RAW_WARC_RECORDS))
    )
    (archive_dir / "empty.warc").write_bytes(b"")
    (archive_dir / ".unfinished.warc").write_bytes(RAW_WARC_RECORDS[0])
    (archive_dir / "notes.txt").write_text("not an archive")
    return str(archive_dir)


def test_reads_third_party_archives_in_all_compression_layouts(spark, foreign_dir):
    columns = (
        "record_type",
        "target_uri",
        "warc_headers",
        "http_status",
        "http_headers",
        "payload",
    )
    expected = [
        ("resource", "h://b/", {}, None, None, b""),
        ("response", "h://a/", {}, 404, {"set-cookie": "a, b"}, NESTED_WARC_PAYLOAD),
        ("warcinfo", None, {"x-note": "folded line"}, None, None, b"software: none"),
    ]
    actual = read_warc(spark, f"file://{foreign_dir}").select(*columns).collect()
    assert sorted(map(tuple, actual), key=lambda row: row[0]) == [
        row for row in expected for _ in range(3)
    ]


def test_predicate_pushdown_preserves_sql_semantics(spark, foreign_dir):
    columns = ("record_type", "target_uri", "content_length", "http_status")
    unfiltered_df = spark.createDataFrame(
        read_warc(spark, foreign_dir, columns=columns).toArrow()
    )
    for condition in [
        "record_type IN ('response', 'warcinfo') AND content_length > 14",
        "NOT target_uri <=> 'h://a/' AND record_type LIKE '%r%'",
        "target_uri NOT LIKE 'h://b%' AND http_status = 404",
        "target_uri IS NULL OR content_length = 0",
    ]:
        assert (
            rows(read_warc(spark, foreign_dir, condition, columns))
            == rows(unfiltered_df.filter(condition))
            != []
        )


@pytest.mark.parametrize("condition", [None, "content_length >= 0"])
def test_filters_do_not_leak_between_queries_on_same_dataframe(
    spark, foreign_dir, condition
):
    records_df = read_warc(
        spark, foreign_dir, condition, ["record_type", "content_length"]
    )
    responses_df = records_df.filter("record_type = 'response'")
    queries = [
        responses_df,
        records_df,
        responses_df.union(records_df.filter("content_length = 0")),
        records_df.union(responses_df),
    ]
    assert [query.count() for query in queries] == [3, 9, 6, 12]


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    response_record = format_record({"WARC-Type": "response"}, b"wanted", 1)
    request_record = format_record(
        {"WARC-Type": "request"}, random.Random(0).randbytes(100_000).hex().encode(), 1
    )
    # Deliberately corrupt the request record well past its headers.
    (tmp_path / "a.warc.gz").write_bytes(
        request_record[:50_000]
        + b"\xff" * (len(request_record) - 50_000)
        + response_record
    )
    assert rows(
        read_warc(spark, str(tmp_path), F.col("record_type") == "response").select(
            "payload"
        )
    ) == [(b"wanted",)]

    def read_columns(*columns):
        reader = make_reader(tmp_path, *columns)
        return [
            row
            for batch in reader.read(*reader.partitions())
            for row in batch.to_pylist()
        ]

    assert read_columns("record_type") == [
        {"record_type": "request"},
        {"record_type": "response"},
    ]
    with pytest.raises(ValueError, match="a.warc.gz is damaged"):
        read_columns("payload")


@pytest.mark.parametrize(
    "content",
    [
        RAW_WARC_RECORDS[0][:-10],
        gzip.compress(RAW_WARC_RECORDS[0])[:-20],
        b"<html>\r\n\r\n",
    ],
)
def test_raises_on_corrupt_input(content):
    with pytest.raises((EOFError, ValueError)):
        list(read_records(io.BufferedReader(io.BytesIO(content))))


def test_reader_balances_partitions_and_pushes_down_only_header_predicates(
    spark, tmp_path
):
    for size in (900, 500, 400, 300, 301, 302):
        (tmp_path / f"{size}.warc").write_bytes(b"\n" * size)
    reader = make_reader(tmp_path, "record_type", maxPartitionBytes="1000")
    file_sizes = [
        [int(path.split("/")[-1].removesuffix(".warc")) for path in partition.value]
        for partition in reader.partitions()
    ]
    assert sorted(file_sizes) == [[400, 302, 300], [500, 301], [900]]
    payload_filter = datasource.IsNotNull(("payload",))
    assert reader.pushFilters(
        [datasource.EqualTo(("record_type",), "response"), payload_filter]
    ) == [payload_filter]


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, table, tmp_path):
    large_html = "é😀\r\n\r\nWARC/1.1\r\n" * 100_000
    edge_cases = [
        *[
            (1, "h://a/", large_html),
            (10, "h://b/", large_html),
            (None, "h://c/", large_html),
            (9, "h://d/", large_html),
            (9, "h://d/", large_html),
        ],
        *[
            (2, None, None),
            (3, "h://e/\r\nWARC-Type: request", ""),
            (4, "h://f/", "x"),
            (4, "h://f/", "x"),
        ],
    ]
    pages_df = with_extra_columns(
        table(SCHEMAS["pages"], edge_cases), "payload", "record_id"
    )
    archive_pages(pages_df, str(tmp_path), date=datetime(2024, 5, 6, tzinfo=UTC))

    large_metadata = (len(large_html.encode()), digest(large_html))
    empty_metadata = (0, digest(""))
    assert rows(audit_archive(spark, str(tmp_path))) == rows(
        [
            *[
                (10, *large_metadata, "response", None, "h://b/"),
                (1, *large_metadata, "revisit", 10, "h://a/"),
            ],
            *[
                (None, *large_metadata, "revisit", 10, "h://c/"),
                *[(9, *large_metadata, "revisit", 10, "h://d/")] * 2,
            ],
            *[
                (
                    3,
                    *empty_metadata,
                    "response",
                    None,
                    "h://e/%0D%0AWARC-Type: request",
                ),
                (2, *empty_metadata, "revisit", 3, None),
            ],
            *[(4, 1, digest("x"), "response", None, "h://f/")] * 2,
        ]
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert archive_bytes.count(large_html.encode()) == 1 and archive_bytes.count(
        b"WARC-Date: 2024-05-06T00:00:00Z\r\n"
    ) == len(edge_cases)
    assert (
        archive_bytes.count(
            f"WARC-Payload-Digest: sha1:{digest(large_html)}\r\n".encode()
        )
        == 5
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, table, tmp_path):
    pages_df = table(
        SCHEMAS["pages"], [(1, "a", "x"), (2, "b", "x"), (3, "c", "é"), (4, "d", "é")]
    )
    archive_pages(pages_df, str(tmp_path), min_revisit_bytes=2)
    assert rows(
        read_warc(spark, str(tmp_path), "record_type = 'revisit'").select("target_uri")
    ) == [("c",)]


def test_files_roll_over_and_stay_hidden_until_commit(spark, table, tmp_path):
    records_df = table(
        "record_type string, payload binary", [("resource", b"x" * 100)] * 4
    ).coalesce(1)
    writer = WarcWriter({"path": str(tmp_path)})
    uncommitted_message, aborted_message = (
        writer.write(iter(records_df.toArrow().to_batches())) for _ in range(2)
    )
    writer.abort([aborted_message, None])
    write_warc(records_df, str(tmp_path), maxFileBytes=200, compression="none")
    assert len(list(tmp_path.glob("part-*.warc"))) == 2
    assert [file.name for file in tmp_path.glob(".*")] == [
        f".{uncommitted_message.names[0]}"
    ]
    assert rows(read_warc(spark, str(tmp_path), columns=records_df.columns)) == rows(
        records_df
    )


def test_handles_empty_input(spark, table, tmp_path):
    archive_pages(table(SCHEMAS["pages"], []), f"{tmp_path}/new")
    assert audit_archive(spark, f"{tmp_path}/new").count() == 0


def test_job_matches_sql_definition(spark, sample_dir):
    result_df = jobs.archived_pages(spark, sample_dir)
    expected = run_sql_definition("archived_pages", sample_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
