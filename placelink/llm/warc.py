"""Read WARC web archives as DataFrames, and archive pages with payload deduplication."""

from __future__ import annotations

import string
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.llm.columns import let
from placelink.llm.warc_source import COLUMNS, WarcSource, build_schema
from placelink.operators.frames import attach
from placelink.sources.scratch import materialize

PAGE_ID_HEADER = "page-id"

# WARC 1.1 profile for a revisit record whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# The base32 alphabets of Spark's conv() and of RFC 4648, respectively.
_BASE32_DIGITS = (
    string.digits + string.ascii_uppercase[:22],
    string.ascii_uppercase + "234567",
)


def read_warc(
    spark: SparkSession,
    path: str,
    predicate: Column | str | None = None,
    columns: Iterable[str] = tuple(COLUMNS),
) -> DataFrame:
    """Read a WARC file or directory, filtered by ``predicate``, which may reference any of the ``columns``.

    Predicates on the record type and other header columns are pushed down to the reader, which skips the blocks
    of non-matching records. Payloads are decoded only if ``payload`` is selected. Missing headers are null, and
    an empty directory returns no rows.
    """
    _register_data_source(spark)
    options = {
        "pushdown": predicate is not None,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    records = (
        spark.read.format("warc")
        .schema(build_schema(columns))
        .options(**options)
        .load(path)
    )
    if predicate is None:
        return records
    # Spark keeps one Python reader per loaded source, so a predicate pushed down by one query would also filter
    # other queries on the result. This always-true, non-deterministic filter blocks any further pushdown.
    return records.filter(predicate).filter(F.spark_partition_id() >= 0)


def write_warc(records: DataFrame, output_dir: str, **options: str | int) -> None:
    """Append rows with any subset of ``warc_source.COLUMNS`` to a directory of WARC files."""
    _register_data_source(records.sparkSession)
    records.write.format("warc").options(**options).mode("append").save(output_dir)


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html). ``date`` defaults to the current time.

    The payload is the full HTML in UTF-8, or empty if null. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the one with the highest id is written as a response, and the rest as revisit records
    that reference it and have no payload. Null ids rank lowest, ties on id are broken by a hash of the URL, and
    duplicate rows produce duplicate records. The header for a null id or URL is omitted. Other columns are
    ignored, and empty input writes no files.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    # WARC digests use SHA-1, which is vulnerable to crafted collisions, so the deduplication key adds a second hash.
    content_key = F.concat_ws(":", payload_digest(payload), F.xxhash64(payload)).alias(
        "content"
    )
    captures = pages.select("page_id", "url", payload.alias("payload"), content_key)
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    captures = captures.withColumn("record_id", record_id)

    # Resolve revisits from keys alone. Payloads are shuffled (once) only if the revisits are too large to broadcast.
    keys = captures.filter(F.length("payload") >= min_revisit_bytes).select(
        "content", "page_id", "record_id"
    )
    keys = materialize(keys, "captures")
    response_id = F.max(F.struct("page_id", "record_id"))["record_id"].alias(
        "refers_to"
    )
    responses = (
        keys.groupBy("content")
        .agg(response_id, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    revisits = (
        attach(keys, responses, ["content"])
        .filter("record_id != refers_to")
        .select("record_id", "refers_to")
    )

    is_revisit = F.col("refers_to").isNotNull()
    http_headers = F.expr(
        "map('Content-Type', 'text/html; charset=utf-8', 'Content-Length', string(length(payload)))"
    )
    records = attach(captures, revisits.distinct(), ["record_id"], "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        F.lit(
            f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("date"),
        F.col("url").alias("target_uri"),
        "refers_to",
        F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        F.concat(F.lit("sha1:"), F.substring_index("content", ":", 1)).alias(
            "payload_digest"
        ),
        F.create_map(F.lit(PAGE_ID_HEADER), F.col("page_id").cast("string")).alias(
            "warc_headers"
        ),
        F.lit(200).alias("http_status"),
        http_headers.alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, output_dir)


def audit_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the output of ``archive_pages``, returning one row per record with its stored payload's size and digest.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (a page id)
    and ``url``. Revisits take their size and digest from the referenced response, or get nulls if it is missing.
    """

    def read_by_type(record_type: str, *columns: str) -> DataFrame:
        required_columns = ("record_type", "target_uri", "warc_headers", *columns)
        records = read_warc(
            spark, archive_dir, F.col("record_type") == record_type, required_columns
        )
        page_id = (
            F.col("warc_headers")[PAGE_ID_HEADER].try_cast("long").alias("page_id")
        )
        return records.select(
            page_id, "record_type", F.col("target_uri").alias("url"), *columns
        )

    metrics = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": payload_digest(F.col("payload")),
    }
    responses = (
        read_by_type("response", "record_id", "payload")
        .withColumns(metrics)
        .drop("payload")
    )
    responses = materialize(responses, "responses")
    targets = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *metrics
    ).distinct()
    revisits = read_by_type("revisit", "refers_to").withColumnRenamed(
        "refers_to", "record_id"
    )
    audited = responses.unionByName(
        attach(revisits, targets, ["record_id"], "left"), allowMissingColumns=True
    )
    return audited.select("page_id", *metrics, "record_type", "refers_to", "url")


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 digest in uppercase base32, converting every ten hex digits to eight base32 digits."""

    def to_base32(digest: Column) -> Column:
        chunks = (
            F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return F.translate(F.concat(*chunks), *_BASE32_DIGITS)

    return let(F.sha1(payload), to_base32)


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
