"""Each stream receives out-of-order rows in two micro-batches and must replay the first after a crash."""

import math
import struct

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from placelink.incremental.link_store import LinkStore
from placelink.operators.standardize import filter_anchor_records
from placelink.operators.states import StateList
from placelink.sources.deliveries import open_quarantine_table, read_lines
from placelink.sources.tables import open_tables
from placelink.sources.versioned import VersionedTable
from placelink.specs import REVIEWS, TableSpec
from placelink.streaming import feeds, links
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    rows,
    run_sql,
    session_setting,
)

ANCHORS = "anchor_places"
LISTINGS = "review_listings"


def crash_after_first_commit(monkeypatch, start_query):
    original_commit = VersionedTable.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("stopped before Spark could record the batch")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(VersionedTable, "commit", commit_then_fail)
        start_query().result()


@pytest.fixture
def streamed(spark, messy, messy_dir, tmp_path, monkeypatch):
    def run_stream(start_query, table_names, split_column="row_seq"):
        tables = open_tables(spark, messy_dir)
        output_dir = str(tmp_path / "output")
        for batch_id in range(2):
            for name in table_names:
                source_df = messy.tables[name]
                landing_dir = str(tmp_path / name)
                source_df.filter(
                    F.pmod(F.xxhash64(split_column), 2) == batch_id
                ).write.parquet(landing_dir, mode="append")
                tables[name] = spark.readStream.schema(source_df.schema).parquet(
                    landing_dir
                )
            if batch_id == 0:
                crash_after_first_commit(
                    monkeypatch, lambda: start_query(tables, output_dir)
                )
        return start_query(tables, output_dir).result()

    return run_stream


def test_stream_maintains_records_and_row_counts(streamed, messy, messy_dir):
    records_df = streamed(
        lambda tables, output_dir: feeds.maintain_records(
            tables, [REVIEWS], output_dir
        ),
        [LISTINGS],
    )
    assert_same_rows(
        records_df.drop("row_count", "last_updated_at"),
        run_sql_definition("standardize_reviews", messy_dir),
    )
    listings_df = messy.tables[LISTINGS].filter(
        "state != '' AND listing_id IS NOT NULL"
    )
    assert_same_rows(
        records_df.select("state", "source_id", "row_count", "last_updated_at"),
        listings_df.groupBy("state", "listing_id").agg(
            F.count("*"), F.max("updated_at")
        ),
    )


def test_feed_health_counts_by_utc_day_in_any_time_zone(spark, streamed, messy_dir):
    with session_setting(spark, "spark.sql.session.timeZone", "America/Los_Angeles"):
        counts_df = streamed(feeds.maintain_feed_health, [ANCHORS, LISTINGS])
    for source, table_name, id_column in (
        ("anchor", ANCHORS, "place_id"),
        ("reviews", LISTINGS, "listing_id"),
    ):
        expected_sql = f"""
            SELECT state, (updated_at AT TIME ZONE 'UTC')::DATE, count(*), count(*) - count({id_column}),
                count(*) - count(nullif(zip, '')),
                count(*) - count(*) FILTER (NOT isnan(latitude) AND NOT isnan(longitude))
            FROM {table_name} GROUP BY 1, 2
        """
        assert_same_rows(
            counts_df.filter(F.col("source") == source).drop("source"),
            run_sql(messy_dir, expected_sql),
        )


def test_csv_files_are_ingested_incrementally_with_sequential_ids(
    spark, tmp_path, monkeypatch
):
    def start_query():
        lines_df = read_lines(spark.readStream, str(landing_dir.parent))
        return feeds.ingest_deliveries(
            lines_df, StateList.of(spark, ["CA"]), f"{tmp_path}/output"
        )

    header = (
        "Hotel Number,Hotel Name,Address,City,Zip,Telephone,Latitude,Longitude,State"
    )
    landing_dir = tmp_path / "landing" / "hotels"
    landing_dir.mkdir(parents=True)
    for name in ("monday", "friday"):
        # The truncated line is synthetic test data.
        (landing_dir / f"{name}.csv").write_text(
            f'{header}\n1,{name},,,,,,,CA\n2,"cut short\n'
        )
        if name == "friday":
            crash_after_first_commit(monkeypatch, start_query)
        ingested_df = start_query().result()
    assert rows(ingested_df.select("name", "file_id", "line_id")) == [
        ("friday", 2, 5),
        ("monday", 1, 2),
    ]
    quarantined_df = open_quarantine_table(
        spark, f"{tmp_path}/output/quarantine"
    ).read()
    assert rows(quarantined_df.selectExpr("right(path, 10)", "line_id")) == [
        ("friday.csv", 6),
        ("monday.csv", 3),
    ]


def test_incoming_records_in_one_block_scan_one_anchor_bucket(
    spark, messy, tmp_path, opened
):
    link = (
        messy.links.filter("source = 'reviews' AND pass_no = 1")
        .orderBy("source_id")
        .first()
    )
    listings_df = messy.tables[LISTINGS].filter(
        (F.col("listing_id") == link.source_id) & (F.col("state") == link.state)
    )
    listings_df.write.parquet(f"{tmp_path}/landing")
    streams = {
        LISTINGS: spark.readStream.schema(listings_df.schema).parquet(
            f"{tmp_path}/landing"
        )
    }
    query = links.link_streaming_records(
        streams,
        [REVIEWS],
        filter_anchor_records(messy.records),
        messy.matchers[0],
        str(tmp_path),
    )
    assert rows(query.result().select("anchor_id")) == [(link.anchor_id,)]
    assert (
        len(opened["anchors"]) == 1
        and len(list(tmp_path.glob("anchors/*/bucket=*"))) > 10
    )


def test_links_match_batch_result_when_both_sides_stream(spark, streamed, messy):
    def start_query(tables, output_dir):
        return links.maintain_links(
            tables, LinkStore(spark, output_dir, messy.matchers)
        )

    assert_same_rows(streamed(start_query, [ANCHORS, LISTINGS]), messy.links)


def test_redeliveries_are_deduplicated_across_restarts(spark, table, tmp_path):
    schema = "state string, id string, latitude double"
    spec = TableSpec(
        "points", {"state": "state", "source_id": "id", "latitude": "latitude"}
    )
    (noncanonical_nan,) = struct.unpack("d", struct.pack("Q", 0xFFF8000000000001))
    first_batch = [
        (None, "a", 0.0),
        ("", "a", math.nan),
        ("", "a", None),
        ("", "a", None),
    ]
    second_batch = [
        (None, "a", -0.0),
        ("", "a", noncanonical_nan),
        ("", "A", None),
        ("", None, 1.0),
    ]
    for batch in (first_batch, second_batch):
        table(schema, batch).write.parquet(f"{tmp_path}/landing", mode="append")
        stream_df = spark.readStream.schema(schema).parquet(f"{tmp_path}/landing")
        deduplicated_df = feeds.drop_redeliveries(
            stream_df, f"{tmp_path}/output", spec
        ).result()
    assert_same_rows(deduplicated_df, [*first_batch[:3], second_batch[2]])
