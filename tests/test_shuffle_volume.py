"""Rows unaffected by a join or aggregation are excluded from its shuffle without changing the results."""

import pytest

from placelink.incremental import master_ids
from placelink.incremental.link_store import LinkStore
from placelink.operators import blocking, link, standardize
from placelink.operators.lookalikes import build_near_duplicate_edges
from placelink.plans.linkage import Linkage
from placelink.sources import sieves
from placelink.sources.tables import SCHEMAS
from placelink.sources.versioned import VersionedTable
from placelink.specs import RECORD_KEY, REVIEWS
from tests.support import (
    assert_same_rows,
    rows,
    rows_entering,
    session_setting,
    task_totals,
)


@pytest.mark.parametrize("words", [1, sieves.SIEVE_WORDS])
def test_bloom_filter_of_any_size_finds_all_duplicate_keys_and_preserves_rows(
    table, monkeypatch, words
):
    monkeypatch.setattr(sieves, "SIEVE_WORDS", words)
    keys_df = table(
        "key int", [(key,) for key in [*range(500), *range(20), None, None]]
    )
    candidates_df, unique_df = sieves.BloomFilter.of_repeats(keys_df, ["key"]).split(
        keys_df, ["key"]
    )
    assert_same_rows(candidates_df.union(unique_df), keys_df)
    assert unique_df.filter("key < 20 OR key IS NULL").count() == 0
    assert (candidates_df.count() == 42) == (words > 1)


def test_table_read_joins_only_changed_rows(spark, table, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), ["id"], "id long, value int")
    versioned_table.commit(spark.range(1000).selectExpr("id", "0 AS value"))
    versioned_table.commit(table(versioned_table.schema, [(1, 1), (2, 1), (1000, 1)]))
    versioned_table.commit(
        table(versioned_table.schema, [(2, 2)]), deletes=table("id long", [(3,)])
    )
    with rows_entering(VersionedTable, "_join") as join_input_counts:
        current_df = versioned_table.read()
    assert join_input_counts == [3] and current_df.count() == 1000
    assert_same_rows(current_df.filter("value > 0"), [(1, 1), (2, 2), (1000, 1)])
    assert rows(current_df.filter("id = 3")) == []


def test_write_without_repartitioning_avoids_spillable_sort(spark, tmp_path):
    df = spark.range(0, 5000, 1, 2).selectExpr("id", "string(id) AS value")
    bucketed = VersionedTable(
        spark,
        str(tmp_path),
        ["id"],
        df.schema,
        bucket_by=["id"],
        buckets=4,
        gathered=False,
    )
    with task_totals(spark) as metrics:
        bucketed.commit(df)
    assert dict(metrics) == {
        "shuffled_rows": 0,
        "shuffled_bytes": 0,
        "buffered_bytes": 0,
    }
    assert len(list(tmp_path.glob("*/bucket=*/*.parquet"))) == 2 * 4
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert_same_rows(bucketed.read(), df)


def test_lookup_above_broadcast_threshold_shuffles_only_keys(spark, tmp_path):
    df = spark.range(20_000).selectExpr(
        "id", "id % 1000 AS area", "sha2(string(id), 512) AS value"
    )
    bucketed = VersionedTable(
        spark, str(tmp_path), ["area", "id"], df.schema, bucket_by=["area"], buckets=2
    )
    bucketed.commit(df)
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "4k"
    ), task_totals(spark) as metrics:
        result = bucketed.lookup(spark.range(900).toDF("area")).toArrow()
    assert_same_rows(result, df.filter("area < 900"))
    assert 0 < metrics["shuffled_bytes"] < result.nbytes / 10


@pytest.mark.parametrize("words", [1, sieves.SIEVE_WORDS])
def test_lookup_is_exact_despite_bloom_filter_false_positives(
    spark, table, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(sieves, "SIEVE_WORDS", words)
    bucketed = VersionedTable(
        spark, str(tmp_path), (), "area int", bucket_by=["area"], buckets=2
    )
    bucketed.commit(table("area int", [(area,) for area in [*range(400), 7, None]]))
    keys_df = table("area int", [(area,) for area in [*range(200), 8, 999, None]])
    assert_same_rows(bucketed.lookup(keys_df), [(area,) for area in [*range(200), 7]])


@pytest.mark.parametrize("max_words", [0, link.MAX_BROADCAST_WORDS])
def test_unmatched_records_skip_shuffle_when_bitmap_is_broadcast(
    spark, messy, monkeypatch, capsys, max_words
):
    monkeypatch.setattr(link, "MAX_BROADCAST_WORDS", max_words)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        cascade = link.Cascade(messy.records, messy.matchers[:1])
        cascade.leftovers.explain()
    assert ("hashpartitioning" in capsys.readouterr().out) == (max_words == 0)
    assert_same_rows(cascade.leftovers, link.unlinked(messy.records, cascade.links))


def test_update_merges_only_rows_with_existing_or_duplicate_ids(
    spark, table, messy, tmp_path
):
    def make_raw_rows(ids, row_seq, zip_code):
        template = dict.fromkeys(messy.tables["review_listings"].columns) | {
            "state": "CA",
            "zip": zip_code,
        }
        listings = [
            (template | {"row_seq": row_seq, "listing_id": str(listing_id)}).values()
            for listing_id in ids
        ]
        return standardize.union_feeds(
            {"review_listings": table(SCHEMAS["review_listings"], listings)}, [REVIEWS]
        )

    store = LinkStore(
        spark, str(tmp_path), messy.matchers, state_source="anchor", buckets=2
    )
    with rows_entering(standardize, "first_values") as merge_input_counts:
        store.apply(make_raw_rows(range(100), 2, "11111"))
        store.apply(make_raw_rows(range(97, 200), 1, "22222"))
    assert merge_input_counts == [0, 6]
    assert rows(store.records().groupBy("zip").count()) == [
        ("11111", 97),
        ("22222", 103),
    ]


def test_master_ids_are_recomputed_only_for_businesses_with_membership_changes(
    spark, table, tmp_path
):
    registry = master_ids.MasterIdRegistry(spark, str(tmp_path))
    source_expr = "IF(id < 100, 'anchor', 'reviews') AS source"
    records_df = spark.range(200).selectExpr(
        "'CA' AS state", source_expr, "string(id) AS source_id"
    )
    registry.update(records_df, table(link.LINK_SCHEMA, []))
    with rows_entering(master_ids, "attach") as recomputed_counts:
        updated_df = registry.update(
            records_df,
            table(link.LINK_SCHEMA, [("CA", "reviews", "100", "0", 0.95, 1)]),
        )
    assert recomputed_counts == [2]
    assert rows(updated_df.groupBy("status").count()) == [("changed", 1), ("kept", 199)]
    assert_same_rows(
        updated_df.drop("old_master_id", "status"), registry.members.read()
    )


def test_linkage_merges_only_rows_with_duplicate_ids(messy):
    with rows_entering(standardize, "first_values") as merge_input_counts:
        records_df = Linkage(messy.tables).records
    id_counts_df = (
        standardize.with_arrival_order(messy.raw_rows).groupBy(*RECORD_KEY).count()
    )
    assert merge_input_counts == list(
        id_counts_df.filter("count > 1").groupBy().sum("count").first()
    )
    assert_same_rows(records_df, standardize.standardize(messy.raw_rows, messy.feeds))


def test_block_join_prunes_blocks_missing_from_other_side(spark):
    left_df = spark.range(20_000).selectExpr("id AS key", "id AS l")
    right_df = spark.range(19_990, 40_000).selectExpr("id AS key", "id AS r")
    with rows_entering(blocking, "_join_tiles") as join_input_counts:
        pairs_df = blocking.block_join(left_df, right_df, ["key"], ["l"], ["r"])
    assert join_input_counts == [10]
    assert_same_rows(pairs_df, [(key, key, key) for key in range(19_990, 20_000)])


def test_near_duplicate_joins_exclude_records_without_shared_text(table, monkeypatch):
    filtered_dfs = []
    original_catch = sieves.BloomFilter.catch

    def spy_catch(*args):
        filtered_dfs.append(original_catch(*args))
        return filtered_dfs[-1]

    monkeypatch.setattr(sieves.BloomFilter, "catch", spy_catch)
    texts = [
        ("ACME GRILL", "1 ELM ST"),
        ("ACME GRILL", "1 ELM ST"),
        ("ACME GRILLE", "1 ELM ST"),
    ]
    texts += [(f"SHOP {i}", f"{i} OAK ST") for i in range(100)]
    schema = "state string, source string, zip string, source_id string, name string, address string"
    edges_df = build_near_duplicate_edges(
        table(
            schema, [("CA", "care", "1", str(i), *text) for i, text in enumerate(texts)]
        )
    )
    assert rows(edges_df.filter("id_a != id_b").select("id_a", "id_b")) == [
        ("0", "1"),
        ("0", "2"),
    ]
    assert [df.count() for df in filtered_dfs] == [2, 2]
