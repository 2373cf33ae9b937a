"""Operators that split hot keys preserve their results and distribute the work across tasks."""

import itertools
import random
import statistics
from collections import Counter
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from placelink.learning.match_weights import fit_match_weights
from placelink.operators import assignment, blocking, candidates
from placelink.operators.assignment import link_one_to_one
from placelink.operators.blocking import Tiling, block_join, block_self_join
from placelink.operators.candidates import Blocks, pair_count
from placelink.operators.clusters import cluster_records
from placelink.operators.compare import with_features
from placelink.operators.crosswalk import translate_ids
from placelink.operators.frames import attach
from placelink.operators.link import LINK_SCHEMA, Cascade, run_link_pass, with_scores
from placelink.operators.lookalikes import build_near_duplicate_edges
from placelink.operators.numbering import compute_exact_medians, with_group_row_numbers
from placelink.reports.stewardship import find_doubts
from placelink.reports.what_if import count_links_by_threshold
from placelink.sources.scratch import materialize
from placelink.specs import RECORD_KEY, STRICT
from tests.support import assert_same_rows, rows, session_setting


def test_tiles_yield_each_pair_once(table):
    rng = random.Random(0)
    left_rows = [
        (rng.choice(["hot", "hot", "a", "", "left only", None]), row_id)
        for row_id in range(90)
    ]
    right_rows = [
        (rng.choice(["hot", "hot", "a", "", None]), row_id) for row_id in range(50)
    ] + [("cold", 0)]
    input_dfs = table("key string, l int", [*left_rows, ("cold", 0)]), table(
        "key string, r int", right_rows
    )
    expected = [
        (a, i, j)
        for a, i in left_rows
        for b, j in right_rows
        if a is not None and a == b
    ] + [("cold", 0, 0)]
    assert_same_rows(
        block_join(*input_dfs, ["key"], ["l"], ["r"], tile_rows=4), expected
    )


def test_skewed_block_is_distributed_across_tasks(table):
    left_df = table("key string, l int", [("hot", row_id) for row_id in range(6000)])
    right_df = table("key string, r int", [("hot", row_id) for row_id in range(600)])
    pairs_df = block_join(left_df, right_df, ["key"], ["l"], ["r"], tile_rows=100)
    rows_per_task = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 6000 * 600
    assert max(rows_per_task) < sum(rows_per_task) / 4


def test_large_blocks_are_all_tiled_even_if_too_many_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(blocking, "MAX_BROADCAST_BLOCKS", 2)
    left_df, right_df = (
        spark.range(600).selectExpr("id % 10 AS key", f"id AS {name}") for name in "lr"
    )
    tiling = Tiling(left_df, right_df, ["key"], tile_rows=10)
    pairs_df = tiling.join(left_df, right_df, ["l"], ["r"]).withColumn(
        "task", F.spark_partition_id()
    )
    key_stats_df = pairs_df.groupBy("key").agg(
        F.count("*"), F.count_distinct("l", "r"), F.count_distinct("task") > 4
    )
    assert rows(key_stats_df) == [(key, 3600, 3600, True) for key in range(10)]
    assert tiling.blocks_above(3599).count() == 10 and tiling.blocks_above(3600) is None


def test_join_parallelism_scales_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(blocking, "_TASK_PAIRS", 100)
    left_df, right_df = (
        spark.range(1000).selectExpr("id % 100 AS key", f"id AS {name}")
        for name in "lr"
    )
    partition_ids_df = (
        block_join(left_df, right_df, ["key"], ["l"], ["r"])
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() > 50


def test_self_join_generates_each_unordered_pair_once_and_skips_singletons(
    table, monkeypatch
):
    data = [
        *(("hot", n) for n in range(40)),
        ("two", 40),
        ("two", 41),
        ("lone", 42),
        (None, 43),
        (None, 44),
    ]
    seen_keys = set()
    pair_counts = Counter()
    original_join_tiles = blocking._join_tiles

    def build_side(df, name):
        seen_keys.update(row.key for row in df.collect())
        return df.withColumn(name, F.col("n"))

    def spy_join_tiles(*args):
        joined_df = original_join_tiles(*args)
        pair_counts.update(
            frozenset(row)
            for row in joined_df.filter("NOT is_diagonal").select("a", "b").collect()
        )
        return joined_df

    monkeypatch.setattr(blocking, "_join_tiles", spy_join_tiles)
    pairs_df = block_self_join(
        table("key string, n int", data), ["key"], ["n"], build_side, tile_rows=4
    )
    expected = [*itertools.combinations(range(40), 2), (40, 41)]
    assert_same_rows(pairs_df.select(F.least("a", "b"), F.greatest("a", "b")), expected)
    assert (
        seen_keys == {"hot", "two"}
        and set(pair_counts.values()) == {1}
        and len(pair_counts) > 0.8 * len(expected)
    )


def test_join_splits_hot_key_when_aggregate_is_too_large_to_broadcast(spark):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with ExitStack() as stack:
        for key, value in skew_join_conf.items():
            stack.enter_context(session_setting(spark, key, value))
        joined_df = attach(df, df.groupBy("key").count(), ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        rows_per_task = Counter(joined_df.toArrow()["task"].to_pylist())
    assert rows_per_task.total() == 90_000
    assert max(rows_per_task.values()) < 10_000


def test_row_numbers_are_consecutive_across_range_partitions(table):
    rng = random.Random(0)
    data = [
        (rng.choice("aaaaaabc"), value) for value in rng.sample(range(10_000), 3000)
    ]
    sorted_groups = {
        group: sorted((value for key, value in data if key == group), reverse=True)
        for group in "abc"
    }
    expected = [
        (g, v, n, len(values))
        for g, values in sorted_groups.items()
        for n, v in enumerate(values, start=1)
    ]
    df = table("name string, value int", data)
    with session_setting(
        df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert_same_rows(
            with_group_row_numbers(df, ["name"], [F.desc("value")]), expected
        )


def test_exact_medians(table):
    groups = {"odd": [5.0, 1.0, 1.0], "even": [4.0, 1.0, 2.0, 9.0], "one": [7.0]}
    df = table(
        "name string, value double, id int",
        [(g, v, i) for g in groups for i, v in enumerate(groups[g])],
    )
    expected = [
        (group, statistics.median(values), len(values))
        for group, values in groups.items()
    ]
    assert_same_rows(compute_exact_medians(df, ["name"], "value", ["id"]), expected)


def test_duplicates_are_clustered_without_pairwise_join(spark, table):
    duplicates_df = spark.range(50_000).selectExpr(
        "'CA' state",
        "'reviews' source",
        "string(id) source_id",
        "'90001' zip",
        "'ACME' name",
        "'1 MAIN ST' address",
    )
    assert build_near_duplicate_edges(duplicates_df).count() == 50_000
    clustered_df = cluster_records(duplicates_df, table(LINK_SCHEMA, []))
    assert rows(clustered_df.groupBy("lead_id", "cluster_size").count()) == [
        ("0", 50_000, 50_000)
    ]


def test_links_from_same_feed_to_same_anchor_are_not_paired(spark):
    links_df = spark.range(200_000).selectExpr(
        "'CA' state",
        "IF(id = 0, 'chains', 'reviews') source",
        "string(id) source_id",
        "'a' anchor_id",
    )
    assert (
        translate_ids(links_df.withColumn("probability", F.lit(1.0))).count()
        == 2 * 199_999
    )


@pytest.fixture(scope="module")
def crowded(messy):
    """Return one state's messy records, skewed toward a single block and duplicated under new IDs."""
    skew_expr = "IF(zip = '90001', '12', house_number)"
    copy_no_expr = (
        "explode(sequence(0, pmod(xxhash64(source_id), IF(source = 'anchor', 4, 14))))"
    )
    records_df = messy.records.filter("state = 'CA'").selectExpr(
        "*", f"{copy_no_expr} AS copy_no"
    )
    overrides = {
        "source_id": F.expr("md5(concat(source_id, '/', copy_no))"),
        "house_number": F.expr(skew_expr),
    }
    return materialize(records_df.withColumns(overrides).drop("copy_no"), "crowded")


DUPLICATE_SKEW_CASES = {
    "links": lambda records_df, matchers: Cascade(records_df, matchers).links,
    "one to one": lambda records_df, matchers: link_one_to_one(records_df, matchers[0]),
    "doubts": find_doubts,
    "match weights": lambda records_df, _: fit_match_weights(
        with_features(Blocks.of_pass(records_df, STRICT).pairs(), STRICT.comparisons),
        {feature: F.col(feature) >= 0.9 for feature in STRICT.features},
        copies=pair_count(),
    ),
    "thresholds": lambda records_df, matchers: count_links_by_threshold(
        records_df, *matchers
    ),
    "pair counts": lambda records_df, matchers: (
        with_scores(Blocks.of_pass(records_df, STRICT).pairs(), matchers[0])
        .groupBy("probability")
        .agg(F.sum(pair_count()))
    ),
}


@pytest.mark.parametrize("name", DUPLICATE_SKEW_CASES)
def test_collapsing_duplicates_preserves_results(messy, crowded, monkeypatch, name):
    assert Blocks.of_pass(crowded, STRICT).folded is None
    baseline_rows = rows(DUPLICATE_SKEW_CASES[name](crowded, messy.matchers))
    monkeypatch.setattr(candidates, "FOLD_ABOVE_PAIRS", 0)
    assert Blocks.of_pass(crowded, STRICT).folded.count() > 300
    assert_same_rows(DUPLICATE_SKEW_CASES[name](crowded, messy.matchers), baseline_rows)


@pytest.fixture(scope="module")
def copies(spark, messy):
    """Return 50,000 duplicates of one record in each of the anchor and care feeds."""
    template = (
        messy.records.filter("name != '' AND street != '' AND zip != '' AND lat > 0")
        .orderBy(*RECORD_KEY)
        .first()
    )
    literals = (
        F.lit(template[field.name]).cast(field.dataType).alias(field.name)
        for field in messy.records.schema
    )
    id_columns = {
        "source": F.expr("IF(id % 2 = 0, 'anchor', 'care')"),
        "source_id": F.expr("lpad(id div 2, 5, '0')"),
    }
    return materialize(
        spark.range(100_000).select("id", *literals).withColumns(id_columns).drop("id"),
        "copies",
    )


def test_duplicates_on_both_sides_are_linked_without_pairwise_join_or_greedy_matching(
    messy, copies, monkeypatch
):
    matcher = messy.matchers[0]
    monkeypatch.delattr(assignment, "_keep_greedily")
    assert rows(run_link_pass(copies, matcher).groupBy("anchor_id").count()) == [
        ("00000", 50_000)
    ]
    assert rows(
        link_one_to_one(copies, matcher)
        .groupBy(F.expr("source_id = anchor_id"))
        .count()
    ) == [(True, 50_000)]


def test_two_tied_anchor_groups_generate_two_pairs_per_record(
    messy, copies, monkeypatch
):
    pair_counts, original = [], assignment._offers
    monkeypatch.setattr(
        assignment,
        "_offers",
        lambda df, arg: pair_counts.append(df.count()) or original(df, arg),
    )
    records_df = copies.withColumn(
        "category", F.expr("IF(source = 'anchor', string(source_id % 3 = 0), NULL)")
    )
    assert Blocks.of_pass(records_df, STRICT).pairs().count() == 2
    links_df = link_one_to_one(records_df, messy.matchers[0])
    assert rows(links_df.groupBy(F.expr("source_id = anchor_id")).count()) == [
        (True, 50_000)
    ] and pair_counts == [100_000]
