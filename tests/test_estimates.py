"""Tests that compare sketches, sampling and MinHash search against exact results."""

import statistics
from collections import defaultdict

import pytest

from placelink.operators import wide_search
from placelink.operators.frames import union_all
from placelink.operators.wide_search import compute_band_count, find_similar_text_pairs
from placelink.plans.search import approx_text_candidates
from placelink.reports import sketches
from placelink.reports.stewardship import audit_sample_links, sample_links
from tests.support import run_sql_definition, rows


@pytest.fixture(params=["messy_dir", "sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_cardinalities(spark, data_dir):
    records = run_sql_definition("clean_records", data_dir).to_pylist()
    estimates = rows(sketches.approx_key_cardinalities(spark, data_dir))
    assert len(estimates) == 35
    for source, field, non_empty_count, distinct_count in estimates:
        values = [
            record[field]
            for record in records
            if record["source"] == source and record[field]
        ]
        assert non_empty_count == len(values)
        assert distinct_count == pytest.approx(len(set(values)), rel=0.03)


def test_address_overlap(spark, data_dir):
    addresses = defaultdict(set)
    for record in run_sql_definition("clean_records", data_dir).to_pylist():
        if record["zip"] and record["address"]:
            addresses[record["source"]].add(
                (record["state"], record["zip"], record["address"])
            )
    estimates = rows(sketches.approx_address_overlap(spark, data_dir))
    assert len(estimates) == 10
    for source_a, source_b, *counts in estimates:
        exact_counts = [
            len(addresses[source_a]),
            len(addresses[source_b]),
            len(addresses[source_a] & addresses[source_b]),
        ]
        assert source_a < source_b and counts == pytest.approx(exact_counts, rel=0.03)


def test_address_overlap_when_cardinality_exceeds_sketch_size(spark):
    def build_feed(source, start, end):
        return spark.range(start, end).selectExpr(
            f"'{source}' source", "'CA' state", "'1' zip", "string(id) address"
        )

    records_df = build_feed("a", 0, 600_000).union(build_feed("b", 400_000, 900_000))
    ((_, _, *counts),) = rows(sketches.estimate_address_overlap(records_df, ["a", "b"]))
    assert counts == pytest.approx([600_000, 500_000, 200_000], rel=0.03)


def test_text_search_has_high_recall_and_no_false_positives(spark, data_dir):
    approx_pairs = set(rows(approx_text_candidates(spark, data_dir)))
    exact_pairs = set(rows(run_sql_definition("exact_text_candidates", data_dir)))
    assert approx_pairs <= exact_pairs
    assert len(approx_pairs) >= 0.97 * len(exact_pairs)
    assert all(pair[-1] < 1 for pair in exact_pairs - approx_pairs)


@pytest.mark.parametrize("band_size", [1, 5, 8])
def test_band_count_is_minimal_for_target_miss_rate(band_size):
    num_bands = compute_band_count(band_size, 0.7, 0.015)
    band_miss_rate = 1 - 0.7**band_size
    assert band_miss_rate**num_bands <= 0.015 < band_miss_rate ** (num_bands - 1)


def test_text_candidates_are_unaffected_by_rows_in_other_states(spark, sample):
    other_state_df = spark.range(200_000).selectExpr(
        "'ZZ' AS state", "'care' AS source", "string(id) AS source_id"
    )
    other_state_df = other_state_df.selectExpr(
        "*", "'ACME' AS name", "'1 MAIN ST' AS address"
    )
    # With a miss rate this high, any change in LSH banding would return different pairs.
    baseline_df, result_df = (
        find_similar_text_pairs(union_all([sample.records, *extra_dfs]), miss_rate=0.8)
        for extra_dfs in ([], [other_state_df])
    )
    assert rows(baseline_df) == rows(result_df) != []


def test_shared_street_alone_does_not_produce_lsh_candidates(spark):
    text_expr = "concat(substr(md5(string(id DIV 2)), 1, 16), ' GRILL 100 NORTH MAIN STREET') AS text"
    texts_df = spark.range(6000).selectExpr(
        "'CA' AS state", "id % 2 = 0 AS is_anchor", text_expr
    )
    candidates = rows(wide_search.generate_lsh_candidates(texts_df, 0.7, 0.015, 8))
    assert sum(text == anchor_text for _, text, anchor_text in candidates) == 3000
    assert len(candidates) < 3100


def test_text_candidates_are_unaffected_by_tiling_skewed_keys(sample, monkeypatch):
    expected = rows(find_similar_text_pairs(sample.records, miss_rate=0.5))
    monkeypatch.setattr(wide_search, "TILE_TEXTS", 1000)
    assert (
        rows(find_similar_text_pairs(sample.records, miss_rate=0.5)) == expected != []
    )


def test_audit_sample_is_uniform_and_deterministic(spark, sample, sample_dir):
    strata = defaultdict(list)
    for link in sorted(rows(sample.links)):
        strata[link[1], link[5]].append(link)
    sampled_rows = rows(audit_sample_links(spark, sample_dir))
    assert sampled_rows == rows(sample_links(sample.links.repartition(3)))
    assert len(set(sampled_rows)) == sum(
        min(50, len(links)) for links in strata.values()
    )

    percentile_ranks = []
    for *link, stratum_size, weight in sampled_rows:
        stratum = strata[link[1], link[5]]
        assert (stratum_size, weight) == (
            len(stratum),
            len(stratum) / min(50, len(stratum)),
        )
        percentile_ranks.append((stratum.index(tuple(link)) + 0.5) / len(stratum))
    assert statistics.mean(percentile_ranks) == pytest.approx(0.5, abs=0.07)
