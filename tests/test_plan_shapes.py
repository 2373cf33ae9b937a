"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from placelink.operators.link import run_link_pass
from placelink.operators.lookalikes import find_near_duplicate_pairs
from placelink.operators.standardize import standardize
from placelink.reports.stewardship import sample_links
from placelink.specs import FEEDS, with_repairs
from tests.support import session_setting

# HotSpot does not JIT-compile methods larger than this, so they run interpreted.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_standardize_uses_one_shuffle_and_no_python_udfs(sample, plan):
    plan_text = plan(standardize(sample.raw_rows, FEEDS))
    assert plan_text.count("Exchange") == 1
    assert "partial_min_by" in plan_text
    assert "Python" not in plan_text


def test_scans_push_down_state_filter_and_prune_undeclared_columns(sample, plan):
    plan_text = plan(sample.raw_rows, "formatted")
    assert len(re.findall(r"PushedFilters: .*In\(state", plan_text)) == 8
    assert not re.search(r"ReadSchema: .*(about|open_hours|updated_at)", plan_text)


def test_pairs_use_one_python_udf_stage_and_partial_aggregation(sample, plan):
    for matcher in sample.matchers:
        plan_text = plan(run_link_pass(sample.records, matcher))
        per_side_prefilter_udfs = ["_outlines"] * 2 if matcher.spec.screened else []
        assert re.findall(r"ArrowEvalPython \[(\w+)", plan_text) == [
            "jaro_winkler",
            *per_side_prefilter_udfs,
        ]
        assert "partial_min" in plan_text
        assert not re.search(
            "Cartesian|NestedLoop|BatchEvalPython|SinglePartition", plan_text
        )


def test_candidate_pairs_are_prefiltered_in_join_condition(sample, plan):
    for pairs_df in (
        find_near_duplicate_pairs(sample.records),
        run_link_pass(sample.records, sample.matchers[1]),
    ):
        assert re.search("SortMergeJoin .*bit_count", plan(pairs_df))


def test_audit_sample_applies_group_limit_before_shuffle(sample, plan):
    assert re.search("WindowGroupLimit .*Partial", plan(sample_links(sample.links)))


def test_generated_methods_stay_below_jit_size_limit(spark, sample, plan):
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        standardized_dfs = [
            standardize(sample.raw_rows, feeds)
            for feeds in (FEEDS, with_repairs(FEEDS))
        ]
        for df in (
            *standardized_dfs,
            *(run_link_pass(sample.records, matcher) for matcher in sample.matchers),
        ):
            method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))
            assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES
