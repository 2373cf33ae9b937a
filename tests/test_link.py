import random
import time
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from placelink.operators import trees
from placelink.operators.candidates import Blocks
from placelink.operators.compare import pair_features
from placelink.operators.crosswalk import (
    build_crosswalk,
    crosswalk_counts,
    match_counts,
)
from placelink.operators.link import (
    LINK_SCHEMA,
    Cascade,
    find_accepted_pairs,
    select_best_matches,
    decision,
    is_accepted,
    unlinked,
)
from placelink.operators.standardize import RECORD_SCHEMA
from placelink.operators.trees import (
    Condition,
    Leaf,
    Matcher,
    TreeModel,
    build_leaf_table,
    load_matchers,
)
from placelink.specs import PAIR_KEY, RELAXED, STRICT
from tests.support import assert_same_rows, rows

# Equal names score 0.982, similar ones 0.731 and all others 0.047.
NAME_MODEL = TreeModel(
    (
        Leaf(0, (), -3.0),
        Leaf(1, (Condition("name_sim", 0.85, below=False),), 4.0),
        Leaf(2, (Condition("name_sim", 1.0, below=False),), 3.0),
    )
)
MATCHERS = [Matcher(STRICT, NAME_MODEL), Matcher(RELAXED, NAME_MODEL)]


def record(source, source_id, name, house_number, state="CA"):
    address = (f"{house_number} ELM ST", "ELM ST", house_number, "AVON", "90001")
    return (state, source, source_id, state, name, *address, None, 0, None, None)


def test_decision_thresholds_are_exclusive(table):
    cases = [
        (0.900000001, 0.0, 0.0, "accepted"),
        (0.9, 0.0, 0.0, "rejected"),
        (0.9, 0.81, 0.76, "rescued"),
        (0.61, 0.81, 0.76, "rescued"),
        (0.6, 0.81, 0.76, "rejected"),
        (0.61, 0.8, 0.76, "rejected"),
        (0.61, 0.81, 0.75, "rejected"),
    ]
    pairs_df = table(
        "probability double, name_sim double, address_sim double",
        [case[:3] for case in cases],
    )
    assert_same_rows(pairs_df.select("*", decision(RELAXED)), cases)


def test_best_match_prefers_rescued_over_rejected_and_breaks_ties_by_lowest_id(table):
    pairs_df = table(
        "source_id string, anchor_id string, probability double, name_sim double, address_sim double",
        [
            ("r", "a1", 0.89, 0.5, 1.0),
            ("r", "a3", 0.7, 0.9, 0.9),
            ("r", "a2", 0.7, 0.9, 0.9),
        ],
    )
    assert rows(
        select_best_matches(
            pairs_df.filter(is_accepted(0.9, RELAXED.rescue)), keys=["source_id"]
        )
    ) == [("r", "a2", 0.7)]


def test_two_pass_cascade_produces_expected_crosswalk_and_counts(table):
    records_df = table(
        RECORD_SCHEMA,
        [
            record("anchor", "a1", "BLUE HERON", "1"),
            record("anchor", "a2", "MERCY CARE", "2"),
            record("anchor", "a3", "MERCY CARE", "3"),
            record("reviews", "1", "BLUE HERON", "1"),
            record("chains", "1", "BLUE HERON", "1"),
            record("care", "rescued", "MERCY CARES", "2"),
            record("hotels", "anchor is taken", "BLUE HERON", "9"),
            record("anchor", "a1", "BLUE HERON", "1", state="NV"),
            record("reviews", "1", "BLUE HERON", "1", state="TX"),
        ],
    )
    cascade = Cascade(records_df, MATCHERS)
    links_df = cascade.links
    unmatched_df = cascade.leftovers
    assert_same_rows(
        build_crosswalk(links_df, unmatched_df).drop("position"),
        [
            ("CA", "a1", "1", None, None, None, "CA00000001"),
            ("CA", "a1", None, "1", None, None, "CA00000002"),
            ("CA", "a2", None, None, "rescued", None, "CA00000003"),
            ("CA", "a3", None, None, None, None, "CA00000004"),
            ("CA", None, None, None, None, "anchor is taken", "CA00000005"),
            ("NV", "a1", None, None, None, None, "NV00000001"),
            ("TX", None, "1", None, None, None, "TX00000001"),
        ],
    )
    states_df = table("state string", [("CA",), ("WY",)])
    for counts_df in (
        match_counts(links_df, unmatched_df, states_df),
        crosswalk_counts(build_crosswalk(links_df, unmatched_df), states_df),
    ):
        assert rows(counts_df) == [
            ("CA", 3, 1, 1),
            ("NV", 0, 1, 0),
            ("TX", 0, 0, 1),
            ("WY", 0, 0, 0),
        ]


def test_cascade_handles_all_records_linked_in_first_pass(table):
    records_df = table(
        RECORD_SCHEMA,
        [record("anchor", "a", "ACME", "1"), record("care", "c", "ACME", "1")],
    )
    cascade = Cascade(records_df, MATCHERS)
    links_df = cascade.links
    unmatched_df = cascade.leftovers
    assert links_df.dtypes == table(LINK_SCHEMA, []).dtypes
    assert rows(build_crosswalk(links_df, unmatched_df)) == [
        ("CA", "a", None, None, "c", None, "CA00000001", 1)
    ]


@pytest.mark.parametrize(
    ("probability", "floor"), [(0.01, 0.0), (0.5, 0.85), (0.73, 0.85), (0.74, 1.0)]
)
def test_name_similarity_lower_bound_is_derived_from_model(probability, floor):
    assert NAME_MODEL.floor("name_sim", probability) == floor
    assert NAME_MODEL.floor("street_sim", probability) == 0


def test_lower_bound_increases_when_positively_weighted_feature_is_zero():
    model = TreeModel(
        (*NAME_MODEL.leaves, Leaf(3, (Condition("lat_eq", 0.5, below=False),), 2.0))
    )
    assert model.floor("name_sim", 0.9) == 0.85
    assert model.floor("name_sim", 0.9, zeros=["lat_eq"]) == 1.0


@pytest.mark.parametrize("threshold", [0.3, 0.9])
def test_prefiltering_does_not_change_accepted_pairs(sample, threshold):
    spec, model = sample.matchers[1]
    blocks = Blocks.of_pass(sample.records, spec)
    prefiltered_df, unfiltered_df = (
        find_accepted_pairs(
            blocks,
            Matcher(replace(spec, threshold=threshold, screened=prefilter), model),
        )
        for prefilter in (True, False)
    )
    assert model.floor("name_sim", threshold) > 0
    assert_same_rows(
        prefiltered_df.select(*PAIR_KEY, "probability"),
        unfiltered_df.select(*PAIR_KEY, "probability"),
    )


def test_models_round_trip_through_leaf_table(spark):
    assert (
        load_matchers(build_leaf_table(spark, MATCHERS), [STRICT, RELAXED]) == MATCHERS
    )


def random_forest(spec, tree_count=300, depth=6):
    """Build a matcher of full trees with random splits. Each root splits on ``name_sim`` and favors similar names."""
    rng = random.Random(spec.number)

    def build_leaves(tree_no, conditions):
        if len(conditions) == depth:
            return [
                Leaf(
                    tree_no,
                    conditions,
                    rng.uniform(-0.004, 0.004)
                    + (-0.02 if conditions[0].below else 0.015),
                )
            ]
        feature = rng.choice(spec.features) if conditions else "name_sim"
        threshold = rng.random() if conditions else rng.uniform(0.7, 0.95)
        return [
            leaf
            for below in (True, False)
            for leaf in build_leaves(
                tree_no, (*conditions, Condition(feature, threshold, below))
            )
        ]

    return Matcher(
        spec,
        TreeModel(
            tuple(
                leaf
                for tree_no in range(tree_count)
                for leaf in build_leaves(tree_no, ())
            )
        ),
    )


def reference_links(records_df, matcher):
    spec, model = matcher
    pairs = pair_features(records_df, spec).toArrow()
    values = {feature: pairs[feature].to_numpy() for feature in spec.features}
    margins = 0.0
    for leaf in model.leaves:
        margins += leaf.weight * np.logical_and.reduce(
            [cond.holds(values[cond.feature]) for cond in leaf.tests]
        )
    candidates_by_key = defaultdict(list)
    for pair, probability in zip(
        pairs.to_pylist(), (1 / (1 + np.exp(-margins))).round(9).tolist()
    ):
        if probability > (
            0.6
            if spec.rescue and pair["name_sim"] > 0.8 and pair["address_sim"] > 0.75
            else 0.9
        ):
            candidates_by_key[pair["state"], pair["source"], pair["source_id"]].append(
                (-probability, pair["anchor_id"])
            )
    return [
        (*key, min(candidates)[1], -min(candidates)[0], spec.number)
        for key, candidates in candidates_by_key.items()
    ]


def test_large_model_links_match_reference_implementation(spark, table, messy):
    forests = [random_forest(STRICT), random_forest(RELAXED)]
    strict, relaxed = load_matchers(build_leaf_table(spark, forests), [STRICT, RELAXED])
    start_time = time.process_time()
    assert 0.8 < relaxed.model.floor("name_sim", 0.9) < 0.95
    assert time.process_time() - start_time < 5

    strict_links = reference_links(messy.records, strict)
    relaxed_links = reference_links(
        unlinked(messy.records, table(LINK_SCHEMA, strict_links)), relaxed
    )
    assert strict_links and relaxed_links
    assert_same_rows(
        Cascade(messy.records, [strict, relaxed]).links, strict_links + relaxed_links
    )


def test_array_and_sql_scoring_produce_identical_margins(messy, monkeypatch):
    low_name = Condition("name_sim", 0.5, below=True)
    high_street = Condition("street_sim", 0.6, below=False)
    overlapping_leaves = (
        Leaf(99, (), 0.1),
        Leaf(99, (low_name,), 0.2),
        Leaf(99, (low_name, high_street), 0.3),
        Leaf(99, (high_street,), 0.7),
    )
    model = TreeModel(messy.matchers[0].model.leaves + overlapping_leaves)
    sql_margin = model.margin()
    monkeypatch.setattr(trees, "MAX_INLINE_LEAVES", 0)
    margins = rows(
        pair_features(messy.records, STRICT).select(sql_margin, model.margin())
    )
    assert (
        all(from_sql == from_arrays for from_sql, from_arrays in margins)
        and len(set(margins)) > 10
    )


def test_scores_models_with_zero_or_thousands_of_leaves(spark):
    large_model = TreeModel(
        tuple(
            Leaf(n, (Condition("x", n / 2000, below=False),), 1 / 1024)
            for n in range(2000)
        )
    )
    pairs_df = spark.range(1, 3, numPartitions=1).select((F.col("id") / 2).alias("x"))
    scored_df = pairs_df.select(large_model.margin(), TreeModel(()).probability())
    assert_same_rows(scored_df, [(1001 / 1024, 0.5), (2000 / 1024, 0.5)])
