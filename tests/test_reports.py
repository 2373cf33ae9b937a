"""Report tests on small synthetic datasets with hand-calculated expected results."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from placelink.learning.calibration import calibrate
from placelink.operators.candidates import with_records
from placelink.operators.link import LINK_SCHEMA, Cascade, with_scores
from placelink.operators.master import build_master_records, find_gap_fills
from placelink.operators.standardize import RECORD_SCHEMA
from placelink.operators.trees import Condition, Leaf, Matcher, TreeModel
from placelink.plans.links import enrich_links
from placelink.reports import blocking, stewardship
from placelink.reports.accuracy import explain_misses
from placelink.specs import RELAXED, STRICT
from tests.support import assert_same_rows, rows

PAIR_SCHEMA = "state string, source string, source_id string, anchor_id string"


def at_least(feature, threshold):
    return Condition(feature, threshold, below=False)


def sigmoid(log_odds):
    return round(1 / (1 + math.exp(-log_odds)), 9)


# The log-odds are 4 for equal names, 1 for similar ones and -3 for all others.
NAME_MODEL = TreeModel(
    (
        Leaf(0, (), -3.0),
        Leaf(1, (at_least("name_sim", 0.85),), 4.0),
        Leaf(2, (at_least("name_sim", 1.0),), 3.0),
    )
)
MATCHERS = [Matcher(STRICT, NAME_MODEL), Matcher(RELAXED, NAME_MODEL)]
EQUAL = sigmoid(4)
SIMILAR = sigmoid(1)
OTHER = sigmoid(-3)


def record(
    source,
    source_id,
    zip_code,
    name,
    address="1 ELM ST",
    city=None,
    category=None,
    phone=0,
    point=[None] * 2,
):
    house_number, _, street = address.partition(" ")
    return (
        "CA",
        source,
        source_id,
        "CA",
        name,
        address,
        street,
        house_number,
        city,
        zip_code,
        category,
        phone,
        *point,
    )


@pytest.fixture(scope="module")
def records(table):
    return table(
        RECORD_SCHEMA,
        [
            *(
                record("anchor", anchor_id, "1", "BLUE HERON")
                for anchor_id in ("twin 2", "twin 1")
            ),
            record("care", "torn", "1", "BLUE HERON"),
            record("care", "too late", "1", "ZIGZAG", "7 ELM ST"),
            record("anchor", "mercy", "2", "MERCY CARE"),
            record("anchor", "poor rival", "2", "QUIZ PUB"),
            record("care", "rescued", "2", "MERCY CARES"),
            record("care", "moved", "2", "MERCY CARES", "987 WOODPARK AV"),
            record("care", "hopeless", "2", "XXXXX"),
            record("anchor", "lone", "3", "SUNNY INN"),
            record("care", "unrivalled", "3", "SUNNY INNS"),
            record("anchor", "sure", "4", "OAK DELI"),
            record("care", "sure", "4", "OAK DELI"),
            record("care", "nowhere", None, "OAK DELI"),
        ],
    )


def test_review_queue_reports_exact_runners_up_and_skips_scoring_unmatchable_records(
    records, monkeypatch
):
    scored_ids_by_pass = {}

    def spy_with_scores(pairs_df, matcher):
        scored_ids_by_pass[matcher.spec.number] = {
            row.source_id for row in pairs_df.collect()
        }
        return with_scores(pairs_df, matcher)

    monkeypatch.setattr(stewardship, "with_scores", spy_with_scores)
    assert_same_rows(
        stewardship.find_doubts(records, MATCHERS).drop("state", "source"),
        [
            ("torn", "twin 1", EQUAL, "twin 2", EQUAL, "close_call"),
            ("rescued", "mercy", SIMILAR, "poor rival", OTHER, "rescued"),
            ("moved", "mercy", SIMILAR, "poor rival", OTHER, "near_miss"),
            ("unrivalled", "lone", SIMILAR, None, None, "rescued"),
        ],
    )
    assert scored_ids_by_pass[RELAXED.number] == {"rescued", "moved", "unrivalled"}


def test_missed_matches_report_first_applicable_reason(table, records):
    expected = [
        ("nowhere", "sure", None, "no_zip", None, None),
        ("sure", "lone", "sure", "other_zip", None, None),
        ("torn", "twin 2", "twin 1", "linked_elsewhere", EQUAL, None),
        ("too late", "twin 1", None, "anchor_closed", None, None),
        ("moved", "mercy", None, "low_score", None, SIMILAR),
        ("hopeless", "mercy", None, "low_score", OTHER, OTHER),
    ]
    labels = [
        *((*miss[:2], True) for miss in expected),
        ("sure", "sure", True),
        ("moved", "poor rival", False),
    ]
    labeled_df = with_records(
        table(
            f"{PAIR_SCHEMA}, is_match boolean",
            [("CA", "care", *label) for label in labels],
        ),
        records,
    )
    misses_df = explain_misses(Cascade(records, MATCHERS).links, labeled_df, *MATCHERS)
    assert_same_rows(misses_df.drop("state", "source"), expected)


def test_shapley_values_split_leaf_weights_among_interacting_features(table):
    name, street, phone = (
        at_least(f"{field}_sim", 0.5) for field in ("name", "street", "phone")
    )
    leaves = [
        ((), -2.0),
        ((name,), 1.0),
        ((name, street, phone), 3.0),
        ((name, at_least("lat_eq", 0.5)), 9.0),
    ]
    # This leaf applies only when the coalition has name_sim but not street_sim, as happens in half the permutations.
    leaves.append(((name, street._replace(below=True)), 0.5))
    model = TreeModel(
        tuple(Leaf(tree_no, *leaf) for tree_no, leaf in enumerate(leaves))
    )
    values = dict(zip(STRICT.features, (0.9, 0.8, 1.0, 0.0, 1.0, 0.7)))
    pair_df = table(PAIR_SCHEMA, [("CA", "care", "c", "a")]).withColumns(
        {feature: F.lit(values[feature]) for feature in values}
    )
    contributions = {"name_sim": 1 + 1 + 0.25, "street_sim": 1 - 0.25, "phone_sim": 1.0}
    assert_same_rows(
        stewardship.compute_shapley_values(pair_df, Matcher(STRICT, model)),
        [
            (
                "CA",
                "care",
                "c",
                "a",
                feature,
                values[feature],
                -2.0,
                contributions.get(feature, 0.0),
            )
            for feature in values
        ],
    )


def test_calibration_pools_score_levels_with_decreasing_match_rates(table):
    labels_by_similarity = {0.1: [False, False], 0.9: [True], 1.0: [True, False, False]}
    examples = [
        (1, similarity, label)
        for similarity, labels in labels_by_similarity.items()
        for label in labels
    ]
    calibration_df = calibrate(
        table("pass_no int, name_sim double, is_match boolean", examples), MATCHERS
    )
    assert_same_rows(
        calibration_df,
        [(1, OTHER, 2, 0, 0.0), (1, SIMILAR, 1, 1, 0.5), (1, EQUAL, 3, 1, 0.5)],
    )


@pytest.fixture(scope="module")
def business(table):
    members = [
        record("anchor", "a", "1", "ACME", city="", point=(0.0, 0.0)),
        record("hotels", "h", "1", "ACME INN", point=(1.0, None), phone=11),
        record(
            "reviews", "9", "1", "ACME 9", city="AVON", category="BAR", point=(2.0, 3.0)
        ),
        record("reviews", "10", "1", "ACME 10", category="PUB", phone=11),
        record(
            "chains", "0", "1", "ACME 0", city="AVON", category="CAFE", point=(4.0, 5.0)
        ),
        record("anchor", "unlinked", "2", "SOLO", point=(0.0, 6.0)),
        record("care", "a", None, "", phone=22),
    ]
    probabilities = {
        ("hotels", "h"): 0.99,
        ("reviews", "9"): 0.95,
        ("reviews", "10"): 0.95,
        ("chains", "0"): 0.95,
    }
    return table(RECORD_SCHEMA, members), table(
        LINK_SCHEMA, [("CA", *key, "a", probabilities[key], 1) for key in probabilities]
    )


def test_master_record_takes_highest_priority_populated_value_per_field(business):
    assert_same_rows(
        build_master_records(*business).drop("state", "address"),
        [
            (
                "anchor",
                "a",
                "ACME",
                "AVON",
                "1",
                "PUB",
                11,
                2.0,
                3.0,
                ["10", "9"],
                ["0"],
                [],
                ["h"],
            ),
            (
                "anchor",
                "unlinked",
                "SOLO",
                None,
                "2",
                None,
                None,
                0.0,
                6.0,
                [],
                [],
                [],
                [],
            ),
            ("care", "a", None, None, None, None, 22, None, None, [], [], ["a"], []),
        ],
    )


def test_gap_fills_report_source_record_and_flag_conflicts(business):
    assert rows(find_gap_fills(*business).drop("state")) == [
        ("a", "category", "PUB", "reviews", "10", 0.95, True),
        ("a", "city", "AVON", "reviews", "9", 0.95, False),
        ("a", "phone", "11", "hotels", "h", 0.99, False),
    ]


def test_enrich_links_adds_requested_columns(spark, messy, messy_dir):
    enriched_df = enrich_links(spark, messy_dir, columns=["street", "zip"])
    assert enriched_df.columns[7:] == ["zip", "street", "anchor_street", "anchor_zip"]
    streets = {tuple(row[:3]): row.street for row in messy.records.collect()}
    assert all(
        row.anchor_street == streets[row.state, "anchor", row.anchor_id]
        for row in enriched_df.collect()
    )


def test_pair_count_raises_on_bigint_overflow(messy, monkeypatch):
    get_block_sizes = blocking._productive_blocks
    huge_counts = dict.fromkeys(["externals", "anchors"], F.lit(2**32))
    monkeypatch.setattr(
        blocking,
        "_productive_blocks",
        lambda *args: get_block_sizes(*args).withColumns(huge_counts),
    )
    with pytest.raises(PySparkException, match="more than a bigint holds"):
        blocking.compare_key_sets(messy.records, messy.judged).collect()
