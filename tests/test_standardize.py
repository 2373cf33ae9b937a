import math
from dataclasses import replace

import pytest

from placelink.operators.standardize import union_feeds, standardize
from placelink.operators.states import StateList
from placelink.specs import (
    ANCHOR,
    CARE,
    CHAINS,
    FEEDS,
    HOTELS,
    REVIEWS,
    ROLES,
    Repair,
    TableSpec,
    with_repairs,
)
from tests.support import rows

# The phone numbers are synthetic test data.
CASES = [
    (ANCHOR, {"name": " Joe's Bar & Grill\t"}, {"name": "JOES BAR  GRILL"}),
    (ANCHOR, {"name": "a\\b straße\xa0"}, {"name": "A\\B STRASSE"}),
    (
        ANCHOR,
        {"city": " St. Louis ", "zip": "02134-1234"},
        {"city": "ST.LOUIS", "zip": "02134"},
    ),
    (
        ANCHOR,
        {"address": "12-14 Main St."},
        {"house_number": "1214", "street": "MAIN ST"},
    ),
    (
        ANCHOR,
        {"address": "221B Baker St"},
        {"house_number": "221B", "street": "B BAKER ST"},
    ),
    (
        ANCHOR,
        {},
        {
            "name": None,
            "address": None,
            "street": None,
            "zip": None,
            "phone": 0,
            "lat": None,
        },
    ),
    (ANCHOR, {"phone": "+1290-555-0100"}, {"phone": 2905550100}),
    (ANCHOR, {"phone": "(290) 555-0100"}, {"phone": 0}),
    (
        REVIEWS,
        {"address": "12 Main St.", "address_2": "Ste #5"},
        {"address": "12 MAIN ST STE 5"},
    ),
    (REVIEWS, {}, {"address": "", "street": "", "house_number": "", "phone": 0}),
    (CHAINS, {"phone": "(290) 555-0100"}, {"phone": 2905550100}),
    (CHAINS, {"phone": "+1 290 555 0100"}, {"phone": 1290555010}),
    (CHAINS, {"category": "58 Eating, Places"}, {"category": "Eating, Places"}),
    (CHAINS, {"category": "Retail"}, {"category": None}),
    (CHAINS, {"latitude": "12D", "longitude": " 1e1"}, {"lat": None, "lon": 10}),
    (
        CARE,
        {"name": "Mercy (East (Old)) Care", "address_2": "Ste 5"},
        {"name": "MERCY EAST  CARE", "address": None},
    ),
    (
        CARE,
        {"phone": "290.555.0100", "longitude": "(73.9856641)"},
        {"phone": 2905550100, "lon": 73.985664},
    ),
    (
        HOTELS,
        {"phone": "2905550100.0"},
        {"phone": 2905550100, "category": "Hotel", "lat": 0.0},
    ),
    (HOTELS, {"phone": "290-555-0100"}, {"phone": 0}),
]


@pytest.fixture(scope="module")
def cleaned(table):
    """Return a function that standardizes (feed, values by role) pairs in order and keys the records by ID."""

    def standardize_rows(data, feeds=FEEDS, order_column="row_seq"):
        used_feeds = [
            feed
            for feed in feeds
            if any(feed.source == row_feed.source for row_feed, _ in data)
        ]
        schema = ", ".join(["row_seq bigint", *(f"{role} string" for role in ROLES)])
        source_rows = [
            (
                feed.source,
                (
                    row_seq,
                    *(
                        ({"state": "CA", "source_id": str(row_seq)} | values).get(r)
                        for r in ROLES
                    ),
                ),
            )
            for row_seq, (feed, values) in enumerate(data)
        ]
        tables = {
            f.source: table(
                schema, [row for src, row in source_rows if src == f.source]
            )
            for f in used_feeds
        }
        specs = [
            replace(
                f, tables=(TableSpec(f.source, dict(zip(ROLES, ROLES)), order_column),)
            )
            for f in used_feeds
        ]
        return {
            row.source_id: row.asDict()
            for row in standardize(union_feeds(tables, specs), specs).collect()
        }

    return standardize_rows


def test_each_feed_is_cleansed_by_its_own_rules(cleaned):
    records = cleaned([(feed, raw) for feed, raw, _ in CASES])
    for i, (_, raw, expected) in enumerate(CASES):
        assert {field: records[str(i)][field] for field in expected} == expected, raw


def test_keeps_first_non_null_value_per_column_and_drops_null_ids(cleaned):
    data = [
        {"source_id": "1", "city": "x", "latitude": "junk"},
        {"source_id": "1", "name": "b", "city": "y", "latitude": "5", "longitude": "6"},
        {"source_id": None, "name": "c"},
    ]
    (record,) = cleaned([(CHAINS, row) for row in data]).values()
    assert (record["name"], record["city"], record["lat"], record["lon"]) == (
        "B",
        "X",
        None,
        6.0,
    )


def test_result_is_independent_of_row_order_without_order_column(cleaned):
    data = [(CHAINS, {"source_id": "1", "name": name}) for name in "abcdef"]
    assert cleaned(data, order_column=None) == cleaned(data[::-1], order_column=None)


def test_nan_is_skipped_but_infinity_masks_later_values(table):
    roles = ("state", "source_id", "latitude", "longitude")
    feed = replace(ANCHOR, tables=(TableSpec("places", dict(zip(roles, roles))),))
    df = table(
        "row_seq bigint, state string, source_id string, latitude double, longitude double",
        [(1, "CA", "a", math.nan, math.inf), (2, "CA", "a", 1.23456789, 2.0)],
    )
    assert rows(
        standardize(union_feeds({"places": df}, [feed]), [feed]).select("lat", "lon")
    ) == [(1.234568, None)]


@pytest.mark.parametrize(
    ("repair", "changes"),
    [
        (Repair.PHONES, {("0", "phone"): 2905550100, ("1", "phone"): None}),
        (Repair.ZIPS, {("0", "zip"): "02134"}),
        (Repair.CATEGORIES, {("1", "category"): "HOTEL"}),
        (Repair.LONGITUDE_SIGNS, {("0", "lon"): -71.5}),
        (Repair.MISSING_COORDINATES, {("1", "lat"): None, ("1", "lon"): None}),
    ],
)
def test_each_repair_changes_only_its_own_field(cleaned, repair, changes):
    data = [
        (CARE, {"phone": "1 (290) 555-0100", "zip": " 2134", "longitude": "(71.5)"}),
        (HOTELS, {}),
    ]
    baseline = cleaned(data)
    repaired = cleaned(data, with_repairs(FEEDS, [repair]))
    assert {
        (i, f): v
        for i, record in repaired.items()
        for f, v in record.items()
        if v != baseline[i][f]
    } == changes


@pytest.mark.parametrize("max_inline", [0, 10])
def test_states_match_exactly_regardless_of_inline_limit(table, max_inline):
    states = StateList(table("state string", [("CA",), ("O'\\",)]), max_inline)
    df = table(
        "id int, state string", list(enumerate(["CA", "ca", "CA ", None, "", "O'\\"]))
    )
    assert rows(states.restrict(df)) == [(0, "CA"), (5, "O'\\")]
    assert rows(
        states.mark(df, "state", "listed").filter("NOT listed").select("id")
    ) == [(1,), (2,), (3,), (4,)]
