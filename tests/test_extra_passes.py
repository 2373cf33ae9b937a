import math
import random

import pytest

from placelink.functions.geo import EARTH_RADIUS_M
from placelink.operators.extra_passes import (
    match_by_distance,
    match_by_phone,
    match_by_rare_words,
)
from placelink.operators.standardize import filter_external_records
from tests.support import rows

KEY_SCHEMA = "state string, source string, source_id string"


def moved(lat, lon, distance_m, bearing):
    """Return the destination point for a distance and bearing by rotating the start point's unit vector."""
    phi = math.radians(lat)
    lam = math.radians(lon)
    arc = distance_m / EARTH_RADIUS_M
    up = (math.cos(phi) * math.cos(lam), math.cos(phi) * math.sin(lam), math.sin(phi))
    north = (
        -math.sin(phi) * math.cos(lam),
        -math.sin(phi) * math.sin(lam),
        math.cos(phi),
    )
    east = (-math.sin(lam), math.cos(lam), 0.0)
    x, y, z = (
        u * math.cos(arc)
        + (n * math.cos(bearing) + e * math.sin(bearing)) * math.sin(arc)
        for u, n, e in zip(up, north, east)
    )
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def test_match_radius_is_exact_at_any_coordinates(table):
    rng = random.Random(0)
    points = [
        (90.0, 0.0),
        (-90.0, 33.0),
        (89.9995, 179.0),
        (0.0, 180.0),
        (45.0, -179.9999),
        (0.0, 0.0001),
    ]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(100)]
    input_rows, expected = [], []
    for state, point in enumerate(points):
        input_rows.append((str(state), "anchor", "a", "ACME", *point))
        for bearing in range(8):
            for distance_m in (99.99, 100.01):
                input_rows.append(
                    (
                        str(state),
                        "care",
                        f"{bearing}/{distance_m}",
                        "ACME",
                        *moved(*point, distance_m, bearing),
                    )
                )
            expected.append((str(state), f"{bearing}/99.99"))
    records_df = table(f"{KEY_SCHEMA}, name string, lat double, lon double", input_rows)
    matches = match_by_distance(
        filter_external_records(records_df), records_df
    ).collect()
    assert sorted((row.state, row.source_id) for row in matches) == sorted(expected)
    assert all(row.distance_m == pytest.approx(99.99, abs=1e-4) for row in matches)


def test_ignores_phones_shared_by_more_than_three_anchors(table):
    # The phone numbers are synthetic.
    anchor_names_by_phone = {
        2905550100: ["ZED", "ACME", "ACME"],
        2905550101: ["ACME"] * 4,
        5550102: ["ACME"],
    }
    input_rows = [
        ("CA", "care", str(phone), "ACME", phone) for phone in anchor_names_by_phone
    ]
    input_rows += [
        ("CA", "anchor", f"{phone}/{i}", name, phone)
        for phone, names in anchor_names_by_phone.items()
        for i, name in enumerate(names)
    ]
    records_df = table(f"{KEY_SCHEMA}, name string, phone bigint", input_rows)
    matches_df = match_by_phone(filter_external_records(records_df), records_df)
    assert rows(matches_df) == [
        ("CA", "care", "2905550100", "2905550100/1", 2905550100, 1.0, 3)
    ]


def test_rare_word_matching_ignores_word_order_and_uses_full_name(table):
    words = [f"W{i}" for i in range(1500)]
    names = {
        ("anchor", "a1"): "THE BLUE HERON",
        ("anchor", "a2"): "BLUE HERON THE",
        ("anchor", "a3"): "THE " + " ".join(words),
        ("anchor", "a4"): "THE",
        ("care", "reordered"): "HERON\tTHE  BLUE HERON",
        ("care", "long"): " ".join(reversed(words)) + " THE",
        ("care", "only its start"): "THE " + " ".join(words[:300]),
        ("care", "weightless"): "THE",
    }
    records_df = table(
        f"{KEY_SCHEMA}, name string, city string",
        [("CA", *key, names[key], "AVON") for key in names],
    )
    matches_df = match_by_rare_words(
        filter_external_records(records_df), records_df
    ).drop("state", "source")
    assert rows(matches_df) == [("long", "a3", 1.0, 1), ("reordered", "a1", 1.0, 2)]
