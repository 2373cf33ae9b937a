"""Generate small versions of the standard tables, filled with dirty data and edge cases their schemas allow.

All businesses, phone numbers and malformed CSV lines are synthetic. Values are sampled from short
lists to produce duplicate IDs, blocking key collisions and tied scores.
"""

from __future__ import annotations

import datetime
import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placelink.sources.tables import (
    LABEL_TABLE,
    LINE_TABLE,
    MODEL_TABLE,
    SCHEMAS,
    table_path,
)
from placelink.specs import DATABASE_FEEDS, FEEDS, FILE_FEEDS, FeedSpec, TableSpec

STATES = ["CA", "CA", "CA", "TX", "TX", "NY", "WA"]
ODD_STATES = [
    None,
    "",
    " ",
    "ca",
    " CA",
    "TX ",
    "tx",
    "Ñ/%*=~",
    "__HIVE_DEFAULT_PARTITION__",
    "01",
    "O'\\",
]
ODD_IDS = [
    None,
    "",
    " 7",
    "7",
    "07",
    "N/A",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "#1",
    "😀",
    "ｚ",
]
FIRST_WORDS = [
    "Joe's",
    "Joes",
    "Blue Heron",
    "Blue Herron",
    "Straße",
    "Café",
    "ﬁne",
    "東京",
    "🍕🍕",
    "Acme",
    "A\\B",
]
LAST_WORDS = [
    "Pizza",
    "Pizzeria",
    "Inn",
    "Inn & Suites",
    "Care (East (Old))",
    "Care (West",
    "Market\xa0Hall",
]
ODD_TEXTS = [
    None,
    None,
    "",
    " \t",
    "?!",
    "\xa0x\N{IDEOGRAPHIC SPACE}",
    "x\x1f",
    "line\nbreak\n",
    "long name " * 30,
]
HOUSE_NUMBERS = [
    "12",
    "12",
    "14",
    "12-14",
    "150",
    "221B",
    "12E3",
    "PO",
    "012",
    "٣",
    "9" * 400,
]
STREETS = ["Main St.", "Main Street", "Oak Ave", "5th Ave", "Mill\tRd"]
ZIPS = ["90001", "90001-1234", "90002", "02134"]
ODD_ZIPS = [None, "", "2134", " 90001", "134 ", "9000😀1"]
ODD_PHONES = [
    None,
    "",
    "+1",
    "555-0100",
    "0000000000",
    "1111111111",
    "11111111111",
    "+1 290 555 0100",
    "٢٩٠",
    "12\n",
]
CATEGORIES = ["Hotel", "Eating Places", "Eating-Places", "Nursing Home", "Retail"]
POINTS = [
    (34.05, -118.25),
    (34.0504, -118.25),
    (34.3, -118.0),
    (89.9999, 10.0),
    (89.9999, -170.0),
    (10.0, 179.9999),
]
ODD_NUMBERS = [None, math.nan, math.inf, 0.0, -0.0, 1e-9, 400.0, -179.9999, 1e300]
ODD_NUMBER_TEXTS = [
    None,
    None,
    "",
    "NaN",
    "12D",
    " 34.05\t",
    "3.405e1",
    "+.5",
    "5.",
    "1e999",
    "((7))",
    " (7)",
    "( 7 )",
]
TIMES = [
    None,
    *(
        datetime.datetime(2024, month, 1, tzinfo=datetime.UTC)
        for month in (1, 3, 6, 7, 9, 10, 12)
    ),
]
PHONE_FORMATS = ["+1{}-{}-{}", "({}) {}-{}", "{}.{}.{}", "{}{}{}", "{}{}{}", "{}{}{}.0"]

Rows = list[dict[str, object]]


def write_tables(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all standard tables as Parquet, leaving omitted ones empty. Requires an active Spark session."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def generate_messy_tables(seed: int = 1, num_businesses: int = 160) -> dict[str, Rows]:
    """Generate listings for all feeds from one set of businesses, with matching CSV lines, labels and models."""
    rng = random.Random(seed)
    businesses = [_generate_business(rng, index) for index in range(num_businesses)]
    tables = {}
    for feed in FEEDS:
        for table in feed.tables:
            sampled_businesses = rng.choices(
                businesses,
                k=(
                    num_businesses * 3 // 2
                    if feed in DATABASE_FEEDS
                    else num_businesses // 3
                ),
            )
            row_seqs = rng.sample(
                range(-5, 10 * num_businesses), len(sampled_businesses)
            )
            tables[table.name] = [
                _generate_listing(rng, business, table, feed) | {"row_seq": seq}
                for business, seq in zip(sampled_businesses, row_seqs)
            ]
    return tables | {
        LINE_TABLE: _generate_csv_lines(rng, businesses),
        LABEL_TABLE: _generate_labels(rng, businesses),
        MODEL_TABLE: _build_model_leaves(),
    }


def _generate_business(rng: random.Random, index: int) -> dict[str, object]:
    latitude, longitude = rng.choice(POINTS)
    return {
        "source_id": f"b{index}",
        "state": rng.choice(STATES),
        "name": f"{rng.choice(FIRST_WORDS)} {rng.choice(LAST_WORDS)}",
        "address": f"{rng.choice(HOUSE_NUMBERS)} {rng.choice(STREETS)}",
        "address_2": None,
        "city": rng.choice(["La Grange", "LaGrange ", "St. Louis"]),
        "zip": rng.choice(ZIPS),
        "phone": ("290", "555", f"{rng.randrange(0, 1500, 25):04d}"),
        "latitude": latitude,
        "longitude": longitude,
        "category": rng.choice(CATEGORIES),
    }


def _generate_listing(
    rng: random.Random, business: Mapping, table: TableSpec, feed: FeedSpec
) -> dict[str, object]:
    values = dict(business, phone=rng.choice(PHONE_FORMATS).format(*business["phone"]))
    noisy_coordinates = ODD_NUMBERS
    if feed in FILE_FEEDS:
        longitude_text = (
            f"({abs(business['longitude'])})"
            if feed.parenthesised_longitudes
            else str(business["longitude"])
        )
        values |= {"latitude": str(business["latitude"]), "longitude": longitude_text}
        noisy_coordinates = ODD_NUMBER_TEXTS
    if feed.coded_categories:
        values["category"] = f"58 {business['category']}"
    noisy_values = {
        "source_id": ODD_IDS,
        "state": (
            ODD_STATES[:-1] + ["VI"]
            if feed.source == "reviews"
            else ODD_STATES + ["wa"]
        ),
        "name": [
            *ODD_TEXTS,
            business["name"][:-2],
            " ".join(reversed(business["name"].split())),
            business["name"] + " #12",
        ],
        "address": [
            *ODD_TEXTS,
            *(
                f"{number} {business['address'].partition(' ')[2]}"
                for number in HOUSE_NUMBERS
            ),
        ],
        "address_2": ["Ste #5", "", " "],
        "city": ODD_TEXTS,
        "zip": ODD_ZIPS + ZIPS,
        "phone": ODD_PHONES,
        "latitude": noisy_coordinates,
        "longitude": noisy_coordinates,
        "category": [*ODD_TEXTS, "58 ", *CATEGORIES],
    }
    for role, choices in noisy_values.items():
        if rng.random() < (0.3 if role in ("name", "address") else 0.15):
            values[role] = rng.choice(choices)
    row = {column: values[role] for role, column in table.roles.items()}
    return row | {"file_no": rng.randrange(2, 5), "updated_at": rng.choice(TIMES)}


def _generate_csv_lines(rng: random.Random, businesses: Sequence[Mapping]) -> Rows:
    def format_field(value: str | None) -> str:
        text = (
            rng.choice(["", "N/A", "NULL"])
            if value is None
            else value.replace("\n", " ").replace("\r", "")
        )
        needs_quotes = '"' in text or "," in text or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    files = [
        ("menus", ["Name,State", "Soup,CA"]),
        ("hotels", ["", ""]),
        ("hotels", ['"Hotel Number,State', "1,CA"]),
    ]
    for feed, table in ((feed, table) for feed in FILE_FEEDS for table in feed.tables):
        for num_rows, num_missing_columns in ((25, 0), (15, 0), (0, 0), (3, 2)):
            columns = rng.sample(
                list(table.roles.values()), len(table.roles) - num_missing_columns
            ) + ["notes", "city"]
            header = ",".join(
                format_field(rng.choice([str.upper, str.title])(c.replace("_", " ")))
                for c in columns
            )
            lines = ["", header]
            for business in rng.choices(businesses, k=num_rows):
                row = _generate_listing(rng, business, table, feed)
                line = ",".join(
                    [
                        *(format_field(row.get(column)) for column in columns[:-1]),
                        "ignored",
                    ]
                )
                malformed_lines = [
                    line[: rng.randrange(len(line))],
                    line + ",",
                    'x"' + line,
                    '""x' + line,
                    header,
                    "",
                    " ",
                ]
                lines.append(
                    rng.choice(malformed_lines) if rng.random() < 0.2 else line
                )
            files.append((table.name, lines))
    rows = [
        {
            "line_id": line_index * len(files) + file_index,
            "file_id": file_index % 7,
            "layout": layout,
            "line": line,
        }
        for file_index, (layout, lines) in enumerate(files)
        for line_index, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_labels(rng: random.Random, businesses: Sequence[Mapping]) -> Rows:
    labels = []
    for label_id in range(12 * len(businesses)):
        business = rng.choice(businesses)
        candidate = rng.choice(
            [
                b
                for b in businesses
                if (b["state"], b["zip"][:5])
                == (business["state"], business["zip"][:5])
            ]
        )
        anchor = rng.choice([business, candidate])
        labels.append(
            {
                "label_id": label_id,
                "state": business["state"],
                "source": rng.choice([*(feed.source for feed in FEEDS), None]),
                "source_id": business["source_id"],
                "anchor_id": anchor["source_id"],
                "is_match": rng.choice(
                    [anchor is business] * 12 + [None, anchor is not business]
                ),
            }
        )
    return labels + rng.sample(labels, len(labels) // 10)


def _build_model_leaves() -> Rows:
    def at_least(feature: str | None, threshold: float | None) -> dict[str, object]:
        return {"feature": feature, "cut": threshold, "below": False}

    def below(feature: str, threshold: float) -> dict[str, object]:
        return {"feature": feature, "cut": threshold, "below": True}

    def build_model(version: int) -> list[tuple[int, list, float]]:
        return [
            (0, [], -0.75 * version),
            (1, [below("name_sim", 0.7)], -3.0),
            (1, [at_least("name_sim", 0.7), below("name_sim", 0.92)], 0.5),
            (
                1,
                [at_least("name_sim", 0.7), at_least("name_sim", 0.92)],
                1.0 + version / 2,
            ),
            (2, [at_least("street_sim", 0.85)], 0.75),
            (2, [at_least("address_sim", 0.85)], 0.25),
            (2, [at_least("address_sim", 0.85)], 0.125),
            (
                3,
                [
                    at_least("phone_sim", 0.5),
                    at_least("lat_eq", 1.0),
                    below("category_sim", 0.5),
                ],
                0.5,
            ),
            (3, [at_least("house_number_sim", 0.9), below("lon_eq", math.inf)], 0.25),
            (4, [at_least("lat_eq", 0.5), at_least("lon_eq", 0.5)], 0.75),
            (
                4,
                [at_least("category_sim", 0.8), at_least("name_sim", -math.inf)],
                0.375,
            ),
            *((5, [], weight) for weight in (math.nan, math.inf)),
            *(
                (5, [condition], 9.0)
                for condition in (None, at_least(None, 0.0), at_least("name_sim", None))
            ),
            *(
                (5, [condition], 9.0)
                for condition in (
                    below("name_sim", math.nan),
                    at_least("NAME_SIM", 0.0),
                )
            ),
            (5, [{"feature": "name_sim", "cut": 0.0, "below": None}], 9.0),
        ]

    leaves = [
        (version, pass_no, *leaf)
        for version in (1, 2)
        for pass_no in (1, 2)
        for leaf in build_model(version)
    ]
    columns = ("leaf_id", "model_version", "pass_no", "tree_no", "tests", "weight")
    return [dict(zip(columns, (leaf_id, *leaf))) for leaf_id, leaf in enumerate(leaves)]
