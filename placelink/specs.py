"""Specifications for feeds and linking passes, with the standard presets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from enum import StrEnum

from placelink.functions.text import PUNCTUATION_CHARS

ANCHOR_SOURCE = "anchor"
RECORD_KEY = ("state", "source", "source_id")
PAIR_KEY = (*RECORD_KEY, "anchor_id")

VALUE_ROLES = (
    "name",
    "address",
    "address_2",
    "city",
    "zip",
    "phone",
    "latitude",
    "longitude",
    "category",
)
COORDINATE_ROLES = ("latitude", "longitude")
ROLES = ("state", "source_id", *VALUE_ROLES)


class Repair(StrEnum):
    """Optional fixes for values that the standard cleansing leaves unusable."""

    PHONES = "phones"
    """Parse a phone number from its digits in any format; unknown numbers become null rather than 0."""
    ZIPS = "zips"
    """Trim a ZIP code and restore leading zeros dropped by a spreadsheet."""
    CATEGORIES = "categories"
    """Normalize coded and fixed categories in the same way as other categories."""
    LONGITUDE_SIGNS = "longitude_signs"
    """Parse a longitude in parentheses as negative."""
    MISSING_COORDINATES = "missing_coordinates"
    """Leave missing coordinates null, so that another row with the same id can supply them."""


@dataclass(frozen=True)
class TableSpec:
    """One raw table or file layout of a feed.

    ``roles`` maps each of the ``ROLES`` present in the table to its column name. Rows with the same id are
    ordered by ``file_column`` and then ``order_column``, or by a hash of their values if neither is set.
    """

    name: str
    roles: Mapping[str, str] = field(hash=False)
    order_column: str | None = "row_seq"
    file_column: str | None = None

    def __post_init__(self) -> None:
        if unknown := set(self.roles) - set(ROLES):
            raise ValueError(f"table {self.name} has unknown roles: {sorted(unknown)}")
        if not {"state", "source_id"} <= set(self.roles):
            raise ValueError(f"table {self.name} needs the roles state and source_id")


@dataclass(frozen=True)
class FeedSpec:
    """A feed's tables, in order of precedence, and its source-specific cleansing options."""

    source: str
    tables: tuple[TableSpec, ...]
    phone_separators: str = ""
    two_address_lines: bool = False
    notes_in_names: bool = False
    coded_categories: bool = False
    fixed_category: str | None = None
    parenthesised_longitudes: bool = False
    zero_missing_coordinates: bool = False
    repairs: frozenset[Repair] = frozenset()


class ComparisonMethod(StrEnum):
    """How the two values of a field are compared."""

    TEXT = "text"
    NUMERIC = "numeric"
    EXACT = "exact"


@dataclass(frozen=True)
class Comparison:
    """One model feature. ``scale``, ``offset`` and ``origin`` apply only to numeric comparisons."""

    feature: str
    field: str
    method: ComparisonMethod
    scale: float = 100.0
    offset: float = 0.0
    origin: float = 0.0


@dataclass(frozen=True)
class RescueRule:
    """Accepts a pair below the match threshold if its scores strictly exceed all three of these values."""

    probability: float = 0.6
    name_sim: float = 0.8
    address_sim: float = 0.75


@dataclass(frozen=True)
class ModelFile:
    """A standalone model file on any file system that Spark can access.

    The ``leaves`` format is the output of ``write_model``. The ``xgboost`` format is the JSON output of
    ``Booster.dump_model``, which omits the model's ``base_score``.
    """

    path: str
    format: str = "leaves"
    base_score: float = 0.5

    def __post_init__(self) -> None:
        if self.format not in ("leaves", "xgboost"):
            raise ValueError(
                f"unknown model format {self.format!r}; choose 'leaves' or 'xgboost'"
            )


@dataclass(frozen=True)
class PassSpec:
    """A linking pass: its blocking keys, field comparisons and match criteria.

    The model is loaded from ``model_file`` if set, and otherwise from the model table by ``model_version``.

    ``screened`` affects only performance. It adds a small per-record cost to prune candidate pairs whose names
    and addresses are too dissimilar to be accepted, which pays off for large blocks.
    """

    number: int
    keys: tuple[str, ...]
    comparisons: tuple[Comparison, ...]
    threshold: float = 0.9
    rescue: RescueRule | None = None
    model_version: int = 1
    screened: bool = False
    model_file: ModelFile | None = None

    def __post_init__(self) -> None:
        if "state" not in self.keys:
            raise ValueError(
                f"pass {self.number} must block on state: nothing links across states"
            )
        if self.rescue and not {"name_sim", "address_sim"} <= set(self.features):
            raise ValueError(
                f"the rescue rule of pass {self.number} needs name_sim and address_sim"
            )
        if self.screened and not {
            NAME_SIM,
            *([ADDRESS_SIM] if self.rescue else []),
        } <= set(self.comparisons):
            raise ValueError(
                f"pass {self.number} can only be screened with the standard name_sim and address_sim"
            )

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(comparison.feature for comparison in self.comparisons)

    @property
    def fields(self) -> tuple[str, ...]:
        return tuple(comparison.field for comparison in self.comparisons)


def with_repairs(
    feeds: Iterable[FeedSpec], repairs: Iterable[Repair] = Repair
) -> tuple[FeedSpec, ...]:
    """Return copies of the feeds with the given repairs enabled (all repairs by default)."""
    enabled_repairs = frozenset(repairs)
    return tuple(replace(feed, repairs=enabled_repairs) for feed in feeds)


def _build_role_mapping(**columns: str) -> dict[str, str]:
    default_roles = ("name", "address", "city", "state", "zip", "latitude", "longitude")
    return {role: role for role in default_roles} | columns


def _build_care_table_spec(table: str, name_column: str) -> TableSpec:
    shared = {
        "source_id": "facility_id",
        "address_2": "address_2",
        "phone": "phone",
        "category": "category",
    }
    return TableSpec(table, _build_role_mapping(name=name_column, **shared))


ANCHOR_PLACES = TableSpec(
    "anchor_places",
    _build_role_mapping(
        source_id="place_id", phone="phone_number", category="category"
    ),
)
REVIEW_LISTINGS = TableSpec(
    "review_listings",
    _build_role_mapping(
        source_id="listing_id",
        address="address_1",
        address_2="address_2",
        category="category",
    ),
)

ANCHOR = FeedSpec(ANCHOR_SOURCE, (ANCHOR_PLACES,), phone_separators="-")
REVIEWS = FeedSpec("reviews", (REVIEW_LISTINGS,), two_address_lines=True)
CHAINS = FeedSpec(
    "chains",
    (
        TableSpec(
            "chain_stores",
            _build_role_mapping(
                source_id="company_id", phone="phone", category="industry_name"
            ),
        ),
    ),
    phone_separators=PUNCTUATION_CHARS + " ",
    coded_categories=True,
)
CARE = FeedSpec(
    "care",
    (
        _build_care_table_spec("assisted_living", "assisted_living_facility_name"),
        _build_care_table_spec("nursing_homes", "skilled_nursing_facility"),
        _build_care_table_spec("hospitals", "hospital_name"),
    ),
    phone_separators=".",
    notes_in_names=True,
    parenthesised_longitudes=True,
)
HOTELS = FeedSpec(
    "hotels",
    (
        TableSpec(
            "hotels",
            _build_role_mapping(
                source_id="hotel_number", name="hotel_name", phone="telephone"
            ),
        ),
        TableSpec(
            "managed_hotels",
            _build_role_mapping(
                source_id="hotel_number", name="hotel_name", phone="management_phone"
            ),
            file_column="file_no",
        ),
    ),
    fixed_category="Hotel",
    zero_missing_coordinates=True,
)

DATABASE_FEEDS = (ANCHOR, REVIEWS)
FILE_FEEDS = (CHAINS, CARE, HOTELS)
EXTERNAL_FEEDS = (REVIEWS, *FILE_FEEDS)
FEEDS = (ANCHOR, *EXTERNAL_FEEDS)
SOURCES = tuple(feed.source for feed in FEEDS)
EXTERNAL_SOURCES = tuple(feed.source for feed in EXTERNAL_FEEDS)

NAME_SIM = Comparison("name_sim", "name", ComparisonMethod.TEXT)
ADDRESS_SIM = Comparison("address_sim", "address", ComparisonMethod.TEXT)
STREET_SIM = Comparison("street_sim", "street", ComparisonMethod.TEXT)
CATEGORY_SIM = Comparison("category_sim", "category", ComparisonMethod.TEXT)
PHONE_SIM = Comparison("phone_sim", "phone", ComparisonMethod.NUMERIC)
HOUSE_NUMBER_SIM = Comparison(
    "house_number_sim", "house_number_value", ComparisonMethod.NUMERIC
)
LAT_EQ = Comparison("lat_eq", "lat", ComparisonMethod.EXACT)
LON_EQ = Comparison("lon_eq", "lon", ComparisonMethod.EXACT)

STRICT = PassSpec(
    number=1,
    keys=("state", "zip", "house_number"),
    comparisons=(NAME_SIM, STREET_SIM, PHONE_SIM, LAT_EQ, LON_EQ, CATEGORY_SIM),
)
RELAXED = PassSpec(
    number=2,
    keys=("state", "zip"),
    comparisons=(
        NAME_SIM,
        ADDRESS_SIM,
        STREET_SIM,
        HOUSE_NUMBER_SIM,
        LAT_EQ,
        LON_EQ,
        CATEGORY_SIM,
    ),
    rescue=RescueRule(),
    screened=True,
)
PASSES = (STRICT, RELAXED)
