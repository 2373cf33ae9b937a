"""The standard input tables, stored as ``<name>.parquet`` in one folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MODEL_TABLE = "model_leaves"
LABEL_TABLE = "pair_labels"
LINE_TABLE = "feed_lines"

_LOCATION_DDL = "city string, state string, zip string"
_TEXT_COORDINATES_DDL = "latitude string, longitude string"
_CARE_DDL = f"address string, address_2 string, {_LOCATION_DDL}, phone string, {_TEXT_COORDINATES_DDL}, category string"
_HOTEL_DDL = f"hotel_number string, hotel_name string, address string, {_LOCATION_DDL}"

SCHEMAS = {
    "anchor_places": (
        f"row_seq bigint, place_id string, name string, address string, {_LOCATION_DDL}, phone_number string, "
        "latitude double, longitude double, category string, brand string, open_hours string, "
        "updated_at timestamp"
    ),
    "review_listings": (
        "row_seq bigint, listing_id string, name string, address_1 string, address_2 string, "
        f"address_3 string, {_LOCATION_DDL}, latitude double, longitude double, category string, about string, "
        "updated_at timestamp"
    ),
    "chain_stores": (
        f"row_seq bigint, company_id string, name string, address string, {_LOCATION_DDL}, phone string, "
        f"{_TEXT_COORDINATES_DDL}, industry_name string"
    ),
    "assisted_living": f"row_seq bigint, facility_id string, assisted_living_facility_name string, {_CARE_DDL}",
    "nursing_homes": f"row_seq bigint, facility_id string, skilled_nursing_facility string, {_CARE_DDL}",
    "hospitals": f"row_seq bigint, facility_id string, hospital_name string, {_CARE_DDL}",
    "hotels": f"row_seq bigint, {_HOTEL_DDL}, telephone string, {_TEXT_COORDINATES_DDL}",
    "managed_hotels": f"row_seq bigint, file_no int, {_HOTEL_DDL}, management_phone string, {_TEXT_COORDINATES_DDL}",
    LINE_TABLE: "line_id bigint, file_id bigint, layout string, line string",
    LABEL_TABLE: (
        "label_id bigint, state string, source string, source_id string, anchor_id string, is_match boolean"
    ),
    MODEL_TABLE: (
        "leaf_id bigint, model_version int, pass_no int, tree_no int, "
        "tests array<struct<feature: string, cut: double, below: boolean>>, weight double"
    ),
}


class Tables(dict[str, DataFrame]):
    """Tables by name, loaded lazily so that a job depends only on the ones it reads."""

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        super().__init__()
        self._open_table = open_table

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self._open_table(name)
        return self[name]


def table_path(folder: str, name: str) -> str:
    """Return the path of a standard table in ``folder``."""
    return f"{folder}/{name}.parquet"


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Return the standard tables in ``folder``, read lazily with their declared schemas."""
    return Tables(
        lambda name: spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow gives the planner an accurate size estimate."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )
