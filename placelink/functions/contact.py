"""Parsing and normalization of addresses, cities, ZIP codes and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placelink.functions.numeric import finite_or_null
from placelink.functions.text import null_if_empty, strip

UNKNOWN_PHONE = 0
MIN_FULL_PHONE = 1_000_000_000


def house_number(address: Column) -> Column:
    """Extract the first token of a normalized address, whether or not it is numeric."""
    return F.regexp_extract(address, r"(?U)^\S*", 0)


def street(address: Column) -> Column:
    """Remove the leading digits and any whitespace after them from a normalized address."""
    return F.regexp_replace(address, r"(?U)^[0-9]*\s*", "")


def is_digits(text: Column) -> Column:
    """Check whether the string consists of one or more ASCII digits."""
    return text.rlike(r"^[0-9]+\z")


def house_number_value(number: Column) -> Column:
    """Parse an all-digit house number as a double. A plain cast would also accept ``12E3`` and ``12D``."""
    return F.when(is_digits(number), finite_or_null(number.try_cast("double")))


def normalize_city(city: Column) -> Column:
    """Uppercase a city name and remove its spaces, so that ``La Grange`` matches ``LaGrange``."""
    return F.replace(F.upper(strip(city)), F.lit(" "))


def truncate_zip(zip_code: Column) -> Column:
    """Return the first five characters, dropping any ZIP+4 suffix."""
    return F.substring(zip_code, 1, 5)


def normalize_zip(zip_code: Column) -> Column:
    """Trim whitespace, restore up to two missing leading zeros and apply ``truncate_zip``."""
    trimmed = strip(zip_code)
    return F.when(trimmed.rlike(r"^[0-9]{3,4}\z"), F.lpad(trimmed, 5, "0")).otherwise(
        truncate_zip(trimmed)
    )


def is_full_zip(zip_code: Column) -> Column:
    """Check whether the ZIP code is exactly five ASCII digits."""
    return zip_code.rlike(r"^[0-9]{5}\z")


def phone_number(phone: Column) -> Column:
    """Parse the first ten characters after an optional ``+1`` as a long; return 0 unless all are digits."""
    digits = F.regexp_extract(phone, r"^(?:\+1)?([0-9]{10}|[0-9]{1,9}\z)", 1)
    return F.concat_ws("", F.lit("0"), digits).cast("long")


def phone_digits(phone: Column) -> Column:
    """Extract the ten digits after the optional country code, ignoring formatting; return null if there are fewer."""
    return null_if_empty(
        F.regexp_extract(F.regexp_replace(phone, "[^0-9]", ""), "^1?+([0-9]{10})", 1)
    )


def normalize_phone(phone: Column) -> Column:
    """Return ``phone_digits`` as a long, or null for the all-zero placeholder."""
    return null_if_unknown_phone(phone_digits(phone).cast("long"))


def null_if_unknown_phone(phone: Column | str) -> Column:
    """Replace the ``UNKNOWN_PHONE`` sentinel with null in a cleansed phone column."""
    return F.nullif(phone, F.lit(UNKNOWN_PHONE))


def null_if_unknown(field: str, prefix: str = "") -> Column:
    """Return a cleansed text or phone column with empty or unknown values replaced by null."""
    return (
        null_if_unknown_phone(prefix + field)
        if field == "phone"
        else null_if_empty(prefix + field)
    )
