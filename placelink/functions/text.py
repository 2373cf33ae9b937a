"""Text cleansing with built-in Spark expressions. All functions preserve nulls."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation, excluding the backslash.
PUNCTUATION_CHARS = string.punctuation.replace("\\", "")

# Characters with the Unicode White_Space property; Spark's trim only removes U+0020 by default.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def delete_characters(text: Column, characters: str) -> Column:
    """Remove every occurrence of the given characters."""
    return (
        F.regexp_replace(text, f"[{re.escape(characters)}]", "") if characters else text
    )


def normalize_text(text: Column) -> Column:
    """Remove punctuation, trim and uppercase. Internal whitespace is preserved."""
    return F.upper(strip(delete_characters(text, PUNCTUATION_CHARS)))


def remove_parentheticals(text: Column) -> Column:
    """Remove the innermost parenthesized groups in a single pass."""
    return F.regexp_replace(text, r"\([^()]*\)", "")


def strip_code_prefix(text: Column) -> Column:
    """Remove a leading code and the space after it; return null if there is no space."""
    return F.get(F.split(text, " ", 2), 1)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Return the distinct whitespace-delimited tokens as a sorted array."""
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0))
    )
