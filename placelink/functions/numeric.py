"""Numeric column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are rounded to nine decimal places so that floating-point error does not affect thresholds or ties.
SCORE_SCALE = 1e9

DECIMAL_PATTERN = r"^[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < math.inf, number)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string with optional sign and exponent as a double; return null for anything else."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def round_score(score: Column) -> Column:
    """Round to nine decimal places, avoiding the BigDecimal that ``round`` allocates for every value."""
    return F.rint(score * SCORE_SCALE) / SCORE_SCALE
