"""Job logging helpers that write to the standard-library logger named ``placelink``."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger("placelink")


def log_rows(df: DataFrame, template: str, warn: bool = False) -> None:
    """Log one line per row in sorted order, formatting the template with the row's columns.

    Rows are fetched one partition at a time, and the DataFrame is not evaluated if the log level is disabled.
    """
    level = logging.WARNING if warn else logging.INFO
    if logger.isEnabledFor(level):
        for row in df.orderBy(*df.columns).toLocalIterator():
            logger.log(level, template.format(**row.asDict()))


def log_empty_feeds(
    records: DataFrame, states: DataFrame, sources: Sequence[str]
) -> None:
    """Log a warning for each state that has no rows from one or more of the ``sources``."""
    state_sources = records.select("state", "source").union(
        states.select("state", F.lit(None))
    )
    missing_sources = F.array_except(
        F.lit(list(sources)), F.collect_set("source")
    ).alias("absent")
    incomplete_states = (
        state_sources.groupBy("state").agg(missing_sources).filter(F.size("absent") > 0)
    )
    log_rows(incomplete_states, "state {state!r} has nothing from {absent}", warn=True)


def log_match_counts(counts: DataFrame) -> None:
    """Log the number of links and unmatched records for each state."""
    unmatched_template = "{unmatched_anchors} unmatched anchors, {unmatched_externals} unmatched external records"
    log_rows(counts, "state {state!r}: {links} links, " + unmatched_template)
