"""The record linkage pipeline over a set of raw tables, exposing each stage to jobs and reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from placelink.learning.importing import open_matchers
from placelink.logs import logger
from placelink.operators.candidates import ROW_NO
from placelink.operators.frames import union_all
from placelink.operators.link import Cascade, materialize_with_row_numbers
from placelink.operators.standardize import (
    align_columns,
    filter_external_records,
    union_feeds,
    standardize,
    standardize_stored,
)
from placelink.operators.states import StateList, distinct_states
from placelink.operators.trees import Matcher
from placelink.operators.verdicts import get_latest_pair_labels, build_labelled_examples
from placelink.sources.tables import LABEL_TABLE, open_tables
from placelink.specs import FEEDS, PASSES, REVIEWS, FeedSpec, PassSpec


def get_states(df: DataFrame) -> StateList:
    """Return the distinct states in the ``state`` column, logging a warning if there are none."""
    states = StateList(distinct_states(df))
    if states.is_empty:
        logger.warning("the input lists no state")
    return states


def get_feed_states(
    tables: Mapping[str, DataFrame], feed: FeedSpec = REVIEWS
) -> StateList:
    """Return the distinct states in a feed's raw tables."""
    return get_states(
        union_all(
            align_columns(tables[table.name], table, feed).select("state")
            for table in feed.tables
        )
    )


class Linkage:
    """A linkage pipeline whose stages are computed lazily and cached, so several reports can share one instance."""

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        feeds: Sequence[FeedSpec] = FEEDS,
        passes: Sequence[PassSpec] = PASSES,
        states: StateList | None = None,
    ) -> None:
        self.tables = tables
        self.feeds = feeds
        self.passes = passes
        self.states = get_feed_states(tables) if states is None else states

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, feeds: Sequence[FeedSpec] = FEEDS
    ) -> Linkage:
        return cls(open_tables(spark, data_dir), feeds)

    @cached_property
    def raw_rows(self) -> DataFrame:
        """The rows of all feeds, aligned to a common schema and filtered to the listed states."""
        return self.states.restrict(union_feeds(self.tables, self.feeds))

    @cached_property
    def records(self) -> DataFrame:
        """The standardized anchor and external records."""
        return self._numbered_records.drop(ROW_NO)

    @cached_property
    def _numbered_records(self) -> DataFrame:
        """The records with row numbers. A database may change between reads, so its rows are merged in one scan."""
        is_file_backed = all(
            self.tables[table.name].inputFiles()
            for feed in self.feeds
            for table in feed.tables
        )
        return materialize_with_row_numbers(
            (standardize_stored if is_file_backed else standardize)(
                self.raw_rows, self.feeds
            )
        )

    @cached_property
    def matchers(self) -> list[Matcher]:
        """The passes with their models, loaded from the model table or from files."""
        return open_matchers(self.states.frame.sparkSession, self.tables, self.passes)

    @cached_property
    def cascade(self) -> Cascade:
        """The sequence of matching passes applied to the records."""
        return Cascade(self._numbered_records, self.matchers)

    @property
    def links(self) -> DataFrame:
        """The links from all passes."""
        return self.cascade.links

    @property
    def prospects(self) -> DataFrame:
        """The unmatched external records."""
        return filter_external_records(self.cascade.leftovers)

    @cached_property
    def judged(self) -> DataFrame:
        """The pairs labelled by data stewards."""
        return get_latest_pair_labels(self.tables[LABEL_TABLE], self.records)

    @cached_property
    def examples(self) -> DataFrame:
        """The labelled examples for training and evaluating each pass."""
        return build_labelled_examples(self.judged, self.passes)
