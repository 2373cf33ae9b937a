"""The end-to-end job: read, standardize and link the feeds, and publish a numbered crosswalk per state."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.logs import log_empty_feeds, log_match_counts, log_rows, logger
from placelink.operators.crosswalk import (
    build_crosswalk,
    crosswalk_columns,
    crosswalk_counts,
)
from placelink.operators.frames import union_all
from placelink.operators.states import StateList
from placelink.plans.linkage import Linkage, get_feed_states, get_states
from placelink.settings import JobSettings
from placelink.sources.deliveries import Delivery, open_quarantine_table
from placelink.sources.inputs import ParquetInput
from placelink.sources.published import CrosswalkFolder
from placelink.sources.scratch import create_scratch_folder
from placelink.sources.tables import LINE_TABLE, Tables, literal_table, table_path
from placelink.specs import ANCHOR_SOURCE


@dataclass(frozen=True)
class PublishResult:
    """The result of a successful run."""

    run_no: int
    crosswalk: DataFrame
    """The rows that this run published."""
    folder: CrosswalkFolder
    """The full output, including states published by earlier runs."""


class CrosswalkRun:
    """One run of the job against an output folder. Call ``begin``, then ``publish`` for each batch of states."""

    def __init__(self, spark: SparkSession, settings: JobSettings) -> None:
        self.spark = spark
        self.settings = settings
        self._externals = [
            feed.source for feed in settings.feeds if feed.source != ANCHOR_SOURCE
        ]
        self._delivered = [
            f
            for f in settings.feeds
            if settings.delivery and f.source in settings.delivered_sources
        ]
        self._tables = Tables(self._open_table)
        self.folder = CrosswalkFolder(
            spark, settings.output, crosswalk_columns(self._externals)
        )
        self.run_no = self.folder.last_run() + 1

    def begin(self) -> list[StateList]:
        """Return the pending states in batches, and register the run if there are any.

        A run over all states also empties the files of states that are no longer in the input.
        """
        settings = self.settings
        input_states = self._listed()
        batches = self._pending(input_states).split(settings.wave_starts)
        has_work = not all(batch.is_empty for batch in batches)
        is_first_run = self.run_no == 1
        stale_states = (
            None
            if is_first_run or settings.states is not None
            else self._unlisted(input_states)
        )
        if is_first_run or has_work or stale_states:
            self.folder.register_run(self.run_no, settings.resume)
        if is_first_run and not has_work:
            self.folder.write_placeholder()
        if stale_states:
            self._withdraw(stale_states.frame)
        return batches

    def publish(self, states: StateList) -> DataFrame:
        """Link the records of the given states, overwrite their files and return their crosswalk."""
        if states.is_empty:
            return literal_table(self.spark, [], self.folder.schema)
        linkage = Linkage(
            self._tables, self.settings.feeds, self.settings.passes, states
        )
        log_empty_feeds(
            linkage.records, states.frame, [ANCHOR_SOURCE, *self._externals]
        )
        crosswalk = build_crosswalk(
            linkage.links, linkage.cascade.leftovers, self._externals
        )
        self.folder.write(crosswalk, states.frame, self.settings.rows_per_file)
        self._finish(crosswalk_counts(crosswalk, states.frame, self._externals))
        log_match_counts(states.restrict(self.folder.ledger.read()))
        return crosswalk.select(*self.folder.columns)

    def _listed(self) -> StateList:
        settings = self.settings
        if settings.state_list:
            return get_states(settings.state_list.read(self.spark))
        return get_feed_states(
            self._tables,
            next(f for f in settings.feeds if f.source == settings.state_source),
        )

    def _pending(self, states: StateList) -> StateList:
        if self.settings.states is not None:
            states = StateList(
                StateList.of(self.spark, self.settings.states).restrict(states.frame)
            )
        if self.settings.resume:
            states = StateList(
                states.frame.join(self.folder.finished_states(), "state", "left_anti")
            )
        return states

    def _unlisted(self, input_states: StateList) -> StateList | None:
        """Return the states that have published rows but are no longer in the input, or None if there are none."""
        non_empty_states = self.folder.ledger.read().filter(
            "links + unmatched_anchors + unmatched_externals > 0"
        )
        stale_states = StateList(
            non_empty_states.select("state").join(
                input_states.frame, "state", "left_anti"
            )
        )
        return None if stale_states.is_empty else stale_states

    def _withdraw(self, states: DataFrame) -> None:
        log_rows(
            states,
            "state {state!r} is no longer listed, so its file is emptied",
            warn=True,
        )
        self.folder.clear(states)
        self._finish(
            states.selectExpr(
                "state", "0 links", "0 unmatched_anchors", "0 unmatched_externals"
            )
        )

    def _finish(self, counts: DataFrame) -> None:
        """Commit per-state counts to the ledger. This runs last, so any state in the ledger is complete."""
        self.folder.ledger.commit(counts.withColumn("run_no", F.lit(self.run_no)))

    @cached_property
    def _delivery(self) -> Delivery:
        delivery = Delivery(self.settings.delivery.read(self.spark), self._delivered)
        delivery.set_aside(
            open_quarantine_table(
                self.spark, f"{self.settings.output}/_quarantine/{self.run_no}"
            )
        )
        return delivery

    def _open_table(self, name: str) -> DataFrame:
        if table := next(
            (
                table
                for feed in self._delivered
                for table in feed.tables
                if table.name == name
            ),
            None,
        ):
            return self._delivery.table(table)
        if name in self.settings.inputs:
            return self.settings.inputs[name].read(self.spark)
        if self.settings.data_dir is None:
            raise ValueError(
                f"the settings have no input for table {name!r} and no data_dir"
            )
        # Use the files' own schema so that a missing declared column fails the run instead of being read as null.
        return ParquetInput(table_path(self.settings.data_dir, name)).read(self.spark)


def publish_crosswalk(spark: SparkSession, settings: JobSettings) -> PublishResult:
    """Run the job. Failures are logged and re-raised, leaving only the completed states in the ledger."""
    try:
        run = CrosswalkRun(spark, settings)
        crosswalk = union_all([run.publish(batch) for batch in run.begin()])
    except Exception:
        logger.error("publishing to %s failed", settings.output)
        raise
    logger.info("publishing to %s succeeded", settings.output)
    return PublishResult(run.run_no, crosswalk, run.folder)


def published_states(folder: CrosswalkFolder) -> DataFrame:
    """Summarize the published files of each state, including the run that wrote them."""
    _, _, *feed_id_columns, _ = folder.columns
    is_link = F.col("anchor_id").isNotNull() & F.coalesce(*feed_id_columns).isNotNull()
    state_stats = (
        folder.read()
        .groupBy("state")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_link).alias("link_count"),
            F.max_by("match_id", F.struct(F.length("match_id"), "match_id")).alias(
                "last_match_id"
            ),
        )
    )
    return (
        folder.ledger.read()
        .select("state", "run_no")
        .join(state_stats, "state", "right")
    )


def resolve_crosswalk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardize and link the five standard feeds, and publish their crosswalk."""
    settings = JobSettings(
        output or create_scratch_folder(spark, "crosswalk"), data_dir
    )
    return publish_crosswalk(spark, settings).crosswalk


def resolve_from_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the crosswalk, reading the chain, care and hotel feeds from delivered CSV files."""
    csv_lines = ParquetInput(table_path(data_dir, LINE_TABLE))
    settings = JobSettings(
        output or create_scratch_folder(spark, "crosswalk"),
        data_dir,
        delivery=csv_lines,
    )
    return publish_crosswalk(spark, settings).crosswalk
