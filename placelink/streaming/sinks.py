"""Exactly-once sinks for micro-batches.

Batch ``n`` is committed as version ``n + 1`` of a ``VersionedTable``. On restart, Spark replays at most the
last batch with the same rows. The replay overwrites the same version, so writes are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from placelink.sources.scratch import scratch_scope

Trigger = Mapping[str, object]
"""Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "5 minutes"}``."""

AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})


@dataclass(frozen=True)
class MaintainedTable:
    """A running streaming query and a reader for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        self.query.awaitTermination()
        return self.read()


def for_each_version(
    stream: DataFrame,
    folder: str,
    handler: Callable[[DataFrame, int], object],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch's new or updated rows and its table version."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            handler(batch_df, batch_id + 1)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.foreachBatch(handle_batch).trigger(**trigger).start()
