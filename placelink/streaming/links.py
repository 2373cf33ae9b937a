"""Record linkage with Structured Streaming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.incremental.link_store import LinkStore
from placelink.operators.candidates import Blocks
from placelink.operators.frames import union_all
from placelink.operators.link import is_accepted, with_scores
from placelink.operators.standardize import (
    filter_external_records,
    union_feeds,
    standardize,
)
from placelink.operators.trees import Matcher
from placelink.sources.scratch import materialize
from placelink.sources.versioned import BUCKETS, VersionedTable
from placelink.specs import RECORD_KEY, FeedSpec
from placelink.streaming.sinks import (
    AVAILABLE_NOW,
    MaintainedTable,
    Trigger,
    for_each_version,
)

_DECISION_SCHEMA = "state string, source string, source_id string, anchor_id string, probability double, candidates bigint"


def link_streaming_records(
    streams: Mapping[str, DataFrame],
    feeds: Sequence[FeedSpec],
    anchors: DataFrame,
    matcher: Matcher,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
    buckets: int = BUCKETS,
) -> MaintainedTable:
    """Link streaming external records to static, standardized ``anchors`` and upsert one decision per record.

    A decision holds the record's single-pass link (null if unmatched) and its number of ``candidates``.
    Each new row for a record triggers rescoring, which may replace or remove the link.

    The first run writes the anchors to ``buckets`` buckets by blocking key, so a micro-batch reads only the buckets
    for its own blocks. Different anchors therefore require a new folder; use ``maintain_links`` if they change.
    """
    spark, spec = anchors.sparkSession, matcher.spec
    decisions = VersionedTable(spark, f"{folder}/rows", RECORD_KEY, _DECISION_SCHEMA)
    anchor_table = VersionedTable(
        spark,
        f"{folder}/anchors",
        (),
        anchors.schema,
        bucket_by=spec.keys,
        buckets=buckets,
    )
    if not anchor_table.latest_version():
        anchor_table.replace(anchors)

    def link_batch(batch_df: DataFrame, version: int) -> None:
        changed = materialize(batch_df, "arrivals", spark)
        candidate_anchors = anchor_table.lookup(
            materialize(changed.select(*spec.keys).distinct(), "blocks")
        )
        blocks = Blocks.of_pass(
            changed.unionByName(materialize(candidate_anchors, "anchors")), spec
        )
        match = F.when(
            is_accepted(spec.threshold, spec.rescue),
            F.expr("struct(-probability, anchor_id, probability)"),
        )
        scored_pairs = with_scores(blocks.pairs(), matcher).select(
            *RECORD_KEY, "anchor_copies", match.alias("offer")
        )
        batch_decisions = (
            union_all(
                [
                    filter_external_records(blocks.records).select(*RECORD_KEY),
                    scored_pairs,
                ]
            )
            .groupBy(*RECORD_KEY)
            .agg(
                F.min("offer").alias("best"),
                F.zeroifnull(F.sum("anchor_copies")).alias("candidates"),
            )
            .select(*RECORD_KEY, "best.anchor_id", "best.probability", "candidates")
        )
        decisions.commit(blocks.unfold(batch_decisions), version=version)

    records = standardize(union_feeds(streams, feeds), feeds)
    return MaintainedTable(
        for_each_version(records, folder, link_batch, trigger), decisions.read
    )


def maintain_links(
    tables: Mapping[str, DataFrame], store: LinkStore, trigger: Trigger = AVAILABLE_NOW
) -> MaintainedTable:
    """Incrementally update a store's links for all passes from streaming feeds, which may include the anchors.

    A feed's tables must be all streaming or all static. Static feeds are ingested with the first micro-batch.
    """
    streaming_feeds = [
        feed for feed in store.feeds if tables[feed.tables[0].name].isStreaming
    ]
    static_feeds = [feed for feed in store.feeds if feed not in streaming_feeds]

    def ingest_batch(batch_df: DataFrame, version: int) -> None:
        df = materialize(batch_df, "arrivals", store.spark)
        store.apply(
            (
                df.unionByName(union_feeds(tables, static_feeds))
                if static_feeds and version == 1
                else df
            ),
            version,
        )

    query = for_each_version(
        union_feeds(tables, streaming_feeds), store.folder, ingest_batch, trigger
    )
    return MaintainedTable(query, store.links)
