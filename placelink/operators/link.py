"""Record linkage: score candidate pairs, apply the match threshold and select each record's best match."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.functions.similarity import may_be_similar
from placelink.operators.candidates import ROW_NO, Blocks
from placelink.operators.compare import with_features
from placelink.operators.frames import any_of, prevent_inlining, union_all
from placelink.operators.trees import Matcher
from placelink.sources.scratch import materialize
from placelink.specs import (
    ANCHOR_SOURCE,
    RECORD_KEY,
    ComparisonMethod,
    PassSpec,
    RescueRule,
)

LINK_SCHEMA = "state string, source string, source_id string, anchor_id string, probability double, pass_no int"

# Broadcast threshold for the linked-record bitmap, in 64-bit words. Larger bitmaps use a regular join.
MAX_BROADCAST_WORDS = 2_000_000

_LINK_ROW_NO_COLUMNS = (ROW_NO, f"anchor_{ROW_NO}")


def with_scores(pairs: DataFrame, matcher: Matcher) -> DataFrame:
    """Add a pass's features and ``probability`` to candidate pairs."""
    features_df = with_features(pairs, matcher.spec.comparisons)
    return features_df.withColumn(
        "probability", prevent_inlining(matcher.model.probability())
    )


def score_candidate_pairs(records: DataFrame, matcher: Matcher) -> DataFrame:
    """Return all candidate pairs for a pass, with their features and ``probability``."""
    return with_scores(Blocks(records, matcher.spec.keys).pairs(), matcher)


def is_accepted(threshold: Column | float, rescue: RescueRule | None) -> Column:
    """Return whether a scored pair is strictly above the threshold or satisfies the rescue rule."""
    cutoff = F.lit(threshold)
    if rescue:
        is_similar = (F.col("name_sim") > rescue.name_sim) & (
            F.col("address_sim") > rescue.address_sim
        )
        cutoff = F.when(
            is_similar, F.least(cutoff, F.lit(rescue.probability))
        ).otherwise(cutoff)
    return F.col("probability") > cutoff


def decision(spec: PassSpec) -> Column:
    """Classify a scored pair as ``accepted``, ``rescued`` or ``rejected``."""
    return (
        F.when(F.col("probability") > spec.threshold, "accepted")
        .when(is_accepted(spec.threshold, spec.rescue), "rescued")
        .otherwise("rejected")
    )


def passes_prefilter(matcher: Matcher) -> Column:
    """Build a cheap predicate on name and address signatures that every accepted pair satisfies.

    The model implies a minimum name similarity for reaching the threshold, and a higher minimum for pairs
    that agree on no exact-match feature. The rescue rule defines its own minimum.
    """
    spec, model = matcher
    exact = [
        comparison
        for comparison in spec.comparisons
        if comparison.method == ComparisonMethod.EXACT
    ]
    has_exact_match = any_of(
        F.col(comparison.field) == F.col(f"anchor_{comparison.field}")
        for comparison in exact
    )
    min_with_exact = model.floor("name_sim", spec.threshold)
    min_without_exact = model.floor(
        "name_sim", spec.threshold, zeros=[comparison.feature for comparison in exact]
    )
    min_sim = F.when(has_exact_match, min_with_exact).otherwise(min_without_exact)
    if rescue := spec.rescue:
        min_sim = F.least(
            min_sim,
            F.when(
                may_be_similar("address", "anchor_address", rescue.address_sim),
                rescue.name_sim,
            ),
        )
    return may_be_similar("name", "anchor_name", min_sim)


def find_accepted_pairs(blocks: Blocks, matcher: Matcher) -> DataFrame:
    """Return the scored pairs that a pass accepts. If enabled, the prefilter runs in the join, before scoring."""
    spec = matcher.spec
    pairs = (
        blocks.pairs(["name", "address"]).filter(passes_prefilter(matcher))
        if spec.screened
        else blocks.pairs()
    )
    return with_scores(pairs, matcher).filter(is_accepted(spec.threshold, spec.rescue))


def select_best_matches(
    pairs: DataFrame,
    score: str = "probability",
    keys: Sequence[str] = RECORD_KEY,
    then_by: Sequence[str] = ("anchor_id",),
) -> DataFrame:
    """Select each record's top-scoring pair, breaking ties by lowest ``then_by``. Other columns are dropped."""
    best = F.expr(
        f"min(struct(-{score} AS negated, {', '.join(then_by)}, {score})) AS best"
    )
    return pairs.groupBy(*keys).agg(best).select(*keys, "best.*").drop("negated")


def run_link_pass(
    records: DataFrame, matcher: Matcher, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one pass's links with the ``keep`` features. External records link to anchors many-to-one."""
    blocks = Blocks.of_pass(records, matcher.spec)
    best_matches = select_best_matches(
        find_accepted_pairs(blocks, matcher), then_by=["anchor_id", *keep]
    )
    return blocks.unfold(best_matches).withColumn("pass_no", F.lit(matcher.spec.number))


def get_linked_record_keys(links: DataFrame) -> DataFrame:
    """Return the key and ``pass_no`` of every linked anchor and external record."""
    anchors = links.select(
        "state", F.lit(ANCHOR_SOURCE), "anchor_id", "pass_no"
    ).distinct()
    return links.select(*RECORD_KEY, "pass_no").union(anchors)


def unlinked(records: DataFrame, links: DataFrame) -> DataFrame:
    """Return the anchor and external records that have no link."""
    return records.join(get_linked_record_keys(links), list(RECORD_KEY), "left_anti")


def materialize_with_row_numbers(records: DataFrame) -> DataFrame:
    """Materialize records with a unique ``ROW_NO``. Row numbers are consecutive within each partition."""
    return materialize(
        records.withColumn(ROW_NO, F.monotonically_increasing_id()), "records"
    )


class Cascade:
    """Runs link passes in sequence, each on the anchor and external records that are still unlinked.

    Once any feed links an anchor, later passes exclude that anchor for all feeds. Each pass runs lazily and
    at most once. The input is materialized first unless it comes from ``materialize_with_row_numbers``. Linked
    records are then tracked in a bitmap, so they can be filtered out without shuffling the records.
    """

    def __init__(
        self, records: DataFrame, matchers: Sequence[Matcher], keep: Sequence[str] = ()
    ) -> None:
        """Set up the cascade. ``keep`` lists the external record's columns to include in each link."""
        self._matchers = matchers
        self._keep = keep
        self._records = records
        self._inputs: dict[int, DataFrame] = {}
        self._links: dict[int, DataFrame] = {}

    def input_of(self, index: int) -> DataFrame:
        """Return the input records for the pass at ``index``."""
        return self._numbered_input(index).drop(ROW_NO)

    def links_of(self, index: int) -> DataFrame:
        """Return the links produced by the pass at ``index``."""
        return self._numbered_links(index).drop(*_LINK_ROW_NO_COLUMNS)

    @cached_property
    def links(self) -> DataFrame:
        """The links from all passes."""
        return union_all(map(self.links_of, range(len(self._matchers))))

    @cached_property
    def leftovers(self) -> DataFrame:
        """The anchor and external records that remain unlinked after all passes."""
        return self.input_of(len(self._matchers))

    def _numbered_input(self, index: int) -> DataFrame:
        if not self._inputs:
            self._inputs[0] = (
                self._records
                if ROW_NO in self._records.columns
                else materialize_with_row_numbers(self._records)
            )
        if index not in self._inputs:
            self._inputs[index] = _exclude_linked_records(
                self._numbered_input(index - 1), self._numbered_links(index - 1)
            )
        return self._inputs[index]

    def _numbered_links(self, index: int) -> DataFrame:
        if index not in self._links:
            links = run_link_pass(
                self._numbered_input(index),
                self._matchers[index],
                [*self._keep, *_LINK_ROW_NO_COLUMNS],
            )
            self._links[index] = materialize(links, "links")
        return self._links[index]


def _exclude_linked_records(records: DataFrame, links: DataFrame) -> DataFrame:
    """Return the same records as ``unlinked``, using a bitmap of the linked row numbers."""
    word_index = F.expr(f"shiftright({ROW_NO}, 6) AS word")
    bit_mask = f"shiftleft(1L, int({ROW_NO} & 63))"
    linked = links.select(F.explode(F.array(*_LINK_ROW_NO_COLUMNS)).alias(ROW_NO))
    bitmap = materialize(
        linked.groupBy(word_index).agg(F.expr(f"bit_or({bit_mask}) AS bits")), "linked"
    )
    bitmap = F.broadcast(bitmap) if bitmap.count() <= MAX_BROADCAST_WORDS else bitmap
    joined = records.select("*", word_index).join(bitmap, "word", "left")
    return joined.filter(f"coalesce(bits, 0L) & {bit_mask} = 0").drop("word", "bits")


def diff_links(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare each record's old and new link, setting ``outcome`` to added, removed, moved or kept."""
    old_links = old.selectExpr(
        *RECORD_KEY, "anchor_id AS old_anchor_id", "probability AS old_probability"
    )
    outcome = (
        F.when(F.col("old_anchor_id").isNull(), "added")
        .when(F.col("anchor_id").isNull(), "removed")
        .when(F.col("anchor_id") != F.col("old_anchor_id"), "moved")
        .otherwise("kept")
    )
    return new.join(old_links, list(RECORD_KEY), "full").withColumn("outcome", outcome)
