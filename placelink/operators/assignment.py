"""One-to-one matching: each anchor links to at most one record per source, highest probability first."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.operators.candidates import Blocks
from placelink.operators.frames import attach, union_all
from placelink.operators.link import find_accepted_pairs
from placelink.operators.numbering import with_group_row_numbers
from placelink.operators.standardize import filter_anchor_records
from placelink.operators.trees import Matcher
from placelink.sources.scratch import materialize, release, scratch_scope
from placelink.specs import PAIR_KEY, RECORD_KEY

# Approximate maximum number of pairs per block that a task processes in one iteration.
MAX_STEP_PAIRS = 500_000

# Capacity is tracked per source and anchor, with one slot for each copy of the anchor (the "seats" column).
_ANCHOR_FEED_KEY = ("state", "source", "anchor_id")
_ASSIGNMENT_COLUMNS = (*PAIR_KEY, "probability", "copy_id")
_OUTPUT_ROWS = 10_000


def link_one_to_one(records: DataFrame, matcher: Matcher) -> DataFrame:
    """Run ``assign_one_to_one`` on the pairs accepted by a pass."""
    blocks = Blocks.of_pass(records, matcher.spec)
    columns = dict.fromkeys([*blocks.keys, *PAIR_KEY, "probability", "anchor_copies"])
    pairs = blocks.unfold(find_accepted_pairs(blocks, matcher).select(*columns))
    if blocks.folded is None:
        return assign_one_to_one(pairs, blocks.keys)
    duplicates = filter_anchor_records(blocks.folded).selectExpr(
        "state", "first_id AS anchor_id", "source_id AS copy_id"
    )
    return assign_one_to_one(pairs, blocks.keys, further_copies=duplicates)


def assign_one_to_one(
    pairs: DataFrame,
    keys: Sequence[str],
    max_step_pairs: int = MAX_STEP_PAIRS,
    further_copies: DataFrame | None = None,
) -> DataFrame:
    """Greedily assign pairs, skipping those whose record, or whose anchor within that source, is already assigned.

    Pairs are ordered by probability descending, then by ids. With ``further_copies`` (state, anchor_id, copy_id),
    each pair represents one pair for each of ``anchor_copies`` duplicate anchors and carries their lowest id.

    As long as an anchor is the first choice of every competing record, its slots are assigned by rank. Only the pairs
    from the first exception onward need a sequential scan, and they only compete within the same blocking ``keys``
    and source. Very large blocks are processed iteratively: each iteration takes the top-ranked pairs, whose outcome
    cannot depend on later pairs. The result is identical to a single scan over all pairs.
    """
    capacity_expr = "1" if further_copies is None else "anchor_copies"
    block_expr = f"xxhash64({', '.join(keys)}, source) AS block"
    pending = pairs.selectExpr(
        block_expr, *PAIR_KEY, "probability", f"{capacity_expr} AS seats", "0L AS taken"
    )
    pending = materialize(pending, "pairs")
    if further_copies is not None:
        numbered = with_group_row_numbers(
            further_copies, ["state", "anchor_id"], ["copy_id"]
        )
        further_copies = materialize(
            numbered.selectExpr(*further_copies.columns, "position + 1 AS seat_no"),
            "copies",
        )

    assignments = []
    while not assignments or not pending.isEmpty():
        with scratch_scope(pairs.sparkSession) as retain:
            proposals = materialize(_offers(pending, further_copies), "offers")
            release(pending)
            confirmed = proposals.filter("is_certain AND copy_id IS NOT NULL").select(
                *_ASSIGNMENT_COLUMNS
            )
            contested = proposals.filter("is_contested")
            if contested.isEmpty():
                retain(proposals)
                assignments.append(confirmed)
                break
            assigned_records = confirmed.selectExpr(*RECORD_KEY, "true AS is_placed")
            flagged = _flag_top_pairs(
                contested.join(assigned_records, list(RECORD_KEY), "left"),
                max_step_pairs,
            )
            top_pairs = flagged.filter("is_leading").select(
                "block", "is_placed", *_ASSIGNMENT_COLUMNS
            )
            sorted_pairs = top_pairs.repartition("block").sortWithinPartitions(
                "block", *_priority_order()
            )
            assignments.append(
                retain(
                    materialize(
                        confirmed.union(
                            sorted_pairs.mapInArrow(_keep_greedily, confirmed.schema)
                        ),
                        "assigned",
                    )
                )
            )
            deferred = flagged.filter("NOT is_leading").select(pending.columns)
            pending = retain(
                materialize(_filter_available_pairs(deferred, assignments[-1]), "pairs")
            )
    return union_all(assignments).selectExpr(
        *RECORD_KEY, "copy_id AS anchor_id", "probability"
    )


def _priority_order() -> list[Column | str]:
    return [F.desc("probability"), "source_id", "state", "source"]


def _offers(pairs: DataFrame, further_copies: DataFrame | None) -> DataFrame:
    """Propose the n-th free slot to the n-th pair of each anchor and source, as ``copy_id`` (null if none is left).

    ``is_certain`` marks proposals that are final. Any other pair is rejected unless a slot may still be available
    for it, in which case it is marked ``is_contested``.
    """
    max_probability = F.max("probability").alias("best")
    first_best = F.min(F.struct(-F.col("probability"), "anchor_id"))
    last_best = F.max(F.struct("probability", "anchor_id"))
    preferences = pairs.groupBy(*RECORD_KEY).agg(
        max_probability,
        (first_best["anchor_id"] != last_best["anchor_id"]).alias("is_torn"),
    )
    ranked = with_group_row_numbers(
        pairs, _ANCHOR_FEED_KEY, _priority_order()
    ).withColumn("seat_no", F.expr("taken + position"))
    ambiguous = (
        attach(ranked, preferences, RECORD_KEY)
        .filter("is_torn OR probability < best")
        .groupBy(*_ANCHOR_FEED_KEY)
    )
    ranked = attach(
        ranked,
        ambiguous.agg(F.min("seat_no").alias("first_doubt")),
        _ANCHOR_FEED_KEY,
        "left",
    )

    copy_id = F.when(F.col("seat_no") == 1, F.col("anchor_id"))
    if further_copies is not None:
        ranked = ranked.join(further_copies, ["state", "anchor_id", "seat_no"], "left")
        copy_id = copy_id.otherwise(F.col("copy_id"))
    is_certain = F.expr("first_doubt IS NULL OR seat_no < first_doubt")
    is_contested = ~is_certain & F.expr("first_doubt <= seats")
    proposal_columns = {
        "copy_id": copy_id,
        "is_certain": is_certain,
        "is_contested": is_contested,
    }
    return ranked.withColumns(proposal_columns).select(
        *pairs.columns, *proposal_columns
    )


def _flag_top_pairs(pairs: DataFrame, count: int) -> DataFrame:
    """Flag the top ``count`` pairs of each block, extending the cutoff to keep a record's tied pairs together."""
    numbered = with_group_row_numbers(pairs, ["block"], _priority_order())
    sort_key = "struct(-probability AS negated, source_id)"
    cutoffs = numbered.filter(F.col("position") == count).selectExpr(
        "block", f"{sort_key} AS cut"
    )
    return attach(numbered, cutoffs, ["block"], "left").withColumn(
        "is_leading", F.expr(f"cut IS NULL OR {sort_key} <= cut")
    )


def _filter_available_pairs(pairs: DataFrame, kept: DataFrame) -> DataFrame:
    unassigned = pairs.join(kept, list(RECORD_KEY), "left_anti")
    with_counts = attach(
        unassigned, kept.groupBy(*_ANCHOR_FEED_KEY).count(), _ANCHOR_FEED_KEY, "left"
    )
    return (
        with_counts.withColumn("taken", F.expr("taken + zeroifnull(count)"))
        .filter("taken < seats")
        .select(pairs.columns)
    )


def _keep_greedily(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    assignments = _assign_greedily(
        proposal for batch in batches for proposal in batch.to_pylist()
    )
    while rows := list(islice(assignments, _OUTPUT_ROWS)):
        yield pa.RecordBatch.from_pylist(rows).select(_ASSIGNMENT_COLUMNS)


def _assign_greedily(proposals: Iterator[dict]) -> Iterator[dict]:
    """Scan sorted pairs, queuing each slot by anchor and source, and give each unassigned record its lowest free id."""
    get_record_key = itemgetter(*RECORD_KEY)
    get_anchor_key = itemgetter(*_ANCHOR_FEED_KEY)
    for _, block in groupby(proposals, itemgetter("block")):
        assigned_records = set()
        free_slots = defaultdict(deque)
        for (record_key, _), ties in groupby(
            block, lambda proposal: (get_record_key(proposal), proposal["probability"])
        ):
            best = None
            for proposal in ties:
                slots = free_slots[get_anchor_key(proposal)]
                if proposal["copy_id"] is not None:
                    slots.append(proposal["copy_id"])
                if slots and (best is None or slots[0] < best["copy_id"]):
                    best = proposal | {"copy_id": slots[0]}
            if best and not best["is_placed"] and record_key not in assigned_records:
                assigned_records.add(record_key)
                free_slots[get_anchor_key(best)].popleft()
                yield best
