"""Candidate generation: pair each external record with the anchors that share its blocking keys in a pass.

In a pair, the external record's columns keep their names and the anchor's are prefixed with ``anchor_``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.functions.contact import house_number_value
from placelink.functions.similarity import with_text_signatures
from placelink.operators.blocking import Tiling, block_hash
from placelink.operators.frames import all_of, attach, union_all
from placelink.operators.standardize import (
    filter_anchor_records,
    filter_external_records,
)
from placelink.sources.scratch import materialize
from placelink.specs import RECORD_KEY, PassSpec

# In blocks with more pairs than this, deduplication is cheap relative to comparing the duplicates.
FOLD_ABOVE_PAIRS = 2_000_000

# Like the record key, the row number is unique to a record and is not shared with its duplicates.
ROW_NO = "row_no"


class Blocks:
    """Records grouped by blocking keys. Records with a null key belong to no block.

    A thousand duplicates of a listing and a thousand of its anchor produce a million identical pairs. With
    ``fold_on``, records in large blocks are deduplicated per source on those fields. The record with the lowest
    id represents each group, and its ``copies`` column holds the group size. ``folded`` then holds the
    remaining duplicates, each with its representative's id in ``first_id``.
    """

    def __init__(
        self,
        records: DataFrame,
        keys: Sequence[str],
        fold_on: Sequence[str] = (),
        second_anchors: bool = False,
    ) -> None:
        """Set ``second_anchors`` to keep a second anchor per duplicate group when a runner-up is needed."""
        self.keys = list(keys)
        self.records = _prepare_for_comparison(records).withColumn(
            "copies", F.lit(1).cast("long")
        )
        self.folded: DataFrame | None = None
        self._tiling = self._measure()
        if (
            fold_on
            and (large_blocks := self._tiling.blocks_above(FOLD_ABOVE_PAIRS))
            is not None
        ):
            self._fold(large_blocks, fold_on, second_anchors)
            self._tiling = self._measure()

    @classmethod
    def of_pass(cls, records: DataFrame, spec: PassSpec) -> Blocks:
        """Build the blocks for a pass, deduplicating large blocks on the fields it compares."""
        return cls(records, spec.keys, spec.fields)

    def pairs(
        self, signature_fields: Sequence[str] = (), of: DataFrame | None = None
    ) -> DataFrame:
        """Return candidate pairs with text signatures for ``signature_fields``. ``of`` limits the external records."""
        externals = filter_external_records(self.records)
        anchors = anchor_side(self.records, self.keys)
        if of is not None:
            externals = attach(
                externals, of.select(*RECORD_KEY).distinct(), RECORD_KEY, "left_semi"
            )
        if signature_fields:
            externals = with_text_signatures(externals, *signature_fields)
            anchors = with_text_signatures(
                anchors, *(f"anchor_{field}" for field in signature_fields)
            )
        return self._tiling.join(
            externals, anchors, ["source", "source_id"], ["anchor_id"]
        )

    def unfold(self, results: DataFrame) -> DataFrame:
        """Replicate each external record's result rows for the duplicates it represents."""
        if self.folded is None:
            return results
        results = materialize(results, "results")
        per_record_columns = [ROW_NO] if ROW_NO in results.columns else []
        representatives = results.withColumnRenamed("source_id", "first_id").drop(
            *per_record_columns
        )
        replicated = self.folded.select(
            *RECORD_KEY, "first_id", *per_record_columns
        ).join(representatives, ["state", "source", "first_id"])
        return results.unionByName(replicated.drop("first_id"))

    def _measure(self) -> Tiling:
        return Tiling(
            filter_external_records(self.records),
            filter_anchor_records(self.records),
            self.keys,
        )

    def _fold(
        self, large_blocks: DataFrame, fields: Sequence[str], second_anchors: bool
    ) -> None:
        dedup_key = F.struct(*dict.fromkeys(["source", *self.keys, *fields]))
        in_large_block = block_hash(self.keys) == F.col("block_hash")
        block_records = (
            self.records.drop("copies")
            .join(large_blocks, in_large_block, "left_semi")
            .withColumn("content", dedup_key)
        )
        groups = block_records.groupBy("content").agg(
            F.min("source_id").alias("first_id"), F.count("*").alias("copies")
        )
        annotated = materialize(
            attach(block_records, groups, ["content"]).drop("content"), "copies"
        )
        self.folded = annotated.filter("source_id != first_id")
        retained = [
            self.records.join(large_blocks, in_large_block, "left_anti"),
            annotated.filter("source_id = first_id"),
        ]
        if second_anchors:
            runner_up = F.min_by(F.struct(*annotated.columns), "source_id").alias(
                "second"
            )
            retained.append(
                filter_anchor_records(self.folded)
                .groupBy("state", "first_id")
                .agg(runner_up)
                .select("second.*")
            )
        self.records = union_all(retained).drop("first_id")


def anchor_side(records: DataFrame, shared: Sequence[str] = ("state",)) -> DataFrame:
    """Select the anchor records, prefixing their columns with ``anchor_`` except for the ``shared`` join keys."""
    value_columns = [
        column for column in records.columns if column not in (*shared, *RECORD_KEY)
    ]
    return filter_anchor_records(records).selectExpr(
        *shared,
        "source_id AS anchor_id",
        *(f"{column} AS anchor_{column}" for column in value_columns),
    )


def with_records(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Join both records' fields onto id pairs, dropping pairs that reference a missing record."""
    records = _prepare_for_comparison(records)
    return pairs.join(filter_external_records(records), list(RECORD_KEY)).join(
        anchor_side(records), ["state", "anchor_id"]
    )


def shares_block(keys: Sequence[str]) -> Column:
    """Return whether blocking on ``keys`` would produce a given pair from ``with_records``. Never null."""
    key_matches = (
        F.col(key) == F.col(f"anchor_{key}") for key in keys if key != "state"
    )
    return F.coalesce(all_of(key_matches), F.lit(False))


def pair_count() -> Column:
    """Return the number of original pairs represented by a pair from deduplicated ``Blocks``."""
    return F.col("copies") * F.col("anchor_copies")


def _prepare_for_comparison(records: DataFrame) -> DataFrame:
    """Parse the house number once per record rather than once per pair."""
    return records.withColumn(
        "house_number_value", house_number_value(F.col("house_number"))
    )
