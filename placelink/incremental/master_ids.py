"""Master IDs for businesses that are stable across runs, unlike match IDs, which change with the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.operators.frames import attach, union_all
from placelink.operators.master import PRIMARY_RECORD_KEY, with_primary_record_key
from placelink.sources.scratch import materialize, scratch_scope
from placelink.sources.sieves import BloomFilter
from placelink.sources.versioned import VersionedTable
from placelink.specs import RECORD_KEY

_MEMBER_SCHEMA = "state string, source string, source_id string, lead_source string, lead_id string, master_id string"
_RETIRED_SCHEMA = "master_id string, successor_id string, run_no int"
_ASSIGNMENT_COLUMNS = ("lead_source", "lead_id", "master_id")
_WAS_LEAD = "source = old_lead_source AND source_id = old_lead_id"
_LEAD_CHANGED = "NOT (lead_source <=> old_lead_source AND lead_id <=> old_lead_id)"


class MasterIdRegistry:
    """Track each record's business and master ID in ``members``, and IDs no longer in use in ``retired``.

    A master ID is tied to its business's primary (lead) record. When businesses merge, the ID of the former
    primary record with the lowest key survives and becomes the successor of the others. An ID whose primary
    record was deleted is retired without a successor.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.members = VersionedTable(
            spark, f"{folder}/members", RECORD_KEY, _MEMBER_SCHEMA
        )
        self.retired = VersionedTable(
            spark, f"{folder}/retired", ["master_id"], _RETIRED_SCHEMA
        )

    def update(self, records: DataFrame, links: DataFrame) -> DataFrame:
        """Assign master IDs for a run and return each record with its current ID, previous ID and ``status``."""
        run_no = self.members.latest_version() + 1
        old_df = self.members.read().withColumnsRenamed(
            {column: f"old_{column}" for column in _ASSIGNMENT_COLUMNS}
        )
        members_df = with_primary_record_key(records, links).select(
            *RECORD_KEY, "lead_source", "lead_id"
        )
        with scratch_scope(records.sparkSession) as retain:
            joined_df = retain(
                materialize(
                    members_df.join(old_df, list(RECORD_KEY), "full"), "members"
                )
            )
            deleted_df = joined_df.filter("lead_id IS NULL")

            # Businesses with unchanged membership keep their IDs and can skip the joins below.
            key_hashes = F.array(
                F.xxhash64(*PRIMARY_RECORD_KEY),
                F.xxhash64("state", "old_lead_source", "old_lead_id"),
            )
            bloom_filter = BloomFilter(
                joined_df.filter(_LEAD_CHANGED).select(F.explode(key_hashes))
            )
            affected_df, unchanged_df = bloom_filter.split(
                joined_df.filter("lead_id IS NOT NULL"), PRIMARY_RECORD_KEY
            )
            successor_id = F.min_by(
                "old_master_id", F.struct("source", "source_id")
            ).alias("successor_id")
            successors_df = (
                affected_df.filter(_WAS_LEAD)
                .groupBy(*PRIMARY_RECORD_KEY)
                .agg(successor_id)
            )
            resolved_df = retain(
                materialize(
                    attach(affected_df, successors_df, PRIMARY_RECORD_KEY, "left"),
                    "decided",
                )
            )

            stale_df = union_all([resolved_df, deleted_df]).filter(
                f"{_WAS_LEAD} AND NOT old_master_id <=> successor_id"
            )
            retired_df = stale_df.selectExpr(
                "old_master_id AS master_id", "successor_id", f"{run_no:d} AS run_no"
            )
            self.retired.commit(retired_df, version=run_no)

            # Include the run number in the hash so that a business that splits off never reuses a retired ID.
            new_id = F.substring(
                F.sha2(
                    F.to_json(F.array(F.lit(str(run_no)), *PRIMARY_RECORD_KEY)), 256
                ),
                1,
                32,
            )
            resolved_df = resolved_df.withColumn(
                "master_id", F.coalesce("successor_id", new_id)
            )
            self.members.commit(
                resolved_df.filter(f"{_LEAD_CHANGED} OR master_id != old_master_id"),
                deletes=deleted_df,
            )
        result_df = union_all(
            [resolved_df, unchanged_df.withColumn("master_id", F.col("old_master_id"))]
        )
        status_sql = "IF(old_master_id IS NULL, 'new', IF(old_master_id = master_id, 'kept', 'changed'))"
        return result_df.selectExpr(
            *RECORD_KEY,
            *_ASSIGNMENT_COLUMNS,
            "old_master_id",
            f"{status_sql} AS status",
        )
