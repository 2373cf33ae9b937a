"""Link history across runs, stored as a Type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.sources.versioned import VersionedTable
from placelink.specs import PAIR_KEY, RECORD_KEY

_SCHEMA = (
    "state string, source string, source_id string, anchor_id string, first_run int, last_run int, "
    "probability double, is_current boolean"
)


class LinkHistory:
    """History table with one row per record, anchor and interval of consecutive runs in which they were linked."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, [*RECORD_KEY, "first_run"], _SCHEMA)

    def add_run(self, links_df: DataFrame, run_no: int) -> None:
        """Extend, close or open validity intervals to reflect a run's links. Already processed runs are skipped."""
        if run_no <= self.table.latest_version():
            return
        current_df = self.table.read().filter("is_current")
        incoming_df = links_df.selectExpr(
            *PAIR_KEY, "probability AS new_probability", f"{run_no:d} AS run_no"
        )
        intervals_df = current_df.join(incoming_df, list(PAIR_KEY), "full").selectExpr(
            *PAIR_KEY,
            "coalesce(first_run, run_no) AS first_run",
            "coalesce(run_no, last_run) AS last_run",
            "coalesce(new_probability, probability) AS probability",
            "run_no IS NOT NULL AS is_current",
        )
        self.table.commit(intervals_df, version=run_no)

    def as_of(self, run_no: int) -> DataFrame:
        """Return the pairs that were linked in the given run."""
        return (
            self.table.read()
            .filter(F.lit(run_no).between(F.col("first_run"), F.col("last_run")))
            .select(*PAIR_KEY)
        )
