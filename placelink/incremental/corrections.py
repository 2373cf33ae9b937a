"""Merge data stewards' match labels into a persisted link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.plans.linkage import Linkage
from placelink.sources.scratch import materialize, create_scratch_folder
from placelink.sources.versioned import VersionedTable
from placelink.specs import PAIR_KEY, RECORD_KEY

_SCHEMA = "state string, source string, source_id string, anchor_id string, model_anchor_id string, origin string"


class CorrectedLinks:
    """Link table whose ``origin`` is ``model`` or, after steward review, ``confirmed``, ``manual`` or ``rejected``.

    The model's prediction is stored alongside each correction, so labels can be reapplied or overridden.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, RECORD_KEY, _SCHEMA)

    def reset(self, links_df: DataFrame) -> None:
        """Overwrite the table with the model's links from a run."""
        self.table.replace(
            links_df.selectExpr(
                *PAIR_KEY, "anchor_id AS model_anchor_id", "'model' AS origin"
            )
        )

    def apply(self, labels_df: DataFrame) -> None:
        """Apply the output of ``get_latest_pair_labels``, which must include all labels for each record it covers."""
        predictions_df = self.table.read().select(*RECORD_KEY, "model_anchor_id")
        is_model_link = F.col("anchor_id") == F.col("model_anchor_id")
        review_df = (
            labels_df.join(predictions_df, list(RECORD_KEY), "left")
            .groupBy(*RECORD_KEY, "model_anchor_id")
            .agg(
                F.max(F.when(is_model_link, F.col("is_match"))).alias("link_is_right"),
                F.max_by(
                    "anchor_id", F.when(F.col("is_match"), F.col("label_id"))
                ).alias("chosen_id"),
            )
        )
        origin = (
            F.when(F.col("link_is_right"), "confirmed")
            .when(F.col("chosen_id").isNotNull(), "manual")
            .when(~F.col("link_is_right"), "rejected")
            .when(F.col("model_anchor_id").isNotNull(), "model")
        )
        anchor = F.expr(
            "CASE origin WHEN 'manual' THEN chosen_id WHEN 'rejected' THEN NULL ELSE model_anchor_id END"
        )
        changes_df = materialize(
            review_df.withColumn("origin", origin).withColumn("anchor_id", anchor),
            "corrections",
        )
        self.table.merge(
            changes_df.filter("origin IS NOT NULL"),
            deletes=changes_df.filter("origin IS NULL"),
        )


def apply_steward_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the model's links to ``output``, apply the steward labels and return the corrected links."""
    linkage = Linkage.from_folder(spark, data_dir)
    corrected_links = CorrectedLinks(
        spark, output or create_scratch_folder(spark, "corrected-links")
    )
    corrected_links.reset(linkage.links)
    corrected_links.apply(linkage.judged)
    return corrected_links.table.read()
