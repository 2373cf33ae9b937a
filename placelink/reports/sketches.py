"""Data profiles built from mergeable sketches, which keep shuffles small regardless of input size."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.functions.contact import null_if_unknown
from placelink.operators.candidates import Blocks, pair_count
from placelink.operators.frames import alias_columns, explode_rows, union_all
from placelink.operators.link import with_scores
from placelink.operators.numbering import with_cumulative_weights
from placelink.operators.standardize import standardize
from placelink.operators.trees import Matcher
from placelink.plans.linkage import Linkage
from placelink.sources.tables import literal_table
from placelink.specs import SOURCES

BLOCKING_FIELDS = ("name", "address", "street", "house_number", "city", "zip", "phone")
PERCENTILES = (10, 25, 50, 75, 90, 95, 99)

# Standard errors: 0.8% for distinct counts and 0.4% for address sets.
_HLL_BITS = 14
_THETA_BITS = 16


def estimate_cardinalities(
    records: DataFrame,
    fields: Sequence[str] = BLOCKING_FIELDS,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Count populated values and estimate distinct values with HyperLogLog, by feed and field."""

    def build_field_metrics(field: str) -> dict[str, object]:
        value = null_if_unknown(field)
        distinct_count = F.hll_sketch_estimate(F.hll_sketch_agg(value, _HLL_BITS))
        return {
            "field": field,
            "filled_records": F.count(value),
            "distinct_values": distinct_count,
        }

    all_sources = literal_table(
        records.sparkSession, [(source,) for source in sources], "source string"
    )
    return (
        union_all([records, all_sources])
        .groupBy("source")
        .agg(explode_rows(map(build_field_metrics, fields)))
    )


def score_quantiles(
    scored_pairs: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute percentiles of ``probability`` by ``pass_no`` and feed, counting each row as ``weight`` pairs.

    A tree model produces few distinct scores, so their histogram is exact and as mergeable as a sketch.
    """
    group_keys = ["pass_no", "source"]
    histogram = scored_pairs.groupBy(*group_keys, "probability").agg(
        F.sum("weight").alias("weight")
    )
    return (
        with_cumulative_weights(histogram, group_keys, "weight")
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter("below < total / 100 * pct AND total / 100 * pct <= below + weight")
        .selectExpr(*group_keys, "pct", "total AS pairs", "probability")
    )


def estimate_address_overlap(
    records: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Estimate distinct and shared address counts for each pair of feeds using theta sketches."""
    addresses = records.filter("zip != '' AND address != ''").selectExpr(
        "source", "xxhash64(state, zip, address) place"
    )
    sketches = addresses.agg(
        *(
            F.theta_sketch_agg(
                F.when(F.col("source") == s, F.col("place")), _THETA_BITS
            ).alias(s)
            for s in sources
        )
    )

    def build_overlap_metrics(a: str, b: str) -> dict[str, object]:
        count_a = F.theta_sketch_estimate(a)
        count_b = F.theta_sketch_estimate(b)
        shared_count = F.least(
            F.theta_sketch_estimate(F.theta_intersection(a, b)), count_a, count_b
        )
        return {
            "source_a": a,
            "source_b": b,
            "addresses_a": count_a,
            "addresses_b": count_b,
            "shared": shared_count,
        }

    return sketches.select(
        explode_rows(
            build_overlap_metrics(a, b)
            for a, b in itertools.combinations(sorted(sources), 2)
        )
    )


def approx_key_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each candidate blocking field in each feed."""
    linkage = Linkage.from_folder(spark, data_dir)
    return estimate_cardinalities(standardize(linkage.raw_rows, linkage.feeds))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match probability percentiles over all candidate pairs by pass and feed, for drift monitoring."""
    linkage = Linkage.from_folder(spark, data_dir)

    def score_pass(pass_index: int, matcher: Matcher) -> DataFrame:
        pairs = Blocks.of_pass(
            linkage.cascade.input_of(pass_index), matcher.spec
        ).pairs()
        columns = alias_columns(
            {"pass_no": matcher.spec.number, "weight": pair_count()}
        )
        return with_scores(pairs, matcher).select("source", "probability", *columns)

    return score_quantiles(
        union_all(itertools.starmap(score_pass, enumerate(linkage.matchers)))
    )


def approx_address_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the address overlap of each pair of feeds, to evaluate a feed before linking it."""
    linkage = Linkage.from_folder(spark, data_dir)
    return estimate_address_overlap(standardize(linkage.raw_rows, linkage.feeds))
