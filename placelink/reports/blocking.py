"""Cost and recall of blocking keys. Pair counts are derived from block sizes without generating the pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelink.operators.blocking import block_sizes
from placelink.operators.candidates import shares_block
from placelink.operators.frames import all_of, explode_rows, union_all
from placelink.operators.standardize import (
    filter_anchor_records,
    filter_external_records,
)
from placelink.plans.linkage import Linkage
from placelink.sources.scratch import materialize
from placelink.specs import PassSpec

KEY_SETS = (
    ("state",),
    ("state", "city"),
    ("state", "zip"),
    ("state", "city", "house_number"),
    ("state", "zip", "house_number"),
    ("state", "zip", "street"),
)


def profile_blocks(inputs: Sequence[tuple[PassSpec, DataFrame]]) -> DataFrame:
    """Return the size of each block that yields candidate pairs, given each pass and its input records."""
    keys = list(dict.fromkeys(key for spec, _ in inputs for key in spec.keys))
    sizes = union_all(
        _productive_blocks(records, spec.keys).withColumn("pass_no", F.lit(spec.number))
        for spec, records in inputs
    )
    blocks = materialize(
        sizes.withColumn("pairs", F.col("externals") * F.col("anchors")), "blocks"
    )
    pass_totals = blocks.groupBy("pass_no").agg(F.sum("pairs").alias("pass_pairs"))
    return blocks.join(F.broadcast(pass_totals), "pass_no").selectExpr(
        "pass_no",
        *keys,
        "externals",
        "anchors",
        "pairs",
        "pairs / pass_pairs AS pair_share",
    )


def compare_key_sets(
    records: DataFrame,
    labelled_pairs: DataFrame,
    key_sets: Sequence[Sequence[str]] = KEY_SETS,
) -> DataFrame:
    """Compute pair counts and match recall per set of string keys; ``reduction`` is relative to the first set."""
    named_sets = {"+".join(keys): keys for keys in key_sets}

    def build_blocking_key(keys: Sequence[str]) -> Column:
        return F.when(all_of(F.col(key).isNotNull() for key in keys), F.array(*keys))

    keyed = records.select(
        "source",
        explode_rows(
            {"key_set": name, "key": build_blocking_key(keys)}
            for name, keys in named_sets.items()
        ),
    )
    # State-level pair counts can overflow a long, so they are summed as decimals.
    blocks = _productive_blocks(keyed, ["key_set", "key"]).selectExpr(
        "key_set", "CAST(externals AS decimal(18, 0)) * anchors AS pairs"
    )
    true_matches = labelled_pairs.filter("is_match").select(
        explode_rows(
            {"key_set": name, "kept": shares_block(keys)}
            for name, keys in named_sets.items()
        )
    )

    def select_for_key_set(name: str, column: str) -> Column:
        return F.when(F.col("key_set") == name, F.col(column))

    def summarize_key_set(name: str) -> dict[str, object]:
        pairs = select_for_key_set(name, "pairs")
        in_same_block = select_for_key_set(name, "kept")
        total_pairs = F.zeroifnull(F.sum(pairs))
        baseline_pairs = F.sum(select_for_key_set(next(iter(named_sets)), "pairs"))
        return {
            "key_set": name,
            "blocks": F.count(pairs),
            "pairs": _cast_long_or_raise(total_pairs, name),
            "largest_block": _cast_long_or_raise(F.zeroifnull(F.max(pairs)), name),
            "matches_kept": F.count_if(in_same_block),
            "reduction": 1
            - F.try_divide(total_pairs.cast("double"), baseline_pairs.cast("double")),
            "match_recall": F.try_divide(
                F.count_if(in_same_block), F.count(in_same_block)
            ),
        }

    return union_all([blocks, true_matches]).agg(
        explode_rows(map(summarize_key_set, named_sets))
    )


def block_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of comparisons per block in each pass, to identify skewed blocks."""
    linkage = Linkage.from_folder(spark, data_dir)
    return profile_blocks(
        [
            (spec, linkage.cascade.input_of(index))
            for index, spec in enumerate(linkage.passes)
        ]
    )


def compare_blocking_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alternative blocking keys by candidate pair count and recall of labelled matches."""
    linkage = Linkage.from_folder(spark, data_dir)
    return compare_key_sets(linkage.records, linkage.judged)


def _cast_long_or_raise(pairs: Column, key_set: str) -> Column:
    overflow_message = F.format_string(
        "blocking on %s makes %s pairs, more than a bigint holds", F.lit(key_set), pairs
    )
    return F.coalesce(pairs.try_cast("long"), F.raise_error(overflow_message))


def _productive_blocks(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    sizes = block_sizes(
        filter_external_records(records), filter_anchor_records(records), keys
    ).toDF(*keys, "externals", "anchors")
    return sizes.filter("externals > 0 AND anchors > 0")
