"""Near-duplicate document detection using SimHash (Charikar, STOC 2002) and sharded BK-trees.

Identical fingerprints collapse into one node, so exact duplicates cost no more than a single document. Distinct
fingerprints are sharded by pairs of bit blocks (Manku, Jain and Das Sarma, WWW 2007): with ``radius + 2`` blocks,
any two fingerprints within the radius match on two whole blocks and therefore share a shard. Each shard is indexed
by one BK-tree, or by several of bounded size if it is large, and each tree is joined only to probes from its shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelink.llm import bktree
from placelink.llm.arrays import lengths_to_offsets
from placelink.llm.frames import (
    document_key,
    sift,
    small_batches,
    unique_column_name,
    join_document_results,
)
from placelink.operators.components import connected_components
from placelink.operators.frames import attach
from placelink.session import get_shuffle_partition_count
from placelink.sources.scratch import materialize

TREE_SIZE = 4096

# Matches the seed of Spark's built-in xxhash64.
_SEED = 42


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster ``docs`` (doc_id, text) by transitively linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, its ``document`` key, ``fingerprint`` (64 bits as a long),
    ``component_id`` (the minimum id in its group) and ``leads`` (whether it is the canonical document to keep).
    Other input columns are ignored.

    Null and empty texts have fingerprint 0 and are linked like any other. Long texts are not truncated. Null ids
    sort last, and ties on id are broken by a hash of the text. Duplicate rows get identical results, and empty
    input returns no rows.
    """
    hashed = docs.select(
        document_key(), simhash(F.col("text"), shingle_words).alias("fingerprint")
    )
    with small_batches(docs.sparkSession):
        hashed = materialize(hashed, "fingerprints")
    sort_key = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document")
    nodes = materialize(
        hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("senior")), "nodes"
    )

    links = spanning_links(nodes.select("fingerprint"), max_distance)
    labels = connected_components(
        links.select(
            *(F.struct(F.col(side).alias("bits")).alias(side) for side in "ab")
        )
    )
    labels = labels.selectExpr(
        "node.bits AS fingerprint", "component.bits AS component"
    )
    linked = materialize(nodes.join(labels, "fingerprint"), "linked")
    canonical = attach(
        linked,
        linked.groupBy("component").agg(F.min("senior").alias("leader")),
        ["component"],
    )
    assignments = nodes.join(
        canonical.select("fingerprint", "leader"), "fingerprint", "left"
    )
    assignments = assignments.select(
        "fingerprint", F.coalesce("leader", "senior")["document"].alias("leader")
    )
    return attach(hashed, assignments, ["fingerprint"]).selectExpr(
        "document.doc_id",
        "document",
        "fingerprint",
        "leader.doc_id AS component_id",
        "document = leader AS leads",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the canonical row of each group from ``near_duplicate_groups``, with all its columns unchanged.

    Among rows with the same id and text, the one whose JSON representation sorts first is kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance).select(
        "document", "leads"
    )
    duplicates = (
        materialize(groups, "groups")
        .groupBy("document", "leads")
        .count()
        .filter("NOT leads OR count > 1")
    )
    canonical_col = unique_column_name(docs, "_leads")
    rank_col = unique_column_name(docs, "_rank")
    flagged = join_document_results(
        docs, duplicates, lambda result: {canonical_col: result["leads"]}
    )

    deduped = flagged.filter(F.col(canonical_col).isNull())
    if not duplicates.filter("leads").isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(rank_col)
        )
        ties = flagged.filter(canonical_col).withColumn(
            rank_col, F.to_json(F.struct("*"))
        )
        deduped = deduped.union(
            ties.withColumn(rank_col, row_number)
            .filter(F.col(rank_col) == 1)
            .drop(rank_col)
        )
    return deduped.drop(canonical_col)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def hash_text(data: bytes) -> int:
        # On bytes, lower() and split() only handle ASCII letters and whitespace.
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_text(data.as_py() or b"") for data in texts.cast(pa.large_binary())],
            pa.int64(),
        )

    return F.arrow_udf(hash_batch, "long")(text)


def spanning_links(
    nodes: DataFrame, radius: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges produce the same connected components as linking every pair within ``radius``.
    """
    forest = materialize(_build_bk_trees(nodes, radius, tree_size), "forest")
    target_trees = F.explode(F.sequence(F.lit(0), "tree")).alias("tree")
    probes = forest.select(
        "shard",
        F.col("tree").alias("origin"),
        F.col("members").alias("probes"),
        target_trees,
    )
    # The materialized trees are broadcast if their measured size allows it; otherwise this is a shuffle join.
    searches = probes.join(forest, ["shard", "tree"])
    searches = searches.repartition(
        get_shuffle_partition_count(nodes.sparkSession), "shard", "tree", "origin"
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_links(batch, radius) for batch in batches)

    return searches.mapInArrow(search_batches, "a long, b long").distinct()


def _build_bk_trees(nodes: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Build one row per ``shard`` and ``tree`` with its ``members`` and ``parents``, skipping singleton shards."""
    block_count = radius + 2
    blocks = [
        sum(1 << bit for bit in range(block, 63, block_count))
        for block in range(block_count)
    ]
    masks = [
        F.lit(first | second).cast("long") for first, second in combinations(blocks, 2)
    ]
    shards = F.array(
        *(F.xxhash64(mask, mask.bitwiseAND(F.col("fingerprint"))) for mask in masks)
    )
    entries = nodes.select("fingerprint", F.explode(shards).alias("shard"))

    shard_counts = materialize(
        entries.groupBy("shard").count().filter("count > 1"), "shards"
    )
    tree_id = (
        F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / tree_size))
        .cast("int")
        .alias("tree")
    )
    trees = (
        sift(entries, shard_counts, "shard")
        .join(shard_counts, "shard")
        .groupBy("shard", tree_id)
    )
    trees = trees.agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
    return trees.withColumn(
        "parents", F.arrow_udf(_compute_parents, "array<int>")("members")
    )


def _compute_parents(members: pa.Array) -> pa.Array:
    sizes = members.value_lengths().to_numpy()
    roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    parents = bktree.build_trees(members.flatten().to_numpy(), roots) - roots
    return pa.ListArray.from_arrays(lengths_to_offsets(sizes), parents.astype(np.int32))


def _find_links(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Search each row's tree for its probes, using union-find to emit at most one edge per fingerprint."""
    members, parents, probes = (
        batch[name].flatten().to_numpy() for name in ("members", "parents", "probes")
    )
    sizes, probe_counts = (
        batch[name].value_lengths().to_numpy() for name in ("members", "probes")
    )
    roots = lengths_to_offsets(sizes)[:-1]
    fingerprints, node_ids = np.unique(
        np.concatenate([members, probes]), return_inverse=True
    )
    set_parents = np.arange(len(fingerprints))

    def find_representatives(nodes: np.ndarray) -> np.ndarray:
        while not np.array_equal(set_parents[nodes], nodes):
            set_parents[nodes] = set_parents[set_parents[nodes]]
            nodes = set_parents[nodes]
        return nodes

    matches = bktree.search(
        members,
        parents + np.repeat(roots, sizes),
        probes,
        np.repeat(roots, probe_counts),
        radius,
    )
    for probe_indices, member_indices in matches:
        edges = np.stack(
            [node_ids[len(members) + probe_indices], node_ids[member_indices]]
        )
        while edges.size:
            edges = find_representatives(edges)
            edges = edges[:, edges[0] != edges[1]]
            np.minimum.at(set_parents, edges.max(0), edges.min(0))

    representatives = fingerprints[find_representatives(np.arange(len(fingerprints)))]
    return pa.record_batch({"a": representatives, "b": fingerprints}).filter(
        representatives != fingerprints
    )
