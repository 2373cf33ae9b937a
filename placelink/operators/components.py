"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the neighbour with the lowest hash, itself included. On average
this removes a constant fraction of the nodes regardless of graph shape, so even long chains need only a
logarithmic number of iterations, each on a smaller graph. Adjacency lists are never collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.operators.frames import attach
from placelink.sources.scratch import materialize, release

# Once at most this many edges remain, finishing in a single task is faster than further shuffles.
MAX_RESIDUAL_EDGES = 100_000


def connected_components(
    edges: DataFrame, max_residual_edges: int = MAX_RESIDUAL_EDGES
) -> DataFrame:
    """Return ``node`` and ``component`` for each node in ``edges``, whose endpoints are the structs ``a`` and ``b``.

    Each component is labelled with an arbitrary one of its nodes.
    """
    edges = materialize(edges, "edges")
    mappings: list[DataFrame] = []
    while not mappings or edges.count() > max_residual_edges:
        mappings.append(
            materialize(_choose_targets(edges, seed=len(mappings)), "merges")
        )
        contracted = materialize(_contract(edges, mappings[-1]), "edges")
        release(edges)
        edges = contracted

    labels = edges.coalesce(1).mapInArrow(
        _label_residual_components, edges.toDF("node", "component").schema
    )
    for mapping in reversed(mappings):
        labelled = attach(
            mapping, labels.withColumnRenamed("node", "target"), ["target"], "left"
        )
        labels = labelled.selectExpr("node", "coalesce(component, target) AS component")
    return labels


def _choose_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), side).alias("draw"), F.col(side).alias("target")
        )
        for side in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["target"].alias("target"))


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    return (
        remapped.filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) a", "greatest(new_a, new_b) b")
        .distinct()
    )


def _label_residual_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on the edges remaining after contraction."""
    parent: dict[tuple, tuple] = {}

    def find_root(node: tuple) -> tuple:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    node_type = None
    for batch in batches:
        node_type = batch.schema.field("a").type
        for edge in batch.to_pylist():
            parent[find_root(tuple(edge["a"].values()))] = find_root(
                tuple(edge["b"].values())
            )
    if nodes := list(parent):
        roots = [find_root(node) for node in nodes]
        yield pa.record_batch(
            {
                "node": pa.array(nodes, node_type),
                "component": pa.array(roots, node_type),
            }
        )
