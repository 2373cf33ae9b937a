"""Depth-first ordering of reply trees of any size and depth.

An Euler tour (Tarjan and Vishkin) enters and exits each node once. Each step points to its predecessor, and pointer
jumping computes the running count of entered nodes in a logarithmic number of joins. No two steps share a
predecessor, so the joins have no hot keys, and small trees are filtered out as soon as they converge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.operators.frames import explode_rows, union_all
from placelink.operators.numbering import with_group_row_numbers
from placelink.sources.scratch import materialize


def depth_first_positions(nodes: DataFrame) -> DataFrame:
    """Return ``conversation``, ``node`` and its 1-based preorder ``position``, visiting earlier replies first.

    ``nodes`` must have ``conversation``, ``node`` (positive), ``parent`` (0 for a root) and the conversation's ``size``.
    """
    steps = materialize(_build_euler_tour(nodes), "tour")
    converged = []
    jump_distance = 1
    while not converged or not steps.isEmpty():
        predecessors = steps.selectExpr(
            "conversation", "step AS before", "before AS further", "entered AS more"
        )
        jumped = steps.filter("before != 0").join(
            predecessors, ["conversation", "before"]
        )
        jumped = jumped.selectExpr(
            "conversation",
            "size",
            "step",
            "further AS before",
            "entered + more AS entered",
        )
        steps = materialize(jumped.unionByName(steps.filter("before = 0")), "tour")
        jump_distance = 2 * jump_distance
        converged.append(steps.filter(2 * F.col("size") <= jump_distance))
        steps = steps.filter(2 * F.col("size") > jump_distance)
    return (
        union_all(converged)
        .filter("step > 0")
        .selectExpr("conversation", "step AS node", "entered AS position")
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Return each ``step`` and its predecessor ``before`` (0 if none). Step ``n`` enters node ``n``; ``-n`` exits it."""
    parent_keys = ["conversation", "parent"]
    siblings = materialize(
        with_group_row_numbers(
            nodes.select(*parent_keys, "node", "size"), parent_keys, ["node"]
        ),
        "siblings",
    )
    prev_sibling = siblings.selectExpr(
        *parent_keys, "position + 1 AS position", "node AS elder"
    )
    last_child = siblings.filter("position = group_rows").selectExpr(
        "conversation", "parent AS node", "node AS youngest"
    )
    joined = siblings.join(prev_sibling, [*parent_keys, "position"], "left").join(
        last_child, ["conversation", "node"], "left"
    )
    enter_step = {
        "step": F.col("node"),
        "before": F.coalesce(-F.col("elder"), "parent"),
        "entered": F.expr("1L"),
    }
    exit_step = {
        "step": -F.col("node"),
        "before": F.coalesce(-F.col("youngest"), "node"),
        "entered": F.expr("0L"),
    }
    return joined.select("conversation", "size", explode_rows([enter_step, exit_step]))
