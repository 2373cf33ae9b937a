import random

import pytest

from placelink.operators.assignment import assign_one_to_one
from placelink.operators.components import connected_components
from tests.support import assert_same_rows, rows

PAIR_SCHEMA = "state string, source string, source_id string, anchor_id string, probability double"


def reference_greedy_matching(pairs):
    matches, matched_nodes = [], set()
    for state, source, source_id, anchor_id, probability in sorted(
        pairs, key=lambda p: (-p[4], p[2], p[3])
    ):
        endpoints = {
            (state, source, "record", source_id),
            (state, source, "anchor", anchor_id),
        }
        if not endpoints & matched_nodes:
            matched_nodes |= endpoints
            matches.append((state, source, source_id, anchor_id, probability))
    return matches


@pytest.mark.parametrize("max_residual_edges", [0, 10_000])
def test_connected_components_of_long_chain_star_and_self_loop(
    table, scratch_labels, max_residual_edges
):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(2000, 2000), (1, 0)]
    )
    edges_df = table("a int, b int", edges).selectExpr(
        "struct(a AS id) a", "struct(b AS id) b"
    )
    nodes_by_component = {}
    for node, component in connected_components(edges_df, max_residual_edges).collect():
        nodes_by_component.setdefault(component, []).append(node.id)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(151)),
        list(range(1000, 1100)),
        [2000],
    ]
    assert scratch_labels().count("edges") == 1


@pytest.mark.parametrize("max_step_pairs", [12, 10_000])
def test_assignment_equals_sequential_greedy_matching(
    table, scratch_labels, max_step_pairs
):
    rng = random.Random(0)
    pairs = [
        (state, source, f"r{record}", f"a{anchor}", rng.choice([0.91, 0.95, 0.99]))
        for state in ("CA", "TX")
        for source in ("reviews", "chains")
        for record in range(12)
        for anchor in rng.sample(range(9), 5)
    ]
    assert_same_rows(
        assign_one_to_one(table(PAIR_SCHEMA, pairs), ["state"], max_step_pairs),
        reference_greedy_matching(pairs),
    )
    assert [label for label in scratch_labels() if label != "assigned"] in (
        ["offers"],
        ["pairs"],
    )
