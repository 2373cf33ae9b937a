"""Tests for standalone model files and for links enriched with selected fields."""

import itertools
import json
import math
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from placelink.learning.importing import open_matchers, read_model, write_model
from placelink.operators import tree_terms
from placelink.operators.tree_terms import (
    Split,
    Sum,
    compile_to_array_traversal,
    compile_to_sql,
    build_balanced_sum,
)
from placelink.operators.trees import Condition, Leaf, TreeModel
from placelink.plans.links import links_with_fields
from placelink.plans.publish import publish_crosswalk
from placelink.settings import parse_settings
from placelink.specs import RELAXED, STRICT, ModelFile
from tests.support import assert_same_rows, rows


@pytest.fixture
def filed_passes(spark, messy, tmp_path):
    return [
        replace(
            spec,
            model_file=write_model(spark, model, f"{tmp_path}/{spec.number}.jsonl"),
        )
        for spec, model in messy.matchers
    ]


def test_model_files_round_trip_without_model_table(spark, messy, filed_passes):
    models = [model for _, model in messy.matchers]
    assert [model for _, model in open_matchers(spark, {}, filed_passes)] == models
    assert [
        model
        for _, model in open_matchers(spark, messy.tables, [filed_passes[0], RELAXED])
    ] == models


def test_rejects_model_file_with_mismatched_features_or_unknown_format(
    spark, filed_passes
):
    with pytest.raises(ValueError, match="phone_sim"):
        read_model(spark, filed_passes[0].model_file, RELAXED.features)
    with pytest.raises(ValueError, match="pickle"):
        ModelFile("model.pkl", "pickle")


def test_reads_xgboost_dump_file(spark, table, tmp_path):
    children = [{"nodeid": 1, "leaf": -1.5}, {"nodeid": 2, "leaf": 2.0}]
    tree = {
        "nodeid": 0,
        "split": "f1",
        "split_condition": 0.5,
        "yes": 1,
        "no": 2,
        "children": children,
    }
    (tmp_path / "dump.json").write_text(json.dumps([tree, tree], indent=2))
    model = read_model(
        spark, ModelFile(f"{tmp_path}/dump.json", "xgboost"), STRICT.features
    )
    assert rows(
        table("street_sim double", [(0.25,), (0.5,)]).select(model.margin())
    ) == [(-3.0,), (4.0,)]


@pytest.mark.parametrize("depth", [24, 25, 1500])
def test_supports_arbitrary_tree_depth(table, depth):
    conditions = [
        Condition("name_sim", (level + 1) / 2048, False) for level in range(depth)
    ]
    leaves = [
        Leaf(
            0,
            (*conditions[:level], conditions[level]._replace(below=True)),
            float(level),
        )
        for level in range(depth)
    ]
    model = TreeModel((*leaves, Leaf(0, tuple(conditions), float(depth))))
    levels = [0, 7, depth - 1, depth]
    pairs_df = table("name_sim double", [(level / 2048,) for level in levels])
    assert_same_rows(
        pairs_df.select("name_sim", model.margin()),
        [(level / 2048, float(level)) for level in levels],
    )
    assert model.floor("name_sim", 0.9) == 3 / 2048


def test_links_include_selected_external_and_anchor_fields(
    spark, messy, messy_dir, filed_passes
):
    result_df = links_with_fields(
        spark, messy_dir, filed_passes, ["street", "state"], ["zip", "lat"]
    )
    assert result_df.columns == [
        *messy.links.columns,
        "street",
        "anchor_zip",
        "anchor_lat",
    ]
    records = {
        (row.state, row.source, row.source_id): row for row in messy.records.collect()
    }
    linked_records = (
        (link, records[link[:3]], records[link[0], "anchor", link[3]])
        for link in rows(messy.links)
    )
    assert_same_rows(
        result_df,
        [
            (*link, external.street, anchor.zip, anchor.lat)
            for link, external, anchor in linked_records
        ],
    )


def test_publish_uses_model_file_from_settings(spark, messy_dir, tmp_path):
    write_model(spark, TreeModel((Leaf(0, (), -5.0),)), f"{tmp_path}/never.jsonl")
    settings = parse_settings(f"""
        output = "{tmp_path}/crosswalk"
        data_dir = "{messy_dir}"
        passes = [{{ number = 1, model_file = {{ path = "{tmp_path}/never.jsonl" }} }}]
    """)
    crosswalk = publish_crosswalk(spark, settings).folder.read().collect()
    assert crosswalk and not any(row.anchor_id and row.reviews_id for row in crosswalk)


def test_small_trees_use_lookup_tables_and_match_sql_scores(table, monkeypatch):
    rng = random.Random(0)
    features = ["a", "b", "c"]
    lookup_roots = []

    def build_tree(depth):
        if not depth:
            return rng.random()
        return Split(
            rng.choice(features),
            rng.randrange(9) / 8,
            build_tree(depth - 1),
            build_tree(depth - 1),
        )

    def spy_init(
        self, nodes, sizes, roots, original_init=tree_terms._LeafTable.__init__
    ):
        lookup_roots.extend(roots)
        original_init(self, nodes, sizes, roots)

    monkeypatch.setattr(tree_terms._LeafTable, "__init__", spy_init)
    traversed_trees = [
        build_tree(7),
        Split("a", 0.5, Sum(build_tree(2), build_tree(1)), build_tree(2)),
    ]
    term = build_balanced_sum(
        [*(build_tree(tree_no % 7) for tree_no in range(21)), *traversed_trees]
    )
    values = [*(eighths / 8 for eighths in range(9)), 0.3, None, math.nan]
    pairs_df = table(
        "a double, b double, c double", itertools.product(values, repeat=3)
    )
    margins = rows(
        pairs_df.select(
            compile_to_array_traversal(term, features),
            F.expr(compile_to_sql(term)).alias("expected"),
        )
    )
    assert len(lookup_roots) == 21 and all(
        actual == expected for actual, expected in margins
    )
