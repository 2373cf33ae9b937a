import json
import math
import statistics

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from placelink.learning import boosting
from placelink.learning.categories import (
    learn_category_votes,
    predict_categories,
    predict_prospect_category,
)
from placelink.learning.importing import from_xgboost_dump
from placelink.learning.match_weights import unsupervised_match_weights
from placelink.learning.tuning import ParamGrid, load_tuned_matchers, tune_matchers
from placelink.operators.trees import load_matchers
from placelink.operators.verdicts import score_examples
from placelink.reports.accuracy import measure_links
from placelink.sources.tables import LABEL_TABLE, SCHEMAS, table_path
from placelink.specs import PAIR_KEY, PASSES, RELAXED, STRICT
from tests.support import assert_same_rows, rows


def accuracy_and_auc(scored_df):
    predictions = rows(scored_df.select("is_match", "probability"))
    positives, negatives = (
        [p for label, p in predictions if label == target] for target in (True, False)
    )
    auc = statistics.fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return statistics.fmean((p > 0.5) == label for label, p in predictions), auc


def test_converted_model_matches_ensemble_probabilities(messy):
    examples_df = messy.examples.filter("pass_no = 2")
    ensemble = boosting.fit_ensemble(
        examples_df, RELAXED.features, boosting.BoostingParams(trees=3, depth=4)
    )
    assembled_df = VectorAssembler(
        inputCols=list(RELAXED.features), outputCol="features"
    ).transform(examples_df)
    diff = (
        vector_to_array(F.col("probability"))[1]
        - boosting.as_tree_model(ensemble, RELAXED.features).probability()
    )
    assert ensemble.transform(assembled_df).agg(F.max(F.abs(diff))).first()[0] < 1e-9


def test_xgboost_dump_is_parsed_with_single_precision_thresholds(table):
    phone_node = {
        "nodeid": 2,
        "split": "phone_sim",
        "split_condition": 0.5,
        "yes": 3,
        "no": 4,
    }
    phone_node["children"] = [{"nodeid": 4, "leaf": 2.0}, {"nodeid": 3, "leaf": 0.5}]
    name_node = {
        "nodeid": 0,
        "split": "f0",
        "split_condition": 0.800000012,
        "yes": 1,
        "no": 2,
    }
    name_node["children"] = [{"nodeid": 1, "leaf": -1}, phone_node]
    dump = [json.dumps(name_node), json.dumps({"nodeid": 0, "leaf": 0.25})]
    model = from_xgboost_dump(dump, STRICT.features, base_score=1 / (1 + math.e))
    pairs_df = table(
        "name_sim double, phone_sim double", [(0.7999999, 1.0), (0.8, 0.4), (0.8, 0.5)]
    )
    assert_same_rows(pairs_df.select(model.margin()), [(-1.75,), (-0.25,), (1.25,)])
    with pytest.raises(ValueError, match="phone_sim"):
        from_xgboost_dump(dump, RELAXED.features)


def test_training_is_independent_of_partitioning_and_requires_both_classes(messy):
    params = boosting.BoostingParams(trees=3)
    repartitioned_df = messy.examples.repartition(5)
    assert boosting.train_matcher(
        messy.examples, RELAXED, params
    ) == boosting.train_matcher(repartitioned_df, RELAXED, params)
    assert (
        boosting.train_matcher(messy.examples.filter("is_match"), RELAXED, params)
        is None
    )


@pytest.mark.parametrize(
    ("index", "train"),
    [(0, boosting.train_strict_matcher), (1, boosting.train_relaxed_matcher)],
)
def test_trained_matcher_metrics_are_close_to_baseline_on_held_out_states(
    spark, sample, sample_dir, index, train
):
    trained_df = train(spark, sample_dir)
    baseline_df = score_examples(
        sample.examples.filter("state >= 'O'"), [sample.matchers[index]]
    )
    assert_same_rows(
        trained_df.select(*PAIR_KEY, "is_match"),
        baseline_df.select(*PAIR_KEY, "is_match"),
    )
    for metric, baseline in zip(
        accuracy_and_auc(trained_df), accuracy_and_auc(baseline_df)
    ):
        assert metric >= baseline - 0.05


def test_trained_matcher_link_f1_is_close_to_baseline_on_held_out_states(
    spark, sample, sample_dir, tmp_path
):
    links_df = boosting.link_with_trained_matchers(spark, sample_dir, str(tmp_path))
    held_out_df = sample.judged.filter("state >= 'O'")
    metrics, baseline = (
        measure_links(df, held_out_df).filter("source = 'all'").first()
        for df in (links_df, sample.links)
    )
    assert metrics.f1 >= baseline.f1 - 0.06
    saved_matchers = load_matchers(
        boosting.model_table(spark, str(tmp_path)).read(), PASSES
    )
    assert all(matcher.model.leaves for matcher in saved_matchers)


@pytest.mark.parametrize(
    "job",
    [
        boosting.train_strict_matcher,
        boosting.link_with_trained_matchers,
        tune_matchers,
        unsupervised_match_weights,
        predict_prospect_category,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_tuning_evaluates_each_example_once_and_saves_best_models(
    spark, sample, sample_dir, tmp_path
):
    grid = ParamGrid(
        depths=(1, 3), tree_counts=(1, 3), threshold_percents=(50, 99), folds=2
    )
    results = tune_matchers(spark, sample_dir, str(tmp_path), grid).collect()
    example_counts = dict(rows(sample.examples.groupBy("pass_no").count()))
    assert len(results) == 16
    assert all(
        row.tp + row.fp + row.fn + row.tn == example_counts[row.pass_no]
        for row in results
    )
    for spec, model in load_tuned_matchers(spark, str(tmp_path)):
        pass_results = [row for row in results if row.pass_no == spec.number]
        (best,) = (row for row in pass_results if row.is_best)
        assert best.f1 == max(row.f1 for row in pass_results) > 0.85
        assert spec.threshold == best.threshold_pct / 100
        assert len({leaf.tree_no for leaf in model.leaves}) == best.trees
        assert max(len(leaf.tests) for leaf in model.leaves) <= best.depth


def test_predicts_category_for_missing_and_unseen_inputs(table):
    schema = "state string, source string, source_id string, name string, category string, target_category string"
    train_rows = [
        ("CA", "reviews", str(n), f"SHOP{n} PIZZA", "FOOD", "RESTAURANTS")
        for n in range(5)
    ]
    train_rows += [
        ("CA", "hotels", str(n), f"STAY{n} INN", "Hotel", "HOTELS") for n in range(3)
    ]
    test_rows = [
        ("TX", "reviews", "by word", "NEW INN", None, "HOTELS"),
        ("TX", "hotels", "by feed", None, None, "HOTELS"),
        ("TX", "care", "by majority", "", "UNSEEN", "RESTAURANTS"),
    ]
    predicted_df = predict_categories(
        table(schema, test_rows), learn_category_votes(table(schema, train_rows))
    )
    assert_same_rows(predicted_df, [(*row[:3], row[5]) for row in test_rows])


def test_held_out_labels_do_not_leak_into_probabilities(
    spark, sample, sample_dir, tmp_path
):
    for name in SCHEMAS.keys() - {LABEL_TABLE}:
        (tmp_path / f"{name}.parquet").symlink_to(table_path(sample_dir, name))
    flipped_labels_df = sample.tables[LABEL_TABLE].withColumn(
        "is_match", F.col("is_match") == boosting.is_training_state()
    )
    flipped_labels_df.write.parquet(table_path(str(tmp_path), LABEL_TABLE))
    baseline_df, mislabeled_df = (
        boosting.train_strict_matcher(spark, data_dir)
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert (
        rows(mislabeled_df.withColumn("is_match", ~F.col("is_match")))
        == rows(baseline_df)
        != []
    )


def test_held_out_targets_do_not_leak_into_predicted_categories(
    spark, sample, sample_dir, monkeypatch
):
    baseline_df = predict_prospect_category(spark, sample_dir).drop("target_category")
    is_held_out_anchor = (
        (F.col("source") == "anchor")
        & ~boosting.is_training_state()
        & (F.col("category") != "")
    )
    wrong_category = F.when(is_held_out_anchor, "WRONG").otherwise(F.col("category"))
    monkeypatch.setattr(
        sample, "records", sample.records.withColumn("category", wrong_category)
    )
    mislabeled_df = predict_prospect_category(spark, sample_dir)
    assert mislabeled_df.filter("target_category = 'WRONG'").count() > 100
    assert rows(mislabeled_df.drop("target_category")) == rows(baseline_df)
