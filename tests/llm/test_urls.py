"""Tests for URL classification. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from placelink.llm.urls import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    generate_text,
    with_extra_columns,
)
from tests.support import rows

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
]


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        host = generate_text(rng.random(), 1)
        path_segments = generate_text(rng.random(), 2).split()
        is_blocked = rng.random() < 0.15
        if is_blocked and rng.random() < 0.5:
            host += rng.choice(["casino", "-pills", "betting"])
        elif is_blocked:
            path_segments.append("free-jackpot")
        yield f"https://{host}.example/{'/'.join(path_segments)}", is_blocked


def test_model_generalizes_to_unseen_hosts_and_paths(table):
    model = train_url_model(
        with_extra_columns(
            table(
                LABELLED_SCHEMA,
                [*generate_labelled_urls(0, 600), (None, True), ("x", None)],
            ),
            "label",
        )
    )
    classified_df = classify_urls(
        table(LABELLED_SCHEMA, generate_labelled_urls(1, 1000)), model
    )
    block_rates = dict(
        classified_df.groupBy("blocked")
        .agg(F.avg((F.col("verdict") == BLOCK).cast("int")))
        .collect()
    )
    assert block_rates[True] > 0.97 and block_rates[False] < 0.01
    assert_no_python_udfs(classified_df)


def test_training_sample_is_bounded_and_ignores_order_and_duplicates(table):
    examples = list(generate_labelled_urls(0, 300))
    first_model, second_model = (
        train_url_model(table(LABELLED_SCHEMA, dataset), max_examples=5)
        for dataset in (examples, examples[::-1] * 2)
    )
    assert first_model.weights == pytest.approx(second_model.weights, abs=1e-4)
    assert 0 < sum(weight != 0 for weight in first_model.weights) < 10 * 150


@pytest.mark.parametrize(
    ("examples", "verdict"),
    [([], ALLOW), ([("://b", False)], ALLOW), ([("://b", True)], BLOCK)],
)
def test_empty_or_single_class_labels_yield_constant_model(table, examples, verdict):
    classified_df = classify_urls(
        table("url string", [("http://c.example/",)]),
        train_url_model(table(LABELLED_SCHEMA, examples)),
    )
    assert classified_df.first().verdict == verdict


def test_url_parsing_and_rule_matching(table):
    long_path = "/" + "é" * 200_000
    cases = [
        (
            "http://A.Example.NET/en/X?q=/de/#f",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        ("http://net/", "net", "/", "net/", BLOCK),
        ("http://example.net", "example.net", "", None, ALLOW),
        ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
        ("http://planet/", "planet", "/", None, ALLOW),
        (
            "x://É.example.com/de/a://b",
            "É.example.com",
            "/de/a://b",
            "example.com/de/",
            BLOCK,
        ),
        ("http://example.com?to=/de/", "example.com", "", None, ALLOW),
        (f"http://example.org{long_path}", "example.org", long_path, None, ALLOW),
        *[
            ("example.net/", "", "", None, ALLOW),
            ("", "", "", None, ALLOW),
            *[(None, "", "", None, ALLOW)] * 2,
        ],
    ]
    pages_df = with_extra_columns(
        table("url string", [case[:1] for case in cases]), "host", "verdict"
    )
    classified_df = classify_urls(pages_df, UrlModel(-1.0), RULES)
    assert rows(classified_df.select("url", "host", "path", "rule", "verdict")) == rows(
        cases
    )
    assert_extra_columns_preserved(classified_df)
    assert classify_urls(pages_df.limit(0), UrlModel(0.0)).count() == 0


def test_rules_override_model_and_block_takes_precedence_on_tie(table):
    pages_df = table(
        "url string", [("h://a.example/",), ("h://b.example/",), ("h://c.example/",)]
    )
    rules = [
        UrlRule(ALLOW, "a.example"),
        UrlRule(ALLOW, "b.example"),
        UrlRule(BLOCK, "b.example"),
    ]
    assert [
        row.verdict
        for row in sorted(classify_urls(pages_df, UrlModel(3.0), rules).collect())
    ] == [ALLOW, BLOCK, BLOCK]
