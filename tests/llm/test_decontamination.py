import random
import re

import pytest
from pyspark.sql import functions as F

from placelink.llm import jobs
from placelink.llm.columns import extract_words
from placelink.llm.decontamination import (
    WinnowingScheme,
    find_contamination,
    plan_winnowing,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    run_sql_definition,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows, rows, session_setting

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


@pytest.fixture
def benchmark_of(docs_of):
    return lambda texts: docs_of(texts).toDF("item_id", "text")


def brute_force_contamination(texts, items, window):
    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )

    ngram_index = {}
    for item_id, item in enumerate(map(tokenize, items)):
        for start in range(max(len(item) - window + 1, bool(item))):
            ngram_index.setdefault(tuple(item[start : start + window]), set()).add(
                item_id
            )
    for doc_id, doc in enumerate(map(tokenize, texts)):
        spans = [
            (s, e)
            for s in range(len(doc))
            for e in range(s + 1, min(s + window, len(doc)) + 1)
        ]
        matches = [
            (start, end) for start, end in spans if tuple(doc[start:end]) in ngram_index
        ]
        hit_positions = {pos for start, end in matches for pos in range(start, end)}
        item_ids = {
            item_id
            for start, end in matches
            for item_id in ngram_index[tuple(doc[start:end])]
        }
        yield doc_id, len(doc), len(hit_positions), sorted(item_ids), bool(
            hit_positions
        )


@pytest.mark.parametrize(
    ("window", "gram", "item_lengths"),
    [(10, 5, (10, 30)), (10, 5, (0, 14)), (7, 2, (5, 20))],
)
def test_matches_brute_force_on_repetitive_texts(
    spark, docs_of, benchmark_of, window, gram, item_lengths
):
    rng = random.Random(window + item_lengths[0])

    def make_text(length):
        words = rng.choices(
            ["a", "A", "b", "É", "é", "7"], [8, 8, 8, 1, 1, 1], k=length
        )
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    texts = [make_text(rng.randint(0, 80)) for _ in range(60)] + [make_text(3500)]
    items = [make_text(rng.randint(*item_lengths)) for _ in range(40)]
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result = find_contamination(docs_of(texts), benchmark_of(items), window, gram)
        assert_same_rows(
            result.select(*RESULT_COLUMNS),
            brute_force_contamination(texts, items, window),
        )


def test_detects_passage_at_any_offset_in_long_text(docs_of, benchmark_of):
    item = generate_text("item", 12)
    starts = [0, *range(985, 1003), 60_000]
    docs = docs_of(
        [(start, f"{generate_text(0, start)} {item.upper()}") for start in starts]
    )
    result = find_contamination(docs, benchmark_of([item]))
    assert {row.doc_id: row.spans for row in result.collect()} == {
        start: [(start, start + 12)] for start in starts
    }


def test_ignores_overlap_shorter_than_window_and_reports_disjoint_spans(
    docs_of, benchmark_of
):
    item = generate_text("item", 30).split()
    texts = [" ".join(item[3:12]), " ".join([*item[:10], "gap", *item[15:27]])]
    result = find_contamination(docs_of(texts), benchmark_of([" ".join(item)]))
    assert {row.doc_id: row.spans for row in result.collect()} == {
        0: [],
        1: [(0, 10), (11, 23)],
    }


def test_winnowing_density_is_about_two_sevenths(docs_of):
    fingerprints = WinnowingScheme(10, 10, 5).fingerprints(extract_words(F.col("text")))
    assert docs_of([generate_text(0, 7000)]).select(F.size(fingerprints)).first()[
        0
    ] == pytest.approx(2000, rel=0.05)
    assert plan_winnowing([10, 1, 9, 4], 5) == [
        WinnowingScheme(1, 1, 1),
        WinnowingScheme(4, 4, 4),
        WinnowingScheme(9, 10, 5),
    ]


def test_handles_edge_case_rows(docs_of, benchmark_of):
    docs = docs_of(
        [
            (1, None),
            (2, ""),
            (None, "x y"),
            (3, "x y z"),
            (3, "x y z"),
            (3, "z"),
            (4, "q"),
        ]
    )
    items = benchmark_of([(7, "X, y"), (7, "X, y"), (None, "q"), (8, None), (9, "...")])
    result = find_contamination(
        with_extra_columns(docs, "n_hit", "spans", "item_id"),
        with_extra_columns(items, "doc_id", "window"),
    )
    assert rows(result.select(*RESULT_COLUMNS)) == rows(
        [
            *[(1, 0, 0, [], False), (2, 0, 0, [], False), (None, 2, 2, [7], True)],
            *[
                (3, 3, 2, [7], True),
                (3, 3, 2, [7], True),
                (3, 1, 0, [], False),
                (4, 1, 1, [], True),
            ],
        ]
    )
    assert_extra_columns_preserved(result)
    assert_no_python_udfs(result)


def test_handles_empty_tables(docs_of, benchmark_of):
    assert find_contamination(docs_of([]), benchmark_of(["a"])).count() == 0
    assert rows(
        find_contamination(docs_of(["a"]), benchmark_of([])).select(*RESULT_COLUMNS)
    ) == [(0, 1, 0, [], False)]


def test_job_matches_sql_definition(spark, sample_dir):
    result = jobs.benchmark_contamination(spark, sample_dir)
    expected = run_sql_definition("benchmark_contamination", sample_dir)
    assert result.columns == expected.column_names and any(
        expected["contaminated"].to_pylist()
    )
    assert_same_rows(result, expected)
