import itertools
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from placelink.llm import jobs
from placelink.llm.quality import (
    LanguageReference,
    fit_references,
    js_divergence,
    evaluate_quality,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    generate_text,
    with_extra_columns,
)
from tests.support import rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(sample_docs):
    return fit_references(sample_docs)


def test_base_counts_match_brute_force(docs_of):
    rng = random.Random(0)
    fragments = ["a", "b", "a ", "b ", "\n", "😀", "#<", "\t", "\xa0", "\r\n", "\x0b"]
    weights = [1, 1, 12, 6, 4, 1, 1, 1, 1, 1, 1]
    texts = [
        "".join(rng.choices(fragments, weights, k=rng.randint(0, 90)))
        for _ in range(300)
    ]
    repeat_template = "p q r s t {} p q r s t"
    texts += [
        None,
        "",
        repeat_template.format(generate_text(0, 40)),
        repeat_template.format(generate_text(0, 39)),
        "x " * 50_000,
        generate_text(1, 50_000),
    ]
    result_df = evaluate_quality(docs_of(texts), references=[])
    assert rows(result_df.select("doc_id", *COUNT_COLUMNS)) == rows(
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    )
    assert (
        result_df.filter("kept = base_failed OR class_distance IS NOT NULL").count()
        == 0
    )


def test_js_divergence_matches_known_values(spark):
    cases = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    actual = (
        spark.range(1)
        .select(*(js_divergence(F.lit(left), F.lit(right)) for left, right in cases))
        .first()
    )
    assert list(actual) == pytest.approx([0, 1, 1.5 - 0.75 * math.log2(3)])


def test_fit_references_aggregates_all_texts_per_language(table):
    docs = [
        ("a b a Lengthiest 1", "x"),
        ("b, a\n!", "x"),
        (None, "x"),
        ("c c c c c c c c", None),
        ("d", "tiny"),
    ]
    tiny_reference, reference = fit_references(
        table("text string, lang string", docs), common_words=2, min_words=5
    )
    assert (reference.lang, reference.words, reference.word_shares) == (
        "x",
        ["a", "!"],
        [3 / 8, 1 / 8],
    )
    assert reference.class_shares == [count / 24 for count in (14, 5, 1, 1, 1, 1, 1)]
    assert not reference.is_scant and tiny_reference == LanguageReference(
        "tiny", [1, 0, 0, 0, 0, 0, 0], ["d"], [1], is_scant=True
    )


def test_low_resource_reference_applies_only_to_its_own_language(table):
    # Both languages are synthetic: one short word alternates with unique long words.
    def build_text(short_word, length):
        suffixes = map("".join, itertools.product("abcdefghij", repeat=3))
        return " ".join(
            f"{short_word} lengthy{suffix}"
            for suffix in itertools.islice(suffixes, length)
        )

    docs = [
        (1, build_text("the", 900), "wide"),
        (2, build_text("zu", 100), "rare"),
        (3, build_text("zu", 100), None),
    ]
    result_df = evaluate_quality(table("doc_id long, text string, lang string", docs))
    expected = [(1, "wide", True), (2, "rare", True), (3, "wide", False)]
    assert rows(result_df.select("doc_id", "nearest_lang", "kept")) == expected


def test_rejects_corrupted_variants_of_valid_text(docs_of, sample_docs, references):
    valid_doc = min(
        evaluate_quality(sample_docs, references)
        .filter("kept AND n_words BETWEEN 400 AND 900")
        .collect()
    )
    words = valid_doc.text.split()
    common_words = {word for reference in references for word in reference.words}
    # Synthetic variants, deliberately corrupted for this test.
    corrupted_texts = [
        valid_doc.text.upper(),
        " | ".join(words),
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word} {i * 7919}" for i, word in enumerate(words)),
        " ".join(word for word in words if word not in common_words),
    ]
    results = (
        evaluate_quality(docs_of([valid_doc.text, *corrupted_texts]), references)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.base_failed, row.kept) for row in results] == [(False, True)] + [
        (False, False)
    ] * len(corrupted_texts)
    assert results[0].nearest_lang == valid_doc.lang


def test_rejects_keyword_lists_at_or_above_length_threshold(docs_of, references):
    # Synthetic keyword lists that contain no common words.
    lengths = (49, 50, 80, 130)
    result_df = evaluate_quality(
        docs_of([(length, generate_text(length, length)) for length in lengths]),
        references,
    )
    assert rows(result_df.select("doc_id", "base_failed", "kept")) == rows(
        (n, False, n < 50) for n in lengths
    )


def test_short_texts_skip_length_dependent_checks(docs_of, references):
    results = (
        evaluate_quality(
            docs_of(["A B C D E F G H I J", generate_text(0, 20)]), references
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.class_distance is None, row.word_distance is None, row.kept)
        for row in results
    ] == [
        (True, True, True),
        (False, True, True),
    ]


def test_job_agrees_with_held_out_labels(spark, sample_dir):
    labelled_df = jobs.quality_verdicts(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.filter("n_words >= 10")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.3


def test_handles_null_empty_and_duplicate_rows(table, references):
    edge_cases = [
        (None, None, None),
        (1, "", "en"),
        (2, generate_text(0, 20), None),
        (2, generate_text(0, 20), None),
    ]
    docs_df = with_extra_columns(
        table("doc_id long, text string, lang string", edge_cases), "kept", "N_WORDS"
    )
    expected = [(None, 0, False), (1, 0, False), (2, 20, True), (2, 20, True)]
    for result_df in (evaluate_quality(docs_df, references), evaluate_quality(docs_df)):
        assert rows(result_df.select("doc_id", "n_words", "kept")) == rows(expected)
    assert_extra_columns_preserved(result_df)
    assert_no_python_udfs(result_df)
    assert evaluate_quality(docs_df.limit(0)).count() == 0
