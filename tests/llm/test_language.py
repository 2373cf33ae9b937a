import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from placelink.llm import frames, jobs
from placelink.llm.language import identify_language, learn_profiles
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows, rows


def reference_profile(texts, size):
    counts = Counter()
    for word in "".join(
        c.lower()[0] if c.isalpha() else " " for c in " ".join(texts)
    ).split():
        counts.update(
            f" {word} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(word) + 3 - n)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_prediction(text, profiles, size):
    ngrams = reference_profile([text], size)

    def rank_distance(profile):
        return sum(
            abs(profile.index(ngram) - rank) if ngram in profile else size
            for rank, ngram in enumerate(ngrams)
        )

    min_distance, lang = min(
        (rank_distance(profile), lang) for lang, profile in profiles.items()
    )
    return lang, 1 - min_distance / (size * len(ngrams))


def test_profiles_and_distances_match_brute_force(table, docs_of, sample_docs):
    examples = sample_docs.select("text", "lang").limit(60).collect()
    examples += [(generate_text(0, 90_000), "xx"), ("ПРИВЕТ, мир 𐐀", "ru")]
    profiles = learn_profiles(table("text string, lang string", examples), size=80)
    assert profiles == {
        lang: reference_profile([t for t, label in examples if label == lang], 80)
        for _, lang in set(examples)
    }

    texts = [text for text, _ in examples[-20:]] + ["the", "İ", "x1y"]
    predicted = identify_language(docs_of(texts), profiles, size=80).drop("text")
    assert_same_rows(
        predicted,
        [
            (n, *reference_prediction(text, profiles, 80))
            for n, text in enumerate(texts)
        ],
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, sample_docs, tmp_path
):
    predicted = jobs.predicted_languages(spark, sample_dir).collect()
    labels = dict(sample_docs.select("doc_id", "lang").collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predicted
    )
    assert all(0 <= row.score <= 1 for row in predicted)
    correct = [row.lang_pred == labels[row.doc_id] for row in predicted if row.held_out]
    assert sum(correct) > 0.95 * len(correct) > 0

    is_held_out = F.col("doc_id").isin(
        [row.doc_id for row in predicted if row.held_out]
    )
    relabelled = sample_docs.withColumn(
        "lang", F.when(is_held_out, "wrong").otherwise(F.col("lang"))
    )
    relabelled.write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(jobs.predicted_languages(spark, str(tmp_path))) == rows(predicted)


def test_handles_edge_case_rows(table, docs_of):
    examples = table(
        "text string, lang string",
        [("ab", "y"), ("ab", "x"), ("12", "z"), (None, "z"), ("ab", None)],
    )
    profiles = learn_profiles(with_extra_columns(examples, "gram"))
    assert list(profiles) == ["x", "y"]
    docs = docs_of(
        [(1, None), (2, ""), (3, "12 ... ½"), (None, "AB"), (None, "AB"), (4, "語")]
    )
    predicted = identify_language(with_extra_columns(docs, "score", "lang"), profiles)
    expected = [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (None, "x", 1.0),
        (None, "x", 1.0),
        (4, "x", 0.0),
    ]
    assert rows(predicted.select("doc_id", "lang_pred", "score")) == rows(expected)
    assert_extra_columns_preserved(predicted)

    assert rows(
        identify_language(docs_of(["ab"]), learn_profiles(examples.limit(0)))
    ) == [(0, "ab", "und", 0.0)]
    assert identify_language(docs_of([]), profiles).count() == 0


def test_rejects_too_many_distinct_languages(table, monkeypatch):
    monkeypatch.setattr(frames, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="column of languages"):
        learn_profiles(
            table("text string, lang string", [("a", "x"), ("a", "y"), ("a", "z")])
        )
