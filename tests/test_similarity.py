import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placelink.functions import similarity
from placelink.functions.shingles import band_keys, jaccard, shingles


def reference_jaro_winkler(left: str | None, right: str | None) -> float:
    left, right = left or "", right or ""
    window = max(0, max(len(left), len(right)) // 2 - 1)
    matched_indices = []
    for i, char in enumerate(left):
        candidates = [
            j
            for j in range(len(right))
            if abs(i - j) <= window and right[j] == char and j not in matched_indices
        ]
        matched_indices += candidates[:1]
    if not matched_indices:
        return 0.0
    matches = len(matched_indices)
    transpositions = (
        sum(
            right[a] != right[b]
            for a, b in zip(matched_indices, sorted(matched_indices))
        )
        // 2
    )
    jaro = (
        matches / len(left)
        + matches / len(right)
        + (matches - transpositions) / matches
    ) / 3
    return (
        jaro + len(os.path.commonprefix([left, right])[:4]) * 0.1 * (1 - jaro)
        if jaro > 0.7
        else jaro
    )


def scores(pairs):
    columns = (pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1))
    return similarity.jaro_winkler(*columns).to_pylist()


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        ("MARTHA", "MARHTA", 0.961111111),
        ("DWAYNE", "DUANE", 0.84),
        ("DIXON", "DICKSONX", 0.813333333),
        ("JOES PIZZA", "JOES PIZZERIA", 0.953846154),
        ("ABCDEF", "BCADEF", 0.944444444),
        ("ABCDEFGH", "ABXXXXXX", 0.5),
        ("Hotel", "HOTEL", 0.466666667),
        ("AB", "BA", 0.0),
        ("A", "A", 1.0),
        ("", "", 0.0),
        (None, "A", 0.0),
        ("🍕A", "🍔A", 0.666666667),
    ],
)
def test_known_scores(left, right, expected):
    assert scores([(left, right)]) == [expected]


TEXTS = (
    st.none()
    | st.text("AB é😀\0", max_size=12)
    | st.text("ABC", min_size=60, max_size=70)
    | st.text(max_size=150)
)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=12))
def test_batch_scores_match_reference_implementation(pairs):
    assert scores(pairs) == pytest.approx(
        [reference_jaro_winkler(*pair) for pair in pairs], abs=1e-9
    )
    assert scores(pairs) == scores([pair[::-1] for pair in pairs])


def test_batch_with_large_alphabet_is_scored_in_chunks():
    texts = [
        "".join(chr(0x4E00 + (7 * row + offset) % 20_000) for offset in range(12))
        for row in range(3000)
    ]
    pairs = [(text, text[1:] + "X") for text in texts]
    assert scores(pairs) == pytest.approx(
        [reference_jaro_winkler(*pair) for pair in pairs], abs=1e-9
    )


@pytest.mark.parametrize("floor", [0.3, 0.65, 0.75, 0.8, 0.9, 1.0])
def test_signature_prefilter_has_no_false_negatives(table, floor):
    rng = random.Random(0)
    pairs = []
    for _ in range(5000):
        text = "".join(rng.choices("AAEIORST 01aé😀", k=rng.randrange(1, 25)))
        edited = "".join(
            char if rng.random() < 0.6 else rng.choice(["", "X", "QK", "A"])
            for char in text
        )
        pairs.append((text, text[: rng.randrange(5)] + edited))
    scored_df = table(
        "a string, b string, score double",
        [(*pair, score) for pair, score in zip(pairs, scores(pairs))],
    )
    signatures_df = similarity.with_text_signatures(scored_df, "a", "b")
    rejected_df = signatures_df.filter(
        ~similarity.may_be_similar("a", "b", floor).eqNullSafe(True)
    )
    assert rejected_df.filter(F.col("score") >= floor).collect() == []


def test_signature_prefilter_rejects_unrelated_names(table):
    names_df = table(
        "a string, b string",
        [("JOES PIZZA", "BLUE HERON INN"), ("東京ラーメン", "ЧАЙНАЯ")],
    )
    signatures_df = similarity.with_text_signatures(names_df, "a", "b")
    assert signatures_df.filter(similarity.may_be_similar("a", "b", 0.8)).isEmpty()


def test_numeric_similarity_decays_linearly(table):
    pairs_df = table(
        "a double, b double",
        [(1000.0, b) for b in (1000.0, 1050.0, 900.0, 1200.0, 1500.0, None)],
    )
    default_score = similarity.numeric_similarity(F.col("a"), F.col("b"))
    custom_score = similarity.numeric_similarity(
        F.col("a"), F.col("b"), scale=50, offset=25, origin=-50
    )
    assert [
        tuple(row) for row in pairs_df.select(default_score, custom_score).collect()
    ] == [
        (1, 0.75),
        (0.75, 1),
        (0.5, 0),
        (0, 0),
        (0, 0),
        (0, 0),
    ]


def test_shingles_count_code_points(table):
    texts_df = table("a string, b string", [("A😀B\nC", "A😀B\nD")])
    row = texts_df.select(shingles("a"), jaccard(shingles("a"), shingles("b"))).first()
    assert tuple(row) == (["A😀B", "😀B\n", "B\nC"], 0.5)


def test_band_keys_depend_only_on_shingle_set(table):
    texts_df = table(
        "text string", [("ABABA",), ("XYZ",), ("BABAB",), ("ABAC",)]
    ).coalesce(1)
    keys, _, same_set_keys, other_set_keys = (
        row[0] for row in texts_df.select(band_keys("text", 6, 5)).collect()
    )
    assert len(keys) == 6
    assert keys == same_set_keys != other_set_keys
