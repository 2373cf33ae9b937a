"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, SDAIR 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) in a text's lowercased words, including word
boundaries. Profiles are compared by out-of-place distance: the sum of the rank differences of their n-grams.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelink.llm.arrays import concat_ranges
from placelink.llm.frames import collect_languages, with_struct_fields

UNDETERMINED = "und"
PROFILE_SIZE = 1000

_SPACE = ord(" ")
_CHARACTER_BITS = 21

# N-grams are counted in chunks of this many characters to bound task memory.
_CHUNK_CHARS = 1 << 18

Profiles = Mapping[str, Sequence[str]]
NgramCounts = tuple[np.ndarray, np.ndarray]


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Return the ``size`` most frequent n-grams per ``lang``, counted over the full texts of ``docs`` (text, lang).

    Rows with no language or no letters are ignored. Duplicate rows are counted each time. Frequency ties are
    broken by length (shortest first), then by code point order.
    """
    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    counts = labelled.mapInArrow(
        _count_by_language, "lang string, gram long, count long"
    )
    counts = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    top_ngrams = (
        counts.withColumn("rank", rank).filter(F.col("rank") <= size).groupBy("lang")
    )
    top_ngrams = top_ngrams.agg(
        F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    )
    return {
        lang: [_unpack_ngram(ngram) for ngram in ngrams]
        for lang, ngrams in collect_languages(top_ngrams)
    }


def identify_language(
    docs: DataFrame, profiles: Profiles, size: int = PROFILE_SIZE
) -> DataFrame:
    """Add ``lang_pred``, the language whose profile is nearest to that of the full ``text``, and its ``score``.

    An n-gram missing from a language's profile incurs a penalty of ``size``. The score is
    ``1 - distance / max_distance``. Null texts and texts without letters get ``und`` and 0, as do all texts if
    ``profiles`` is empty. Ties are broken by language name. Predictions depend only on the text, so duplicate rows
    get the same result. Existing columns with the same names are replaced. Empty input returns no rows.
    """
    languages = sorted(profiles)
    entries = [
        (_pack_ngram(ngram), lang_id, rank)
        for lang_id, language in enumerate(languages)
        for rank, ngram in enumerate(profiles[language][:size])
    ]
    known_ngrams, known_lang_ids, known_ranks = (
        np.array(sorted(entries), np.int64).reshape(-1, 3).T.copy()
    )

    def find_nearest_language(
        text: str | None, letter_table: np.ndarray
    ) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text or "", letter_table)
        if not len(ngrams) or not languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[:size]]
        match_starts = np.searchsorted(known_ngrams, profile)
        match_counts = np.searchsorted(known_ngrams, profile, "right") - match_starts
        match_indices = concat_ranges(match_starts, match_counts)
        rank_distances = np.abs(
            known_ranks[match_indices]
            - np.repeat(np.arange(len(profile)), match_counts)
        )
        similarities = np.bincount(
            known_lang_ids[match_indices], size - rank_distances, len(languages)
        )
        return languages[similarities.argmax()], similarities.max() / (
            size * len(profile)
        )

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letter_table = _letter_table()
        prediction_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        for texts in batches:
            yield pa.array(
                [find_nearest_language(text.as_py(), letter_table) for text in texts],
                prediction_type,
            )

    return with_struct_fields(
        docs, F.arrow_udf(predict, "lang_pred string, score double")("text")
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter_table = _letter_table()
    for batch in batches:
        texts_by_lang = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_lang[lang].append(text)
        while texts_by_lang:
            lang, texts = texts_by_lang.popitem()
            ngrams, counts = _count_ngrams(" ".join(texts), letter_table)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "count": counts}
            )


def _letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.int64)
    letters = np.flatnonzero(
        np.strings.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))
    )
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table


def _count_ngrams(text: str, letter_table: np.ndarray) -> NgramCounts:
    """Return a text's distinct n-grams, packed into integers and sorted, along with their counts."""
    text = f" {text}  "
    starts = range(0, len(text) - 2, _CHUNK_CHARS)
    chunk_counts = [
        _count_chunk_ngrams(text[start : start + _CHUNK_CHARS + 2], letter_table)
        for start in starts
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    distinct_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return distinct_ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _count_chunk_ngrams(text: str, letter_table: np.ndarray) -> NgramCounts:
    """Count the n-grams that start before the last two characters."""
    code_points = letter_table[np.frombuffer(text.encode("utf-32-le"), "<u4")]
    first = code_points[:-2]
    second = code_points[1:-1]
    third = code_points[2:]
    bigrams = first << _CHARACTER_BITS | second
    trigrams = bigrams << _CHARACTER_BITS | third
    first_is_letter = first != _SPACE
    second_is_letter = second != _SPACE
    return np.unique(
        np.concatenate(
            [
                first[first_is_letter],
                bigrams[first_is_letter | second_is_letter],
                trigrams[second_is_letter],
            ]
        ),
        return_counts=True,
    )


def _pack_ngram(ngram: str) -> int:
    return sum(
        ord(character) << _CHARACTER_BITS * i
        for i, character in enumerate(reversed(ngram))
    )


def _unpack_ngram(packed: int) -> str:
    return (
        _unpack_ngram(packed >> _CHARACTER_BITS) + chr(packed % (1 << _CHARACTER_BITS))
        if packed
        else ""
    )
