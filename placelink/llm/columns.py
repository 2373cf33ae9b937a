"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regexes, whitespace is the space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``. Otherwise a lambda would re-evaluate it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract the words of ``text``, delimited by ASCII whitespace by default. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def split_lines(text: Column) -> Column:
    """Split ``text`` into lines, keeping empty lines."""
    return F.split(text, "\n", -1)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Chaining 26 ``replace`` calls is ten times faster than ``translate``."""
    replaced = text
    for letter in string.ascii_uppercase:
        replaced = F.replace(replaced, F.lit(letter), F.lit(letter.lower()))
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        replaced
    )


def map_sliding_windows(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` values with ``combine``. Indexing is several times faster than slicing."""

    def map_windows(array: Column) -> Column:
        def reduce_window(first: Column, index: Column) -> Column:
            return reduce(
                combine, (array[index + offset] for offset in range(1, width)), first
            )

        return F.transform(
            F.slice(array, 1, F.greatest(F.size(array) - width + 1, F.lit(0))),
            reduce_window,
        )

    return let(values, map_windows)


def ngram_hashes(words: Column, gram_words: int) -> Column:
    """Hash each word n-gram to 64 bits by XORing its word hashes, each shifted left by its distance from the end."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return map_sliding_windows(
        hashes,
        gram_words,
        lambda acc, word_hash: F.shiftleft(acc, 1).bitwiseXOR(word_hash),
    )


def sequence_from_one(stop: Column) -> Column:
    """Return the integers from 1 to ``stop`` inclusive, or an empty array if ``stop`` is less than 1."""
    return F.when(stop >= 1, F.sequence(F.lit(1), stop)).otherwise(
        F.array().cast("array<int>")
    )


def array_sum(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
