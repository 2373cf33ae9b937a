"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

The minimum of every ``w`` consecutive ``k``-gram hashes is kept as a fingerprint. Two texts that share ``w + k - 1``
consecutive words therefore share a fingerprint at the same offset within them. Each fingerprint stores its context
words, so a match is extended and verified within the joined row, without reading the text again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.llm.columns import (
    ngram_hashes,
    let,
    lower_ascii,
    map_sliding_windows,
    extract_words,
)
from placelink.llm.frames import document_key, sift, join_document_results
from placelink.operators.frames import prevent_inlining
from placelink.sources.scratch import materialize

# Words consist of digits, letters and any non-ASCII characters. Java matches listed characters faster than ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Texts are winnowed in overlapping chunks of roughly this many words to keep rows small.
_CHUNK_WORDS = 1000

_POSITION_BITS = 31


@dataclass(frozen=True)
class WinnowingScheme:
    """Fingerprinting scheme that detects every shared window of ``shortest`` to ``longest`` words."""

    shortest: int
    longest: int
    gram_words: int

    def fingerprints(self, words: Column) -> Column:
        """Return each ``fingerprint`` with the 0-based ``start`` and ``width`` spanning all windows containing its n-gram."""
        margin = self.longest - self.gram_words

        def winnow(hashes: Column) -> Column:
            def build_fingerprint(sort_key: Column) -> Column:
                index = sort_key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
                fingerprint = (
                    hashes[index].bitwiseXOR(self.shortest).alias("fingerprint")
                )
                return F.struct(
                    fingerprint,
                    (index - margin).alias("start"),
                    F.lit(self.longest + margin).alias("width"),
                )

            # Pack the n-gram's position into the low bits so that ties for a window's minimum hash go to the leftmost.
            sort_keys = F.transform(
                hashes,
                lambda gram_hash, index: F.shiftleft(
                    gram_hash, _POSITION_BITS
                ).bitwiseOR(index),
            )
            min_keys = map_sliding_windows(
                sort_keys, self.shortest - self.gram_words + 1, F.least
            )
            return F.transform(F.array_distinct(min_keys), build_fingerprint)

        return let(ngram_hashes(words, self.gram_words), winnow)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Flag the words in ``docs`` (doc_id, text) that overlap a passage in ``benchmark`` (item_id, text).

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item. Matching ignores ASCII
    case and punctuation. The result is exact, and these columns are added to each row, overwriting existing ones:

    - ``n_words`` and ``n_hit``: the total word count and the number of words inside any matched window;
    - ``spans``: the maximal runs of matched words, as ``start`` (0-based) and ``end`` (exclusive);
    - ``item_ids``: the sorted IDs of the items with a matched window;
    - ``contaminated``: whether any word matched.

    Null and empty texts have no words. Texts are never truncated. Duplicate documents each get a result, duplicate
    items count once, and an item with a null ID still matches but is left out of ``item_ids``. An empty benchmark
    flags nothing, and empty ``docs`` produce empty output.
    """
    window_length = F.least(_word_count(), F.lit(window_words)).alias("window")
    items = benchmark.select("item_id", window_length, "text").filter("window > 0")
    lengths = [row.window for row in items.select("window").distinct().collect()]
    schemes = plan_winnowing(lengths or [window_words], gram_words)

    index = _explode_fingerprints(items, schemes).select(
        "fingerprint", "item_id", "window", _context().alias("item_context")
    )
    index = materialize(index.distinct(), "benchmark")
    candidates = sift(
        _explode_fingerprints(docs.select(document_key(), "text"), schemes),
        index,
        "fingerprint",
    )
    candidates = candidates.select(
        "fingerprint",
        "document",
        F.expr("offset + start AS position"),
        _context().alias("context"),
    )
    hits = _extend_seeds(candidates.join(index, "fingerprint"))

    hit_positions = F.flatten(
        F.transform(
            F.collect_set("run"), lambda run: F.sequence(run["first"], run["last"])
        )
    )
    hits_by_doc = hits.groupBy("document").agg(
        F.sort_array(F.array_distinct(hit_positions)).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return join_document_results(
        docs.withColumn("n_words", _word_count().cast("long")),
        hits_by_doc.select(
            "document",
            F.size("hit").alias("n_hit"),
            _spans(F.col("hit")).alias("spans"),
            "item_ids",
        ),
        lambda result: {
            "n_hit": F.coalesce(result["n_hit"], F.lit(0)).cast("long"),
            "spans": F.coalesce(result["spans"], F.array()),
            "item_ids": F.coalesce(result["item_ids"], F.array()),
            "contaminated": result["n_hit"].isNotNull(),
        },
    )


def plan_winnowing(
    window_lengths: Iterable[int], gram_words: int
) -> list[WinnowingScheme]:
    """Group window lengths into schemes spanning less than 2x each, so short items don't shrink longer items' n-grams."""
    remaining, schemes = sorted(window_lengths), []
    while remaining:
        covered = [length for length in remaining if length < 2 * remaining[0]]
        schemes.append(
            WinnowingScheme(covered[0], covered[-1], min(gram_words, covered[0]))
        )
        remaining = remaining[len(covered) :]
    return schemes


def _word_count() -> Column:
    return F.size(extract_words(F.col("text"), _WORD_PATTERN))


def _explode_fingerprints(
    df: DataFrame, schemes: Sequence[WinnowingScheme]
) -> DataFrame:
    """Explode ``text`` into one row per fingerprint, with the ``words`` and ``offset`` of its chunk."""
    chunk_length = _CHUNK_WORDS + max(scheme.longest for scheme in schemes) - 1

    def split_chunks(words: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(words), F.lit(_CHUNK_WORDS)),
            lambda offset: F.struct(
                offset.alias("offset"),
                F.slice(words, offset + 1, chunk_length).alias("words"),
            ),
        )

    chunks = df.select(
        "*",
        F.inline(
            let(extract_words(lower_ascii(F.col("text")), _WORD_PATTERN), split_chunks)
        ),
    ).drop("text")
    fingerprints = F.concat(
        *(scheme.fingerprints(F.col("words")) for scheme in schemes)
    )
    return chunks.withColumn("found", prevent_inlining(fingerprints)).select(
        *chunks.columns, F.inline("found")
    )


def _context() -> Column:
    """Return the words around a fingerprint, padding positions before the start of its chunk with empty strings."""
    pad_length = F.greatest(-F.col("start"), F.lit(0))
    context_words = F.slice(
        "words", F.col("start") + pad_length + 1, F.col("width") - pad_length
    )
    return F.concat(F.array_repeat(F.lit(""), pad_length), context_words)


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Extend each seed to the ``run`` of words matching in both contexts. Drop runs shorter than the item's window."""
    match_mask = F.zip_with(
        "context",
        "item_context",
        lambda word, item_word: F.when(
            (word == item_word) & (word != ""), "="
        ).otherwise("."),
    )
    compared = seeds.select(
        "document",
        "item_id",
        "position",
        "window",
        F.array_join(match_mask, "").alias("equal"),
    )
    matches = compared.withColumn(
        "at", F.position(F.repeat(F.lit("="), F.col("window")), "equal")
    ).filter("at > 0")
    run_start = F.col("position") + F.col("at") - 1
    run_length = F.length(F.substring_index(F.substr("equal", "at"), ".", 1))
    run = F.struct(run_start.alias("first"), (run_start + run_length - 1).alias("last"))
    return matches.select("document", "item_id", run.alias("run"))


def _spans(positions: Column) -> Column:
    """Merge consecutive positions in a sorted array into ``[start, end)`` spans."""
    next_positions = F.transform(positions, lambda position: position + 1)
    starts = F.array_except(positions, next_positions)
    ends = F.array_except(next_positions, positions)
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
