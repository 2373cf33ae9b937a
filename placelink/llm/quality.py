"""Quality rules that compare a document's character-class and common-word distributions to language references.

Prose in a given language has stable frequencies of capitals, spaces, punctuation and its most common words.
All-caps text, menus, markup and keyword lists do not. References are fitted on the whole corpus. Each document is
then scored row by row, so no text is shuffled.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelink.llm.columns import (
    WORD_PATTERN,
    ngram_hashes,
    let,
    split_lines,
    sequence_from_one,
    array_sum,
    extract_words,
)
from placelink.llm.frames import collect_languages, with_struct_fields

# The character classes are plain letters, spaces, the four rarer classes below, and a catch-all.
_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_RARER_CLASSES = {
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "breaks": r"\x09-\x0D",
    "punctuation": r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，""",
}
_CLASS_COUNT = len(_RARER_CLASSES) + 3

_SYMBOL = "[#*$%&|<>]"
_REFERENCES_SCHEMA = (
    "array<struct<lang string, class_shares array<double>, words array<string>, word_shares array<double>, "
    "is_scant boolean>>"
)


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of a language's character classes, and of its common ``words`` among all its words.

    ``is_scant`` marks a reference fitted on too little text to generalize. It applies only to documents with the
    same ``lang``.
    """

    lang: str
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]
    is_scant: bool = False


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and both Jensen-Shannon distances, and the minimum length for each distance test."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_class_distance: float = 0.22
    max_word_distance: float = 0.3
    class_test_min_chars: int = 50
    word_test_min_words: int = 50


def fit_references(
    docs: DataFrame,
    common_words: int = 24,
    max_word_length: int = 6,
    min_words: int = 1000,
) -> list[LanguageReference]:
    """Fit one reference per ``lang``, setting ``is_scant`` for languages with fewer than ``min_words`` words.

    The common words are the most frequent unnormalized words of up to ``max_word_length`` characters, with ties broken
    lexicographically. All other words share one additional bin. Rows without text or language are ignored.
    """
    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    classes = labelled.select(
        "lang",
        F.posexplode(_count_character_classes(F.col("text"))).alias("class", "count"),
    )
    classes = (
        classes.groupBy("lang", "class")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
    )
    classes = classes.agg(
        F.sort_array(F.collect_list(F.struct("class", "count")))["count"].alias(
            "classes"
        )
    )

    tokens = labelled.select(
        "lang", F.explode(extract_words(F.col("text"))).alias("word")
    )
    counts = tokens.groupBy(
        "lang", F.when(F.length("word") <= max_word_length, F.col("word")).alias("word")
    ).count()
    # The language total (keyed by the empty string) always ranks first, so a single top-k also returns it.
    entries = counts.select(
        "lang",
        "count",
        F.explode(F.array_compact(F.array(F.lit(""), "word"))).alias("word"),
    )
    entries = entries.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = (
        entries.withColumn("rank", rank)
        .filter(F.col("rank") <= common_words + 1)
        .groupBy("lang")
    )
    top_words = top_words.agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("entries")
    )

    references = []
    for lang, (total, *words), class_counts in collect_languages(
        top_words.join(classes, "lang")
    ):
        class_shares = [count / sum(class_counts) for count in class_counts]
        word_shares = [entry["count"] / total["count"] for entry in words]
        is_scant = total["count"] < min_words
        references.append(
            LanguageReference(
                lang,
                class_shares,
                [entry.word for entry in words],
                word_shares,
                is_scant,
            )
        )
    return references


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Score each ``text`` against the nearest of the ``references``, which are fitted on ``docs`` by default.

    Adds the following columns, overwriting any with the same names:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and duplicate an earlier
      line) and ``n_repeat_words`` (words covered by an n-gram that occurs more than once);
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``nearest_lang``, and the ``class_distance`` and ``word_distance`` to its reference, between 0 and 1;
    - ``kept``: whether the text passes the base rules and is within both thresholds for some reference. The word
      threshold applies both to the per-word distribution and to all common words pooled against the other words.

    A distance is null, and does not cause rejection, if the text is too short for it or there is no reference. Each
    threshold is raised by the divergence expected from sampling noise at that text length. A document's ``lang`` is
    used only to enable that language's reference if it is marked ``is_scant``. Ties between references are broken by
    language name. Null and empty texts have no words and fail. Long texts are not truncated, duplicate rows get
    identical results, and empty input yields an empty DataFrame.
    """
    references = fit_references(docs) if references is None else references
    text = F.coalesce("text", F.lit(""))
    lang = (F.col("lang") if "lang" in docs.columns else F.lit(None)).cast("string")
    scored = with_struct_fields(
        docs,
        let(
            extract_words(text),
            lambda words: _compute_metrics(text, lang, words, references, rules),
        ),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    return scored.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & F.col("kept")}
    )


def js_divergence(left: Column, right: Column) -> Column:
    """Compute the Jensen-Shannon divergence of two probability arrays, in bits. The distance is its square root."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    return F.greatest(
        array_sum(F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p)))
        / 2,
        F.lit(0.0),
    )


def _compute_metrics(
    text: Column,
    lang: Column,
    words: Column,
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> Column:
    lines_with_words = F.filter(
        split_lines(text), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": let(
            lines_with_words,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
    }
    return let(
        _nearest_reference(text, lang, words, references, rules),
        lambda nearest: F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            nearest["lang"].alias("nearest_lang"),
            F.round(F.sqrt(nearest["of_classes"]), 9).alias("class_distance"),
            F.round(F.sqrt(nearest["of_words"]), 9).alias("word_distance"),
            F.coalesce(nearest["excess"] <= 1, F.lit(True)).alias("kept"),
        ),
    )


def _count_repeated_words(words: Column, n: int) -> Column:
    """Count the words covered by repeated n-grams. A hash-based uniqueness check skips the sort for most texts."""
    starts = sequence_from_one(F.size(words) - n + 1)

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            return entry["gram"].isin(
                F.get(sorted_ngrams, idx - 1)["gram"],
                F.get(sorted_ngrams, idx + 1)["gram"],
            )

        spans = F.transform(
            F.filter(sorted_ngrams, is_duplicate)["start"],
            lambda start: F.sequence(start, start + n - 1),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, n)).alias("gram"),
            start.alias("start"),
        )

    all_distinct = F.size(F.array_distinct(ngram_hashes(words, n))) > F.size(words) - n
    return F.when(all_distinct, 0).otherwise(
        let(F.sort_array(F.transform(starts, build_ngram)), count_covered_words)
    )


def _count_character_classes(text: Column) -> Column:
    """Count characters per class. Plain letters and spaces are stripped first so the other counts scan less text."""

    def build_counts(remaining: Column) -> Column:
        space_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
        rare_counts = F.array(
            *(
                F.length(F.regexp_replace(remaining, f"[^{chars}]+", ""))
                for chars in _RARER_CLASSES.values()
            )
        )
        return F.concat(
            let(
                space_count,
                lambda count: F.array(
                    F.length(text) - F.length(remaining) - count, count
                ),
            ),
            let(
                rare_counts,
                lambda counts: F.array_append(
                    counts, F.length(remaining) - array_sum(counts).cast("int")
                ),
            ),
        )

    stripped_text = F.regexp_replace(text, f"[{string.ascii_lowercase} ]+", "")
    return let(
        F.regexp_replace(stripped_text, f"[{_PLAIN_LETTERS}]+", ""), build_counts
    )


def _nearest_reference(
    text: Column,
    lang: Column,
    words: Column,
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> Column:
    """Return the ``lang`` and both divergences of the reference that minimizes the worst divergence/threshold ratio."""
    vocabulary = sorted({word for reference in references for word in reference.words})
    candidates = F.from_json(
        F.lit(json.dumps([asdict(reference) for reference in references])),
        _REFERENCES_SCHEMA,
    )
    candidates = F.filter(
        candidates,
        lambda reference: ~reference["is_scant"] | (reference["lang"] == lang),
    )

    def count_words(common_words: Column) -> Column:
        def build_entry(word: Column) -> Column:
            return F.struct(
                word, F.size(common_words) - F.size(F.array_remove(common_words, word))
            )

        return F.map_from_entries(
            F.transform(F.array_distinct(common_words), build_entry)
        )

    def add_other_bin(shares: Column) -> Column:
        return let(
            shares,
            lambda bins: F.array_append(
                bins, F.greatest(1 - array_sum(bins), F.lit(0.0))
            ),
        )

    def pool_shares(shares: Column) -> Column:
        return add_other_bin(F.array(array_sum(shares)))

    def compare(doc: Column, reference: Column) -> Column:
        class_shares = F.transform(doc["classes"], lambda count: count / doc["chars"])
        word_counts = F.transform(
            reference["words"], lambda word: F.coalesce(doc["tally"][word], F.lit(0))
        )
        word_shares = F.transform(
            word_counts, lambda count: F.try_divide(count, F.size(words))
        )
        class_divergence = js_divergence(class_shares, reference["class_shares"])
        has_enough_words = F.size(words) >= max(rules.word_test_min_words, 1)
        divergences = let(
            word_shares,
            lambda shares: F.array(
                F.when(
                    doc["chars"] >= max(rules.class_test_min_chars, 1), class_divergence
                ),
                F.when(
                    has_enough_words,
                    js_divergence(
                        add_other_bin(shares), add_other_bin(reference["word_shares"])
                    ),
                ),
                F.when(
                    has_enough_words,
                    js_divergence(
                        pool_shares(shares), pool_shares(reference["word_shares"])
                    ),
                ),
            ),
        )
        class_limit = _divergence_limit(
            rules.max_class_distance, F.lit(_CLASS_COUNT), doc["chars"]
        )
        word_limit = _divergence_limit(
            rules.max_word_distance, F.size(reference["words"]) + 1, F.size(words)
        )
        # Pooling the common words into one bin cuts sampling noise, so even a short text fails if it has none of them.
        pooled_limit = _divergence_limit(
            rules.max_word_distance, F.lit(2), F.size(words)
        )
        return let(
            divergences,
            lambda jsd: F.struct(
                F.greatest(
                    jsd[0] / class_limit, jsd[1] / word_limit, jsd[2] / pooled_limit
                ).alias("excess"),
                F.when(F.coalesce(jsd[0], jsd[1]).isNotNull(), reference["lang"]).alias(
                    "lang"
                ),
                jsd[0].alias("of_classes"),
                jsd[1].alias("of_words"),
            ),
        )

    histograms = F.struct(
        F.length(text).alias("chars"),
        _count_character_classes(text).alias("classes"),
        let(F.filter(words, lambda word: word.isin(vocabulary)), count_words).alias(
            "tally"
        ),
    )
    return let(
        histograms,
        lambda doc: F.array_min(
            F.transform(candidates, lambda reference: compare(doc, reference))
        ),
    )


def _divergence_limit(
    max_distance: float, num_bins: Column, sample_size: Column
) -> Column:
    """Return the divergence threshold, adjusted for sampling noise.

    A sample diverges from its source distribution by ``(num_bins - 1) / (8 * ln(2) * sample_size)`` bits on average.
    """
    return max_distance**2 + F.try_divide(num_bins - 1, 8 * math.log(2) * sample_size)
