"""Parse and strip quoted passages in messages, and hash text fragments to match quotes to their source.

A quoted line starts with one ``>`` per nesting level. Lines inside fenced code blocks are never treated as quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placelink.llm.columns import let, split_lines, extract_words

# Repeated groups use possessive quantifiers to avoid overflowing the regex engine's stack on long texts.
_FENCED_CODE = r"^```(?s:.*?)^```.*+"
_ATTRIBUTION = (
    r"^(?:.*(?:wrote|writes|said|schrieb|a écrit ?|escribió):[ \t\r]*+\n\s*+)?"
)
_QUOTED_LINES = r"(?:[ \t]*+>.*+\n?)++(?:[ \t\r]*+\n)*+"
_QUOTE_MARK = r"(?:^|\G)[ \t]*+>[ \t\r]*+"
_SAME_LEVEL_PARAGRAPH = r"^(>++).++(?:\n\1(?!>).++)*+"
_MULTILINE_FLAGS = "(?md)"

_SENTENCE_END = r"(?<=[.!?])\s|[。！？]|\n[ \t\r]*+\n"
_NON_ALPHANUMERIC = r"[^\p{L}\p{N}]+"


def strip_quoted_lines(text: Column) -> Column:
    """Remove quoted lines and the attribution lines that introduce them, such as "Kim wrote:"."""
    unquoted = F.regexp_replace(
        text, f"{_MULTILINE_FLAGS}({_FENCED_CODE})|{_ATTRIBUTION}{_QUOTED_LINES}", "$1"
    )
    trimmed = let(
        unquoted,
        lambda body: F.when(body == text, text).otherwise(F.btrim(body, F.lit("\r\n"))),
    )
    return F.when(text.contains(">"), trimmed).otherwise(text)


def extract_quoted_passages(text: Column) -> Column:
    """Extract each quoted paragraph as ``quote_no`` (1-based), ``level`` and ``passage``, without quote markers."""
    prose = F.regexp_replace(text, _MULTILINE_FLAGS + _FENCED_CODE, "")
    paragraphs = extract_words(
        F.regexp_replace(prose, _MULTILINE_FLAGS + _QUOTE_MARK, ">"),
        _MULTILINE_FLAGS + _SAME_LEVEL_PARAGRAPH,
    )
    return F.transform(
        paragraphs,
        lambda paragraph, idx: F.struct(
            (idx + 1).alias("quote_no"),
            F.length(F.regexp_extract(paragraph, "^>+", 0)).alias("level"),
            F.regexp_replace(paragraph, _MULTILINE_FLAGS + "^>+", "").alias("passage"),
        ),
    )


def spelling(text: Column) -> Column:
    """Normalize text to lowercase letters and digits, so that matching ignores line wrapping and punctuation."""
    return F.lower(F.regexp_replace(text, _NON_ALPHANUMERIC, ""))


def hash_fragments(text: Column, scope: Column) -> Column:
    """Return the hash (``fragment``) and length (``chars``) of each sentence and line; ``by_line`` flags the lines.

    Sentence hashes match regardless of how a quote is wrapped, and line hashes match even for incomplete sentences.
    """

    def hash_parts(parts: Column, by_line: bool) -> Column:
        def build_fragment(part: Column) -> Column:
            fragment_hash = F.xxhash64(scope, part).alias("fragment")
            return F.struct(
                fragment_hash,
                F.length(part).alias("chars"),
                F.lit(by_line).alias("by_line"),
            )

        return F.transform(
            F.array_remove(F.transform(parts, spelling), ""), build_fragment
        )

    return F.concat(
        hash_parts(F.split(text, _SENTENCE_END), False),
        hash_parts(split_lines(text), True),
    )
