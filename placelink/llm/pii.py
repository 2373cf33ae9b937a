"""Format-preserving pseudonymization of PII.

A keyed permutation maps each validated value to another valid value of the same format. Equal values get the same
pseudonym across documents and runs, regardless of punctuation, and distinct values never collide. No lookup table
is needed, so the operator is a single projection.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.llm.columns import let, extract_words
from placelink.llm.feistel import permute
from placelink.llm.frames import with_struct_fields
from placelink.llm.pii_formats import FORMATS, PiiFormat

# Every PII format contains one of these characters, while most prose contains none.
_PII_PREFILTER_PATTERN = "[0-9@]"


def pseudonymize(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = FORMATS,
    reverse: bool = False,
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, or restore the original values if ``reverse`` is set.

    Adds ``pii`` (the ``kind`` and ``pseudonym`` of each replacement, in text order) and ``n_pii`` (the replacement
    count), overwriting existing columns with those names. Matches that fail validation are left unchanged. If matches
    overlap, the leftmost is used. Null and empty texts pass through with no replacements. Long texts are not
    truncated, duplicate rows get identical results, and empty input yields an empty DataFrame.

    Anyone with the key, or the query plan derived from it, can recover the original values. Numeric dates are
    restored zero-padded, and slash-separated dates are parsed month first where possible.
    """
    if not key or not formats:
        raise ValueError("pseudonyms need a key and at least one format")
    pattern = "|".join(dict.fromkeys(fmt.pattern for fmt in formats))

    def dispatch_by_format(
        format_idx: Column, build_expr: Callable[[PiiFormat], Column]
    ) -> Column:
        return F.coalesce(
            *(
                F.when(format_idx == idx, build_expr(fmt))
                for idx, fmt in enumerate(formats)
            )
        )

    def build_replacement(value: Column, format_idx: Column) -> Column:
        kind = F.get(F.lit([fmt.kind for fmt in formats]), format_idx)
        parsed = dispatch_by_format(format_idx, lambda fmt: fmt.read(value))
        permuted = let(parsed, lambda digits: permute(digits, key, kind, reverse))
        pseudonym = let(
            permuted,
            lambda digits: dispatch_by_format(
                format_idx, lambda fmt: fmt.write(value, digits)
            ),
        )
        return F.struct(
            kind.alias("kind"),
            F.when(format_idx.isNull(), value).otherwise(pseudonym).alias("pseudonym"),
        )

    def pseudonymize_value(value: Column) -> Column:
        checks = (
            F.when(value.rlike(f"^{fmt.pattern}$"), fmt.is_valid(value))
            for fmt in formats
        )
        first_valid_idx = F.coalesce(
            *(F.when(is_valid, idx) for idx, is_valid in enumerate(checks))
        )
        return let(
            first_valid_idx, lambda format_idx: build_replacement(value, format_idx)
        )

    def apply_replacements(replacements: Column) -> Column:
        gaps = F.split("text", pattern, -1)
        segments = F.zip_with(
            gaps,
            replacements["pseudonym"],
            lambda gap, pseudonym: F.concat_ws("", gap, pseudonym),
        )
        return let(
            F.filter(replacements, lambda replacement: replacement["kind"].isNotNull()),
            lambda pii: F.struct(
                F.when(F.size(pii) > 0, F.concat_ws("", segments))
                .otherwise(F.col("text"))
                .alias("text"),
                F.size(pii).cast("long").alias("n_pii"),
                pii.alias("pii"),
            ),
        )

    candidates = extract_words(
        F.when(F.col("text").rlike(_PII_PREFILTER_PATTERN), F.col("text")), pattern
    )
    return with_struct_fields(
        docs, let(F.transform(candidates, pseudonymize_value), apply_replacements)
    )
