"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses an alternating Feistel network with digit-wise addition (Bellare, Rogaway and Spies, "The FFX mode of
operation", 2010) and SHA-512 as the round function. Every digit stays below its own radix, so the format is
always preserved and no cycle walking is needed. This is not one of the standardised FF ciphers.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from placelink.llm.columns import let

# Number of Feistel rounds. Must be even so that the halves end up in their original order.
_STEPS = 10

_DIGEST_HEX_DIGITS = 128
_LONG_HEX_DIGITS = 15


def digit(value: Column, radix: Column | int) -> Column:
    """Build the struct for one mixed-radix digit, where ``0 <= value < radix``."""
    return F.struct(
        value.cast("int").alias("value"), F.lit(radix).cast("int").alias("radix")
    )


def permute(digits: Column, key: str, tweak: Column, reverse: bool = False) -> Column:
    """Permute a number of up to 64 ``digits`` and return its digit values. Each tweak selects its own permutation."""
    key_digest = F.lit(hashlib.sha256(key.encode()).hexdigest())

    def apply_round(halves: Column, round_index: Column) -> Column:
        left, right = halves[0], halves[1]
        hex_width = F.least(
            F.lit(_LONG_HEX_DIGITS),
            F.try_divide(F.lit(_DIGEST_HEX_DIGITS), F.size(left)).cast("int"),
        )

        def shift_digit(digest: Column, entry: Column, i: Column) -> Column:
            shift = F.conv(F.substr(digest, i * hex_width + 1, hex_width), 16, 10).cast(
                "long"
            )
            return digit(
                F.pmod(entry["value"] + (-shift if reverse else shift), entry["radix"]),
                entry["radix"],
            )

        inputs = (tweak, round_index, left["radix"], right["value"], right["radix"])
        round_digest = F.sha2(
            F.concat_ws("|", key_digest, *(part.cast("string") for part in inputs)), 512
        )
        new_right = let(
            round_digest,
            lambda digest: F.transform(
                left, lambda entry, i: shift_digit(digest, entry, i)
            ),
        )
        return F.array(right, new_right)

    # The inverse runs the same network with the halves swapped, the rounds reversed and the shifts negated.
    first, second = (1, 0) if reverse else (0, 1)
    midpoint = F.shiftright(F.size(digits), 1)
    halves = [
        F.slice(digits, 1, midpoint),
        F.slice(digits, midpoint + 1, F.size(digits)),
    ]
    initial_state = F.array(halves[first], halves[second]).cast(
        "array<array<struct<value: int, radix: int>>>"
    )
    rounds = F.lit(sorted(range(_STEPS), reverse=reverse))
    return F.aggregate(
        rounds,
        initial_state,
        apply_round,
        lambda acc: F.concat(acc[first], acc[second])["value"],
    )
