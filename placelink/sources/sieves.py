"""A bounded-size Bloom filter for pre-filtering rows before a shuffle.

Often only a few rows have a join match or a duplicate grouping key. The filter finds these candidates map-side,
so that only they are shuffled. False positives are possible, so the exact join or aggregation is still required.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words that a filter broadcasts. More keys only raise the false positive rate.
SIEVE_WORDS = 1 << 20

_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
)


class BloomFilter:
    """A Bloom filter over the single column of ``hashes``. Every row with one of those hashes passes it."""

    def __init__(self, hashes: DataFrame) -> None:
        self._word = F.pmod("_hash", F.lit(SIEVE_WORDS)).alias("_word")
        self._words = (
            hashes.toDF("_hash")
            .groupBy(self._word)
            .agg(F.expr(f"bit_or({_BIT_MASK_SQL}) AS _bits"))
        )

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from the keys in ``rows``. Null is treated as a value, and hashing is type-sensitive."""
        return cls(rows.select(F.xxhash64(*keys)))

    @classmethod
    def of_repeats(cls, rows: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from the duplicate keys in ``rows``."""
        return cls(
            rows.groupBy(F.xxhash64(*keys)).count().filter("count > 1").drop("count")
        )

    def catch(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys might be in the filter."""
        return self._where(rows, keys, _might_contain())

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return possible matches and definite non-matches. Both scan ``rows``, so it should be cheap to read."""
        return self.catch(rows, keys), self._where(rows, keys, ~_might_contain())

    def _where(
        self, rows: DataFrame, keys: Sequence[str], condition: Column
    ) -> DataFrame:
        hashed = rows.withColumn("_hash", F.xxhash64(*keys)).select("*", self._word)
        return (
            hashed.join(F.broadcast(self._words), "_word", "left")
            .filter(condition)
            .drop("_hash", "_word", "_bits")
        )


def _might_contain() -> Column:
    return F.expr(f"({_BIT_MASK_SQL}) & ~coalesce(_bits, 0L) = 0")
