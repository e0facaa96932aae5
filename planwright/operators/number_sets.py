"""Exact integer sets stored as bitmaps, for filtering a wide table without shuffling it.

A set is a table with one 64-bit word per non-empty range of 64 integers. IDs and document numbers
are dense, so the bitmap can be broadcast even when the raw values would be far too large.
A set with more than `MAX_BROADCAST_WORDS` words falls back to a regular join, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    shiftright,
)

from planwright.operators.joins import skew_join
from planwright.sources.scratch import materialize_with_count

MAX_BROADCAST_WORDS = 2_000_000


class BitmapSet:
    """Bitmap of an integer column's non-null values, unioned with `base_set` if given. Construction scans `df` once."""

    def __init__(self, df: DataFrame, column: str, base_set: BitmapSet | None = None):
        bits = df.filter(isnotnull(column)).select(
            _word(column).alias("_word"), _bit_mask(column).alias("_bits")
        )
        if base_set is not None:
            bits = bits.union(base_set._words)
        self._words, word_count = materialize_with_count(
            bits.groupBy("_word").agg(bit_or("_bits").alias("_bits"))
        )
        self.is_broadcast = word_count <= MAX_BROADCAST_WORDS

    def inside(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose `column` value is in the set."""
        return self._where(df, column, member=True)

    def outside(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose `column` value is null or not in the set."""
        return self._where(df, column, member=False)

    def _where(self, df: DataFrame, column: str, member: bool) -> DataFrame:
        indexed = df.withColumn("_word", _word(column))
        if self.is_broadcast:
            joined = indexed.join(broadcast(self._words), "_word", "left")
        else:
            joined = skew_join(indexed, self._words, "_word", "left")
        in_set = coalesce(col("_bits").bitwiseAND(_bit_mask(column)) != 0, lit(False))
        return joined.filter(in_set if member else ~in_set).drop("_word", "_bits")


def _word(column: str) -> Column:
    return shiftright(col(column).cast("bigint"), 6)


def _bit_mask(column: str) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), col(column).bitwiseAND(63).cast("int")
    )
