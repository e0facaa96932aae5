"""Fuzzy string matching within a Levenshtein distance of one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    levenshtein,
    lit,
    octet_length,
    sequence,
    substr,
    upper,
    xxhash64,
)

from planwright.functions.numbers import total
from planwright.operators.joins import skew_join
from planwright.sources.scratch import materialize_with_metrics

MAX_BROADCAST_BYTES = 64 << 20
ROW_BYTES = 40


def find_pairs_within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all string pairs from two single-column DataFrames with a case-insensitive `edit_distance` of 0 or 1.

    Two strings are within one edit if and only if they share a prefix and suffix around a gap of at most
    one character in each. Each string is exploded into one deletion key per gap, so an equi-join finds
    the pairs. The join produces only true matches, so its cost scales with the output size.
    `left` should be the smaller DataFrame.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    distance = levenshtein(upper(left_col), upper(right_col), 1)
    # Spark's size estimates ignore the rows added by explode, so choose the join strategy explicitly.
    left_keys, metrics = materialize_with_metrics(
        _explode_deletion_keys(left, left_col),
        bytes=total(octet_length(left_col) + ROW_BYTES),
    )
    join_strategy = "broadcast" if metrics["bytes"] <= MAX_BROADCAST_BYTES else "merge"
    return (
        skew_join(
            left_keys.hint(join_strategy),
            _explode_deletion_keys(right, right_col),
            "gap",
        )
        .select(left_col, right_col)
        .distinct()
        .withColumn("edit_distance", distance)
        .filter(col("edit_distance") >= 0)
    )


def _explode_deletion_keys(df: DataFrame, name: str) -> DataFrame:
    def build_deletion_key(gap_width: int) -> Column:
        prefix = substr("folded", lit(1), "head_length")
        return xxhash64(
            "head_length", prefix, substr("folded", col("head_length") + gap_width + 1)
        )

    return (
        df.select(name, upper(name).alias("folded"))
        .withColumn("head_length", explode(sequence(lit(0), length("folded"))))
        .select(
            name,
            explode(array(build_deletion_key(0), build_deletion_key(1))).alias("gap"),
        )
    )
