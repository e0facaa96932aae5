"""Equi-joins that adaptive query execution (AQE) can always split on skew, and joins of wide rows on unskewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, shiftright

Keys = str | Sequence[str]

ROWS_PER_TASK = 100_000
_BUCKET_BITS = 6


def as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def skew_join(
    left: DataFrame, right: DataFrame, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, tolerating key skew in `left` (or either side of an inner join).

    AQE splits a skewed partition only if both inputs come directly from the join's own shuffles and
    nothing downstream relies on that partitioning. An input just aggregated or joined on the same
    keys, or a subsequent grouping, silently disables the split. Adding a hash of the keys as an extra
    join key matches the same rows, but gives the join a partitioning that no other operator shares.
    A side that turns out to be small is still broadcast.
    """
    keys = as_list(keys)
    key_hash = F.hash(*[col(key).cast("string") for key in keys]).alias("_key_hash")
    return (
        left.select("*", key_hash)
        .join(right.select("*", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def repartition_for_join(df: DataFrame, key: Column | str, size: int) -> DataFrame:
    """Repartition `df` on an unskewed `key` for a join that produces about `size` rows.

    AQE sizes partitions by compressed bytes, so a task can get more wide rows than it can sort in
    memory. It does not coalesce these explicit partitions, and the other side is shuffled to match.
    """
    if size <= ROWS_PER_TASK:
        return df
    return df.repartition(
        max(
            ceil(size / ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism
        ),
        key,
    )


def left_join_by_id_range(
    wide_df: DataFrame, narrow_df: DataFrame, key: str, size: int
) -> DataFrame:
    """Left join `wide_df` to `narrow_df` on an integer ID with few duplicates, producing about `size` rows.

    Rows with nearby IDs tend to share string values, which compress well only when co-located.
    Rows are therefore shuffled in buckets of 64 consecutive IDs and matched within each bucket.
    `narrow_df` is never broadcast, because its file size is a poor estimate of its size in memory.
    """
    bucket = shiftright(col(key).cast("bigint"), _BUCKET_BITS)
    right = (
        narrow_df.withColumn("_other_run", bucket)
        .withColumnRenamed(key, "_other_key")
        .hint("merge")
    )
    # Use `between` because an equality predicate would make the ID part of the shuffle key.
    same_id = col(key).between(col("_other_key"), col("_other_key"))
    joined = repartition_for_join(wide_df, bucket, size).join(
        right, (bucket == col("_other_run")) & same_id, "left"
    )
    return joined.drop("_other_run", "_other_key")


def semi_join(left: DataFrame, right: DataFrame, keys: Keys) -> DataFrame:
    """Return rows whose key exists in `right`, which should have few duplicate keys. Null keys never match."""
    return skew_join(left, right.select(as_list(keys)), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows that `semi_join` excludes. Rows with a null key are kept, as they are by a SQL DELETE."""
    return skew_join(left, right.select(as_list(keys)), keys, "left_anti")


def with_exists_flag(
    left: DataFrame, right: DataFrame, keys: Keys, name: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in `right`, which may have duplicate keys."""
    right_keys = right.select(as_list(keys)).distinct().withColumn(name, lit(True))
    return skew_join(left, right_keys, keys, "left").withColumn(name, isnotnull(name))
