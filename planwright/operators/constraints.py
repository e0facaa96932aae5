"""Uniqueness and foreign key checks, which a database would enforce but file storage does not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from planwright.functions.numbers import total
from planwright.functions.text import to_string_or_empty


def report_violations(
    df: DataFrame, rule: str, key_1: Column | str, key_2: Column | str | None = None
) -> DataFrame:
    """Report every key in `df` as a violation of `rule`, with string columns `key_1` and `key_2` and a `row_count`."""
    keys = [
        to_string_or_empty(key_1).alias("key_1"),
        to_string_or_empty(lit("") if key_2 is None else key_2).alias("key_2"),
    ]
    return df.groupBy(lit(rule).alias("rule"), *keys).agg(count("*").alias("row_count"))


def find_duplicate_keys(
    df: DataFrame, rule: str, key_1: Column | str, key_2: Column | str | None = None
) -> DataFrame:
    """Report keys that occur in more than one row."""
    return report_violations(df, rule, key_1, key_2).filter(col("row_count") > 1)


def find_orphaned_keys(
    df: DataFrame, rule: str, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Report `foreign_key` values that are null or missing from the parent table's unique key."""
    parent_keys = parent_df.select(col(parent_key).cast("string").alias("key_1"))
    # Force a sort-merge join: IDs compress so well on disk that Spark would broadcast millions of them as strings.
    return report_violations(df, rule, foreign_key).join(
        parent_keys.hint("merge"), "key_1", "left_anti"
    )


def measure_referential_integrity(
    foreign_keys: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    """Return a one-row summary of null and orphaned foreign keys. Both inputs must have a single column.

    Values are aggregated before the join, so a hot key contributes only one row to it.
    """
    key_counts = (
        foreign_keys.toDF("value")
        .groupBy("value")
        .agg(count("*").alias("copies"))
        .join(
            parent_keys.toDF("value").distinct().withColumn("known", lit(True)),
            "value",
            "left",
        )
    )
    is_orphaned = isnotnull("value") & isnull("known")
    return key_counts.agg(
        total("copies").alias("total_rows"),
        total(when(isnull("value"), col("copies"))).alias("null_rows"),
        total(when(is_orphaned, col("copies"))).alias("dangling_rows"),
        count_if(is_orphaned).alias("dangling_values"),
    )
