"""Deduplicate to one row per key, chosen by sort order.

These use aggregations rather than windows: partial aggregation emits one row per key from each task,
so a hot key costs no more to shuffle than a small one. Columns outside `order_by` break ties, which
makes the result independent of input order and partitioning. Nulls sort first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key in sort order. `count_as` names an optional column for the key's row count."""
    return _deduplicate_by_key(df, keys, order_by, F.min, count_as)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key in sort order. `count_as` names an optional column for the key's row count."""
    return _deduplicate_by_key(df, keys, order_by, F.max, count_as)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    count_as: str | None,
) -> DataFrame:
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    deduped = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_chosen"),
        count("*").alias("_size"),
    )
    count_cols = [col("_size").alias(count_as)] if count_as else []
    return deduped.select(*keys, "_chosen.*", *count_cols)
