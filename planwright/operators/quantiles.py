"""Exact per-group medians that scale to arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull

from planwright.operators.joins import skew_join
from planwright.operators.ordered import OrderedGroups
from planwright.sources.scratch import materialize_with_count


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the `median` and count (`size`) of the non-null values for each non-null key.

    Spark's built-in `median` holds all distinct values of a key in one task. This instead builds a
    histogram, locates the one or two middle values from its cumulative counts, and averages them.
    """
    non_null_rows = df.filter(isnotnull(value_col))
    histogram, distinct_count = materialize_with_count(
        non_null_rows.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("copies").alias("size"))
    ordered_groups = OrderedGroups(histogram, keys, [value_col], distinct_count)
    cumulative_counts = skew_join(
        ordered_groups.with_totals_before(histogram, below=col("copies")),
        group_sizes,
        keys,
    )
    middle_values = cumulative_counts.filter(
        col("size").between(2 * col("below"), 2 * (col("below") + col("copies")))
    )
    return middle_values.groupBy(*keys, "size").agg(avg(value_col).alias("median"))
