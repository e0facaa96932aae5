"""Approximate profiles from mergeable sketches, which shuffle a few kilobytes per task regardless of table size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    rtrim,
    sequence,
    spark_partition_id,
    to_date,
    when,
    xxhash64,
)

from planwright.functions.text import to_string_or_empty
from planwright.operators.joins import skew_join
from planwright.plans.shop_floor import filter_timed_work

# Sketches are pre-merged into this many buckets, so no single task receives a sketch from every input partition.
NUM_MERGE_BUCKETS = 256


def estimate_backlog_profile(pending_steps: DataFrame) -> DataFrame:
    """Count steps and estimate distinct orders, products and lines per category, with an `ALL` rollup row."""
    distinct_cols = {
        "approx_orders": col("order_no"),
        "approx_products": to_string_or_empty("product_code"),
        "approx_lines": col("line_seq"),
    }
    sketches = pending_steps.groupBy("category", _merge_bucket()).agg(
        count("*").alias("step_rows"),
        *[
            _build_hll_sketch(column).alias(name)
            for name, column in distinct_cols.items()
        ],
    )
    return (
        sketches.withColumn("category", explode(array("category", lit("ALL"))))
        .groupBy("category")
        .agg(
            F.sum("step_rows").alias("step_rows"),
            *[_estimate_distinct_count(name) for name in distinct_cols],
        )
    )


def estimate_active_products(
    order_lines: DataFrame, orders: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Count lines and estimate distinct products and customers over a trailing window for each day with orders.

    Lines are aggregated once into daily sketches. Only those sketches are exploded across the windows they fall in.
    """
    dated_orders = orders.filter(isnotnull("order_ts")).withColumn(
        "day", to_date("order_ts")
    )
    daily_sketches = (
        skew_join(order_lines, dated_orders, "order_no")
        .groupBy("day")
        .agg(
            count("*").alias("line_count"),
            _build_hll_sketch(rtrim("product_code")).alias("approx_products"),
            _build_hll_sketch(rtrim("customer_code")).alias("approx_customers"),
        )
    )
    return (
        daily_sketches.withColumn(
            "order_day", explode(sequence("day", date_add("day", lookback_days - 1)))
        )
        .groupBy("order_day")
        .agg(
            F.sum("line_count").alias("line_count"),
            _estimate_distinct_count("approx_products"),
            _estimate_distinct_count("approx_customers"),
            F.max("day").alias("last_ordered"),
        )
        .filter(col("last_ordered") == col("order_day"))
        .drop("last_ordered")
    )


def estimate_unit_time_quantiles(
    items: DataFrame, status: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate per-category quantiles of finished items' actual seconds per unit, with rank error 1/`accuracy`."""
    seconds_per_unit = col("total_time").cast("double") * 60 / col("produced_qty")
    probabilities = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    quantiles = percentile_approx(seconds_per_unit, [*probabilities.values()], accuracy)
    return (
        filter_timed_work(status)
        .join(items, "id")
        .groupBy(to_string_or_empty("category").alias("category"))
        .agg(count("*").alias("item_count"), quantiles.alias("found"))
        .select(
            "category",
            "item_count",
            *[col("found")[i].alias(name) for i, name in enumerate(probabilities)],
        )
    )


def estimate_frequent_products(
    order_lines: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Estimate line counts for every product on at least `min_support` of the lines, and none below half of that.

    The sketch is sized for a maximum error of 0.25 * `min_support`, and the cutoff is 0.75 * `min_support`.
    """
    max_items_tracked = math.ceil(12 / min_support)
    top_k = math.ceil(2 / min_support)
    merged_sketch = (
        order_lines.filter(isnotnull("product_code"))
        .groupBy(_merge_bucket())
        .agg(
            count("*").alias("lines"),
            call_function(
                "approx_top_k_accumulate", rtrim("product_code"), lit(max_items_tracked)
            ).alias("sketch"),
        )
        # Group by a constant so that empty input yields no rows rather than an empty sketch.
        .groupBy(lit(True))
        .agg(
            F.sum("lines").alias("total_lines"),
            call_function(
                "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
            ).alias("sketch"),
        )
    )
    top_products = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return (
        merged_sketch.select(inline(top_products), "total_lines")
        .toDF("product_code", "approx_lines", "total_lines")
        .filter(col("approx_lines") >= 0.75 * min_support * col("total_lines"))
    )


def _merge_bucket() -> Column:
    return (spark_partition_id() % NUM_MERGE_BUCKETS).alias("lane")


def _build_hll_sketch(column: Column) -> Column:
    """Aggregate into a HyperLogLog sketch (~1.6% error). Values are hashed first because it ignores empty strings."""
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)))


def _estimate_distinct_count(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col)).alias(sketch_col)
