"""Finite capacity scheduling of queued work, subject to each category's working hours and routing step order."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    rank,
    to_date,
    when,
)

from planwright.functions.text import code
from planwright.operators.joins import skew_join
from planwright.operators.number_sets import BitmapSet
from planwright.plans.billing import ORDER_PRODUCT_KEY
from planwright.plans.demand import work_queue
from planwright.schemas import BIGINT, DATE, INT, TEXT, Table
from planwright.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

SCHEDULE = Table(
    "schedule",
    {
        "id": BIGINT,
        "order_no": BIGINT,
        "category": TEXT,
        "step_no": INT,
        "work_seconds": BIGINT,
        "start_date": DATE,
        "start_second": BIGINT,
        "finish_date": DATE,
        "finish_second": BIGINT,
    },
)
_SCHEDULE_PROGRESS = Table(
    "progress",
    {
        **SCHEDULE.columns,
        **dict.fromkeys(["queue_position", "to_go", "slot", "stage", "after"], BIGINT),
    },
)
# Approximate number of buckets across all queues. Bucket totals determine which buckets a day's capacity can reach.
_NUM_QUEUE_BUCKETS = 4096
_STEP_KEY = ["product_code", "process_code"]


def compute_daily_capacity(shifts: DataFrame, first_day: date) -> DataFrame:
    """Compute `capacity` in seconds per `day` and category. A night shift counts towards the day it starts."""
    day = to_date("start_ts")
    working_shifts = shifts.filter(
        (col("work_minutes") > 0) & (day >= first_day) & isnotnull("category")
    )
    return working_shifts.groupBy(day.alias("day"), "category").agg(
        (F.sum("work_minutes") * 60).alias("capacity")
    )


def build_finite_schedule(
    items_with_status: DataFrame,
    step_sequence: DataFrame,
    shifts: DataFrame,
    first_day: date,
) -> DataFrame:
    """Compute the start and finish day and second of each unfinished item, or null if beyond the shift calendar.

    Each day, every category processes its queue in order, skipping items blocked by an unfinished earlier step
    of the same order and product. Readiness depends on the previous day, so there is one iteration per working
    day. The queue is materialized once; each iteration scans it but shuffles and writes only that day's candidates.
    """
    normalized_codes = {name: code(name) for name in _STEP_KEY}
    steps = (
        step_sequence.withColumns(normalized_codes)
        .groupBy(_STEP_KEY)
        .agg(F.min("step_no").alias("step_no"))
    )
    queued = skew_join(
        work_queue(items_with_status, "order_no", *_STEP_KEY).withColumns(
            normalized_codes
        ),
        steps,
        _STEP_KEY,
        "left",
    )
    staged = _with_stages(queued).withColumn("to_go", col("work_seconds"))
    items, unfinished_count = materialize_with_count(_SCHEDULE_PROGRESS.conform(staged))
    queue_bucket = expr(
        f"queue_position div {unfinished_count // _NUM_QUEUE_BUCKETS + 1}"
    )
    capacity = materialize(compute_daily_capacity(shifts, first_day))

    finished_batches = []
    unfinished = items
    started_slots = None
    for (day,) in sorted(capacity.select("day").distinct().collect()):
        if not unfinished_count:
            break
        ready_items = BitmapSet(unfinished, "stage").outside(unfinished, "after")
        progress = _simulate_day(
            ready_items.withColumn("stretch", queue_bucket),
            capacity.filter(col("day") == day),
        )
        progress, metrics = materialize_with_metrics(
            progress, finished=count("finish_date")
        )
        finished_batches.append(progress.filter(isnotnull("finish_date")))
        started_slots = BitmapSet(progress, "slot", started_slots)
        unfinished = started_slots.outside(items, "slot").union(
            progress.filter(isnull("finish_date"))
        )
        unfinished_count -= metrics["finished"]
    return SCHEDULE.conform(reduce(DataFrame.union, finished_batches, unfinished))


def _with_stages(queued: DataFrame) -> DataFrame:
    """Add each item's surrogate key (`slot`), its `stage` and its predecessor stage (`after`), if any.

    A stage groups the items of one order, product and step, and is identified by its first slot. A finished stage
    implies all earlier ones are finished. Slots are dense even when item IDs are sparse, which keeps bitmaps small.
    """
    route_window = Window.partitionBy(ORDER_PRODUCT_KEY).orderBy("step_no")
    return (
        queued.withColumn("earlier_items", rank().over(route_window) - 1)
        .withColumn("slot", monotonically_increasing_id())
        .withColumn(
            "stage",
            when(
                isnotnull("step_no"),
                F.min("slot").over(route_window) + col("earlier_items"),
            ),
        )
        .withColumn(
            "previous", lag("stage").over(route_window.orderBy("step_no", "slot"))
        )
        .withColumn(
            "after",
            F.max(when(col("previous") != col("stage"), col("previous"))).over(
                route_window
            ),
        )
    )


def _simulate_day(ready_items: DataFrame, capacity: DataFrame) -> DataFrame:
    """Allocate one day's capacity and return the ready items started by the end of that day, with their progress."""

    def sum_preceding_work(*partition_cols: str, order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum("to_go").over(window), lit(0))

    used = col("used")
    remaining = col("to_go")
    available = col("capacity")
    reachable_buckets = (
        ready_items.groupBy("category", "stretch")
        .agg(F.sum(remaining).alias("to_go"))
        .select(
            "category",
            "stretch",
            sum_preceding_work("category", order_col="stretch").alias("ahead"),
        )
        .join(capacity, "category")
        .filter(col("ahead") < available)
    )
    candidates = (
        ready_items.join(broadcast(reachable_buckets), ["category", "stretch"], "left")
        .filter(isnotnull("ahead") | isnotnull("start_date"))
        .withColumn(
            "used",
            col("ahead")
            + sum_preceding_work("category", "stretch", order_col="queue_position"),
        )
    )
    has_capacity = used < available
    is_finished = has_capacity & (used + remaining <= available)

    def fill_start_value(name: str, value: Column) -> Column:
        return coalesce(name, when(has_capacity, value))

    progress = candidates.withColumns(
        {
            "start_date": fill_start_value("start_date", col("day")),
            "start_second": fill_start_value("start_second", used),
            "finish_date": when(is_finished, col("day")),
            "finish_second": when(is_finished, used + remaining),
            "to_go": when(
                has_capacity, greatest(used + remaining - available, lit(0))
            ).otherwise(remaining),
        }
    )
    return _SCHEDULE_PROGRESS.conform(progress.filter(isnotnull("start_date")))
