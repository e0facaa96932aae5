"""Progress, waste and on-time metrics derived from shop floor status rows and history reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from planwright.functions.dates import UNKNOWN_DATE, format_year_month, parse_date
from planwright.functions.numbers import null_to_zero, total
from planwright.functions.text import code, concat_distinct, to_string_or_empty
from planwright.operators.joins import skew_join
from planwright.operators.ordered import OrderedGroups, is_run_start
from planwright.plans.recipes import dedupe_recipes
from planwright.rules import DONE, PAUSED, WAITING
from planwright.sources.scratch import materialize_with_count

REPORT_SORT_COLUMNS = ["event_ts", "history_id"]


def is_dated_report() -> Column:
    """Return a predicate for reports with a non-null work item id and timestamp."""
    return isnotnull("work_item_id") & isnotnull("event_ts")


def is_state_report() -> Column:
    """Return a predicate for reports with a non-null work item id, timestamp and state."""
    return is_dated_report() & isnotnull("state")


def latest_non_null(column_name: str) -> Column:
    """Aggregate to the timestamp, id and value of the latest report where the column is not null."""
    return F.max(
        when(isnotnull(column_name), struct(*REPORT_SORT_COLUMNS, column_name))
    )


def aggregate_reported_progress(history: DataFrame) -> DataFrame:
    """Deduplicate dated reports and aggregate them into `history_state` and `history_qty` per item `id`."""
    reports = (
        history.filter(is_dated_report())
        .select("work_item_id", *REPORT_SORT_COLUMNS, "state", "produced_qty")
        .distinct()
    )
    return reports.groupBy(col("work_item_id").alias("id")).agg(
        latest_non_null("state")["state"].alias("history_state"),
        total("produced_qty").alias("history_qty"),
    )


def find_status_mismatches(status: DataFrame, history: DataFrame) -> DataFrame:
    """Return status rows whose state or produced quantity differs from the report history."""
    return (
        status.join(aggregate_reported_progress(history), "id", "left")
        .fillna({"history_state": WAITING, "history_qty": 0})
        .select(
            "id",
            "state",
            "history_state",
            "produced_qty",
            "history_qty",
            (~col("state").eqNullSafe(col("history_state"))).alias("state_differs"),
            (null_to_zero("produced_qty") != col("history_qty")).alias("qty_differs"),
        )
        .filter(col("state_differs") | col("qty_differs"))
    )


def filter_timed_work(status: DataFrame) -> DataFrame:
    """Return finished status rows with a positive total time and produced quantity."""
    return status.filter(
        (col("state") == DONE) & (col("total_time") > 0) & (col("produced_qty") > 0)
    )


def compute_order_progress(items: DataFrame, status: DataFrame) -> DataFrame:
    """Summarize completed items, produced units and open categories per order."""
    is_done = col("state").eqNullSafe(DONE)
    target_qty = total(coalesce("to_produce_qty", "ordered_qty"))
    produced_qty = total("produced_qty")
    return (
        items.join(status.withColumn("tracked", lit(True)), "id", "left")
        .groupBy("order_no")
        .agg(
            count("*").alias("item_count"),
            count_if(is_done).alias("done_items"),
            count_if(isnull("tracked")).alias("untracked_items"),
            target_qty.alias("target_qty"),
            produced_qty.alias("produced_qty"),
            try_divide(produced_qty, target_qty).alias("progress"),
            concat_distinct(when(~is_done, col("category"))).alias("open_categories"),
        )
    )


def compute_operator_output(items: DataFrame, status: DataFrame) -> DataFrame:
    """Summarize finished work per user and category. A `relative_pace` above 1 is faster than the category overall.

    Pace is earned standard time divided by time worked, which adjusts for job size and type. Hours and pace include
    only `timed_items`, which have a positive standard time, time worked and output. `item_count` includes all finished items.
    """
    is_timed = (
        (col("total_time") > 0) & (col("produced_qty") > 0) & (col("run_time") > 0)
    )
    standard_seconds = col("produced_qty").cast("double") * col("run_time")
    operator_totals = (
        status.filter(col("state") == DONE)
        .join(items, "id")
        .groupBy(
            to_string_or_empty("category").alias("category"),
            to_string_or_empty("user_name").alias("user_name"),
        )
        .agg(
            count("*").alias("item_count"),
            count_if(is_timed).alias("timed_items"),
            (F.sum(when(is_timed, standard_seconds)) / 3600).alias("standard_hours"),
            (F.sum(when(is_timed, col("total_time"))).cast("double") / 60).alias(
                "worked_hours"
            ),
        )
    )
    category_paces = operator_totals.groupBy("category").agg(
        (F.sum("standard_hours") / F.sum("worked_hours")).alias("usual_pace")
    )
    relative_pace = col("standard_hours") / col("worked_hours") / col("usual_pace")
    return skew_join(operator_totals, category_paces, "category").select(
        *operator_totals.columns, relative_pace.alias("relative_pace")
    )


def compute_sheet_usage_variance(
    items: DataFrame, status: DataFrame, recipes: DataFrame
) -> DataFrame:
    """Compare actual sheet usage with the usage expected from recipes, per sheet material."""
    recorded_usage = status.dropna(
        subset=["sheet", "sheets_used", "produced_qty"]
    ).withColumn("sheet", code("sheet"))
    item_usage = recorded_usage.join(items.select("id", code("product_code")), "id")
    unit_usage = dedupe_recipes(recipes).withColumnRenamed("material_code", "sheet")
    sheets_used = total(when(isnotnull("material_qty"), col("sheets_used")))
    sheets_expected = total(col("produced_qty") * col("material_qty")).cast("double")
    return (
        skew_join(item_usage, unit_usage, ["product_code", "sheet"], "left")
        .groupBy("sheet")
        .agg(
            count("*").alias("item_count"),
            count_if(isnull("material_qty")).alias("off_recipe_items"),
            sheets_used.alias("sheets_used"),
            sheets_expected.alias("sheets_expected"),
            try_divide(sheets_used, sheets_expected).alias("usage_ratio"),
        )
    )


def with_finish_date(items: DataFrame, history: DataFrame) -> DataFrame:
    """Add `finished_on`: the date an item was first reported done, even if it was reopened later."""
    finish_dates = (
        history.filter(col("state") == DONE)
        .groupBy(col("work_item_id").alias("id"))
        .agg(to_date(F.min("event_ts")).alias("finished_on"))
    )
    return items.join(finish_dates, "id", "left")


def compute_on_time_completion(
    items: DataFrame, history: DataFrame, run_date: date
) -> DataFrame:
    """Compute the on-time completion rate per category and due month, per category, and overall."""
    due_items = items.select(
        "id",
        to_string_or_empty("category").alias("category"),
        parse_date("due_date").alias("due_on"),
    )
    due_items = due_items.filter(
        (col("due_on") > UNKNOWN_DATE) & (col("due_on") < run_date)
    )
    days_late = datediff("finished_on", "due_on")
    monthly_totals = (
        with_finish_date(due_items, history)
        .groupBy("category", format_year_month(col("due_on")).alias("due_month"))
        .agg(
            count("*").alias("items"),
            count_if(days_late <= 0).alias("on_time"),
            count_if(days_late > 0).alias("late"),
            F.sum(greatest(days_late, lit(0))).alias("days_late"),
        )
    )

    def aggregate_at(grain: str, *group_columns: str) -> DataFrame:
        measures = {
            "item_count": total("items"),
            "finished_items": total("on_time") + total("late"),
            "on_time_items": total("on_time"),
            "on_time_rate": try_divide(total("on_time"), total("items")),
            "mean_days_late": try_divide(total("days_late"), total("late")),
        }
        aggregated = monthly_totals.groupBy(*group_columns).agg(
            *[expr.alias(name) for name, expr in measures.items()]
        )
        dimensions = [
            name if name in group_columns else lit("ALL").alias(name)
            for name in ("category", "due_month")
        ]
        return aggregated.select(lit(grain).alias("grain"), *dimensions, *measures)

    # Unlike `rollup`, this returns the grand total row even when no items are due.
    return (
        aggregate_at("detail", "category", "due_month")
        .union(aggregate_at("category", "category"))
        .union(aggregate_at("total"))
    )


def compute_rework(items: DataFrame, history: DataFrame) -> DataFrame:
    """Count reopened items and units reported after completion, per category and month of first completion."""
    reports = history.filter(is_dated_report()).select(
        "work_item_id", *REPORT_SORT_COLUMNS, "state", "produced_qty"
    )
    sort_key = struct(REPORT_SORT_COLUMNS)
    is_done = col("state") == DONE
    first_completions = (
        reports.filter(is_done)
        .groupBy("work_item_id")
        .agg(F.min(sort_key).alias("finish"))
    )
    later_qty = when(sort_key > col("finish"), col("produced_qty"))
    item_rework = (
        skew_join(reports.distinct(), first_completions, "work_item_id")
        .filter(sort_key >= col("finish"))
        .groupBy(
            col("work_item_id").alias("id"),
            format_year_month(to_date("finish.event_ts")).alias("finish_month"),
        )
        .agg(bool_or(~is_done).alias("reopened"), total(later_qty).alias("qty"))
    )
    return (
        item_rework.join(items, "id")
        .groupBy(to_string_or_empty("category").alias("category"), "finish_month")
        .agg(
            count("*").alias("finished_items"),
            count_if("reopened").alias("reopened_items"),
            (count_if("reopened") / count("*")).alias("rework_rate"),
            F.sum("qty").alias("later_qty"),
        )
    )


def handoffs(items: DataFrame, history: DataFrame) -> DataFrame:
    """Count category-to-category transitions within orders and compute their mean wait time.

    Routings have no step sequence, so it is inferred from each item's first report. Wait time runs from
    the previous item's finish to the next item's start, and is measured only when the two do not overlap.
    """
    item_spans = (
        history.filter(is_dated_report())
        .groupBy(col("work_item_id").alias("id"))
        .agg(
            F.min("event_ts").alias("started"),
            F.min(when(col("state") == DONE, col("event_ts"))).alias("finished"),
        )
    )
    started_items, row_count = materialize_with_count(
        items.select(
            "id", "order_no", to_string_or_empty("category").alias("category")
        ).join(item_spans, "id")
    )
    sequences = OrderedGroups(started_items, ["order_no"], ["started", "id"], row_count)
    gap_seconds = (
        (col("started") - col("previous.finished")).cast("decimal(18,6)").cast("double")
    )
    wait_hours = when(gap_seconds >= 0, gap_seconds / 3600)
    return (
        sequences.with_neighbours(started_items, "category", "finished")
        .filter(isnotnull("previous"))
        .groupBy(
            col("previous.category").alias("from_category"),
            col("category").alias("to_category"),
        )
        .agg(
            count("*").alias("handoffs"),
            count_if(wait_hours.isNull()).alias("overlapping"),
            avg(wait_hours).alias("mean_wait_hours"),
        )
    )


def build_state_intervals(history: DataFrame) -> DataFrame:
    """Collapse each item's consecutive reports with the same state into intervals (gaps and islands)."""
    reports, row_count = materialize_with_count(
        history.filter(is_state_report())
        .select("work_item_id", *REPORT_SORT_COLUMNS, "state", "produced_qty")
        .distinct()
    )
    timelines = OrderedGroups(reports, ["work_item_id"], REPORT_SORT_COLUMNS, row_count)
    reports_with_neighbours = timelines.with_neighbours(reports, "state", "event_ts")
    start_flag = is_run_start("state").cast("int")
    end_ts = when(col("next.state") != col("state"), col("next.event_ts"))
    return (
        timelines.with_totals_before(reports_with_neighbours, earlier_starts=start_flag)
        .groupBy(
            "work_item_id",
            (col("earlier_starts") + start_flag).alias("interval_no"),
            "state",
        )
        .agg(
            F.min("event_ts").alias("from_ts"),
            F.max(end_ts).alias("to_ts"),
            count("*").alias("report_count"),
            total("produced_qty").alias("produced_qty"),
        )
    )


def compute_daily_work_in_progress(
    items: DataFrame, history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count started but unfinished items per category at the end of each day.

    Counts are running totals of state changes, so the cost per item does not depend on how long it
    stays open. Both windows have at most one row per day in each partition.
    """
    end_of_day_states = (
        history.filter(is_state_report())
        .withColumn("day", greatest(to_date("event_ts"), lit(first_day)))
        .filter(col("day") <= last_day)
        .groupBy(col("work_item_id").alias("id"), "day")
        .agg(latest_non_null("state")["state"].alias("state"))
    )
    item_window = Window.partitionBy("id").orderBy("day")
    state_flags = {
        "open_items": col("state") != DONE,
        "paused_items": col("state") == PAUSED,
    }
    deltas = {
        name: flag.cast("int") - lag(flag.cast("int"), 1, 0).over(item_window)
        for name, flag in state_flags.items()
    }
    daily_deltas = (
        end_of_day_states.withColumns(deltas)
        .join(
            items.select("id", to_string_or_empty("category").alias("category")), "id"
        )
        .groupBy("category", "day")
        .agg(*[F.sum(name).alias(name) for name in state_flags])
    )
    category_window = Window.partitionBy("category").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "until": coalesce(
                date_sub(lead("day").over(category_window), 1), lit(last_day)
            ),
            **{name: F.sum(name).over(category_window) for name in state_flags},
        }
    )
    return running_totals.filter(col("open_items") > 0).select(
        explode(sequence("day", "until")).alias("work_day"), "category", *state_flags
    )
