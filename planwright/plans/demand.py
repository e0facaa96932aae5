"""Backlog reports for planners: aging, month-end snapshots, workload and sheet demand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    last_day,
    lead,
    lit,
    nullif,
    sequence,
    struct,
    to_date,
    when,
)

from planwright.functions.dates import (
    UNKNOWN_DATE,
    to_date_or_default,
    format_year_month,
    month_offset,
    calendar_months_between,
    parse_date,
    week_start,
)
from planwright.functions.numbers import null_to_zero, total
from planwright.functions.text import to_string_or_empty
from planwright.operators.joins import skew_join
from planwright.operators.ordered import OrderedGroups
from planwright.plans.billing import (
    ORDER_PRODUCT_KEY,
    filter_billable_lines,
    get_billing_details,
)
from planwright.plans.shop_floor import aggregate_reported_progress
from planwright.plans.work_load import PROGRESS_COLUMNS
from planwright.rules import CLOSED_ORDER, DONE, DEFAULT_RULES, Rules
from planwright.schemas import (
    BILLING_DOCS,
    BILLING_LINES,
    ORDER_LINES,
    SALES_ORDERS,
    Tables,
)
from planwright.sources.scratch import materialize, materialize_with_count


def compute_backlog_aging(backlog: DataFrame, run_date: date) -> DataFrame:
    """Aggregate pending quantity and value by customer and age band (days overdue)."""
    days_overdue = datediff(lit(run_date), to_date("due_ts"))
    age_band = (
        when(days_overdue.isNull(), "no_date")
        .when(days_overdue <= 0, "not_due")
        .when(days_overdue <= 30, "days_1_30")
        .when(days_overdue <= 90, "days_31_90")
        .when(days_overdue <= 180, "days_91_180")
        .otherwise("over_180")
    )
    return backlog.groupBy(
        to_string_or_empty("customer_code").alias("customer_code"),
        age_band.alias("age_band"),
    ).agg(
        count_distinct("order_no").alias("order_count"),
        count("*").alias("line_count"),
        F.sum("pending_qty").alias("pending_qty"),
        total(col("pending_qty") * col("unit_price")).alias("pending_value"),
    )


def compute_month_end_backlog(
    erp: Tables, first_month: date, last_month: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconstruct month-end snapshots of the unbilled backlog from order and billing document dates.

    Rows are shuffled as month intervals. They are exploded into individual months only in the last step,
    where partial aggregation immediately reduces them to one row per month in each task.
    """
    num_months = calendar_months_between(first_month, last_month) + 1
    intervals = (
        _get_unbilled_intervals(erp, first_month, num_months, rules)
        .groupBy("order_no", "month", "until")
        .agg(count("*").alias("pairs"), F.sum("open_qty").alias("open_qty"))
    )
    # An order has at most one row per (month, until) pair. Each month counts it only in the first covering interval.
    preceding_window = (
        Window.partitionBy("order_no")
        .orderBy("month", "until")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    monthly_totals = (
        intervals.withColumn(
            "counted_until", null_to_zero(F.max("until").over(preceding_window))
        )
        .withColumn("month", explode(sequence("month", col("until") - 1)))
        .groupBy("month")
        .agg(
            count_if(col("month") >= col("counted_until")).alias("open_orders"),
            F.sum("pairs").alias("open_pairs"),
            F.sum("open_qty").alias("pending_qty"),
        )
    )
    calendar = monthly_totals.sparkSession.range(num_months, numPartitions=1).select(
        col("id").cast("int").alias("month")
    )
    month_end = last_day(add_months(lit(first_month), "month")).alias("month_end")
    return (
        calendar.join(monthly_totals, "month", "left")
        .fillna(0)
        .select(month_end, *monthly_totals.columns[1:])
    )


def _get_unbilled_intervals(
    erp: Tables, first_month: date, num_months: int, rules: Rules
) -> DataFrame:
    """Return the half-open intervals [`month`, `until`) in which `open_qty` was unbilled, per order and product."""
    orders = (
        erp.read(SALES_ORDERS)
        .filter(
            col("status").isin(rules.open_status, CLOSED_ORDER) & isnotnull("order_ts")
        )
        .select("order_no", month_offset("order_ts", first_month).alias("order_month"))
    )
    dated_docs = erp.read(BILLING_DOCS).withColumn(
        "doc_month", month_offset("doc_ts", first_month)
    )
    billing_details = get_billing_details(
        dated_docs.filter(isnotnull("doc_ts")), erp.read(BILLING_LINES), rules
    )
    billable_lines = filter_billable_lines(erp.read(ORDER_LINES))
    movements = (
        skew_join(
            billable_lines.unionByName(billing_details, allowMissingColumns=True),
            orders,
            "order_no",
        )
        .withColumn("month", greatest("order_month", "doc_month", lit(0)))
        .filter(col("month") < num_months)
        .groupBy(*ORDER_PRODUCT_KEY, "month")
        .agg(
            count("line_seq").alias("lines"),
            total("qty").alias("qty"),
            total("billed_qty").alias("billed_qty"),
        )
    )
    # Window partitions stay small: each has at most one row per month.
    cumulative_window = Window.partitionBy(ORDER_PRODUCT_KEY).orderBy("month")
    return movements.select(
        "order_no",
        "month",
        lead("month", default=num_months).over(cumulative_window).alias("until"),
        (
            F.sum("qty").over(cumulative_window)
            - F.sum("billed_qty").over(cumulative_window)
        ).alias("open_qty"),
        F.sum("lines").over(cumulative_window).alias("order_lines"),
    ).filter((col("open_qty") > 0) & (col("order_lines") > 0))


def compute_weekly_load(pending_steps: DataFrame) -> DataFrame:
    """Compute standard hours of pending work per category and due week, with a running total."""
    weekly_load = pending_steps.groupBy(
        "category", week_start(to_date_or_default("due_ts")).alias("due_week")
    ).agg(
        count("*").alias("step_rows"),
        count_distinct("order_no").alias("order_count"),
        count_if(isnull("run_time")).alias("untimed_rows"),
        (total(col("pending_qty") * col("run_time")) / 3600).alias("load_hours"),
    )
    # Window partitions stay small: each category has one row per week.
    cumulative_window = Window.partitionBy("category").orderBy("due_week")
    return weekly_load.withColumn(
        "cumulative_hours", F.sum("load_hours").over(cumulative_window)
    )


def work_queue(items_with_status: DataFrame, *extra_cols: str) -> DataFrame:
    """Rank unfinished items per category by earliest due date, with the seconds of work queued ahead of each."""
    remaining_qty = greatest(
        null_to_zero("to_produce_qty").cast("bigint") - null_to_zero("produced_qty"),
        lit(0),
    )
    due_on = parse_date("due_date")
    unfinished, row_count = materialize_with_count(
        items_with_status.filter(~col("state").eqNullSafe(DONE)).select(
            "id",
            *extra_cols,
            to_string_or_empty("category").alias("category"),
            due_on.alias("due_on"),
            due_on.isNull().alias("undated"),
            remaining_qty.alias("remaining_qty"),
            (remaining_qty * greatest("run_time", lit(0))).alias("work_seconds"),
        )
    )
    queues = OrderedGroups(
        unfinished, ["category"], ["undated", "due_on", "id"], row_count
    )
    ranked = queues.with_totals_before(
        unfinished, queue_position=lit(1), seconds_ahead=col("work_seconds")
    )
    return ranked.withColumn("queue_position", col("queue_position") + 1).drop(
        "undated"
    )


def compute_sheet_demand(backlog: DataFrame, recipes: DataFrame) -> DataFrame:
    """Compute the backlog's sheet demand per material and due month. Assumes one recipe per product and material."""
    lines = backlog.withColumn(
        "due_month", format_year_month(to_date_or_default("due_ts"))
    )
    return (
        skew_join(lines, recipes, "product_code")
        .groupBy("material_code", "due_month")
        .agg(
            total(col("pending_qty") * col("material_qty")).alias("sheets_needed"),
            count("*").alias("line_count"),
            count_distinct("order_no").alias("order_count"),
            count_if(isnull("material_qty")).alias("lines_without_qty"),
        )
    )


def forecast_order_completion(
    items_with_status: DataFrame,
    history: DataFrame,
    run_date: date,
    lookback_days: int = 90,
) -> DataFrame:
    """Forecast each order's completion, assuming every category processes its queue at its recent throughput.

    Throughput is the standard seconds reported per calendar day. An order completes with its last item,
    whose category is the `bottleneck`. The estimate is null if any required category has no throughput,
    and `days_late` is null if the order's due date is unknown.
    """
    items = materialize(
        items_with_status.select(
            "id", "order_no", "category", "due_date", "run_time", *PROGRESS_COLUMNS
        )
    )
    recent_history = history.filter(
        datediff(lit(run_date), to_date("event_ts")).between(0, lookback_days - 1)
    )
    throughput = (
        items.join(aggregate_reported_progress(recent_history), "id")
        .groupBy(to_string_or_empty("category").alias("category"))
        .agg(
            F.sum(
                col("history_qty").cast("double") * greatest("run_time", lit(0))
            ).alias("seconds_done")
        )
        .filter(col("seconds_done") > 0)
    )
    days_to_finish = ceil(
        (col("seconds_ahead") + col("work_seconds"))
        * float(lookback_days)
        / col("seconds_done")
    )
    bottleneck = F.max(
        struct(days_to_finish.isNull(), days_to_finish.alias("days"), "category")
    )
    due_on = F.min(nullif("due_on", lit(UNKNOWN_DATE)))
    return (
        skew_join(work_queue(items, "order_no"), throughput, "category", "left")
        .groupBy("order_no")
        .agg(
            count("*").alias("open_items"),
            due_on.alias("due_on"),
            bottleneck["category"].alias("bottleneck"),
            bottleneck["days"].alias("days_to_go"),
            (bottleneck["days"] + datediff(lit(run_date), due_on)).alias("days_late"),
        )
    )
