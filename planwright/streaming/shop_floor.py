"""Streaming jobs for shop-floor reports, which may be duplicated or arrive days late."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    isnull,
    lead,
    lit,
    make_dt_interval,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from planwright.functions.dates import hour_start
from planwright.functions.numbers import total
from planwright.functions.text import to_string_or_empty
from planwright.operators.joins import skew_join
from planwright.operators.merge import RETAINED, UNCHANGED, classify_changes
from planwright.plans.shop_floor import (
    REPORT_SORT_COLUMNS,
    is_dated_report,
    is_state_report,
    latest_non_null,
)
from planwright.rules import DONE, WAITING
from planwright.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    TEXT,
    TIMESTAMP,
    WORK_HISTORY,
    WORK_ITEMS,
    Table,
    Tables,
)
from planwright.session import run_in_parallel
from planwright.sources.scratch import materialize
from planwright.sources.targets import Targets, Transaction
from planwright.streaming.results import MergeOnReadTable, BatchLookup
from planwright.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    BatchHandler,
    start_stream,
)

ACCEPTED_REPORTS = Table(
    "accepted_reports",
    {**WORK_HISTORY.columns, "event_day": DATE},
    partition_by="event_day",
)
QUARANTINED_REPORTS = Table(
    "quarantined_reports", {**ACCEPTED_REPORTS.columns, "disposition": TEXT}
)

# `event_ts` and `history_id` identify the report that set the current state.
LIVE_STATUS = MergeOnReadTable(
    "live_status",
    {
        "work_item_id": BIGINT,
        "state": TEXT,
        "produced_qty": BIGINT,
        "report_count": BIGINT,
        "first_ts": TIMESTAMP,
        "last_ts": TIMESTAMP,
        "event_ts": TIMESTAMP,
        "history_id": BIGINT,
    },
    ["work_item_id"],
)
HOURLY_OUTPUT = MergeOnReadTable(
    "hourly_output",
    {
        "hour_start": TIMESTAMP,
        "category": TEXT,
        "report_count": BIGINT,
        "done_reports": BIGINT,
        "produced_qty": BIGINT,
    },
    ["hour_start", "category"],
)
# One row per batch, item and period, holding the first report's timestamp and the latest report.
ACTIVE_PERIODS = Table(
    "active_periods",
    {
        "work_item_id": BIGINT,
        "period": BIGINT,
        "first_ts": TIMESTAMP,
        "event_ts": TIMESTAMP,
        "history_id": BIGINT,
        "state": TEXT,
    },
)
STALLS = MergeOnReadTable(
    "stalls",
    {
        "history_id": BIGINT,
        "work_item_id": BIGINT,
        "state": TEXT,
        "stalled_since": TIMESTAMP,
        "resumed_ts": TIMESTAMP,
        "alert_after": TIMESTAMP,
        "withdrawn": BOOLEAN,
    },
    ["history_id"],
)

_COUNTED_COLUMNS = ["work_item_id", *REPORT_SORT_COLUMNS, "state", "produced_qty"]


def stream_report_ingest(
    reports: DataFrame,
    planning: Tables,
    targets: Targets,
    checkpoint: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Deduplicate reports and write them partitioned by day, quarantining those with an unknown item or no event time."""

    def ingest_batch(transaction: Transaction, new_reports_df: DataFrame) -> None:
        disposition = when(isnull("category"), "unknown_item").when(
            isnull("event_ts"), "no_time"
        )
        derived_columns = {"event_day": to_date("event_ts"), "disposition": disposition}
        classified_df = materialize(
            _with_category(new_reports_df, planning).withColumns(derived_columns)
        )
        run_in_parallel(
            transaction.spark,
            lambda: transaction.append(
                ACCEPTED_REPORTS, classified_df.filter(isnull("disposition"))
            ),
            lambda: transaction.append(
                QUARANTINED_REPORTS, classified_df.filter(isnotnull("disposition"))
            ),
        )

    return start_stream(
        reports,
        targets,
        _with_report_deduplication("landed", ingest_batch),
        checkpoint,
        every,
    )


def read_ingested_reports(source: Tables) -> DataFrame:
    """Return the union of accepted and quarantined reports, labelled by `disposition`."""
    accepted_df = source.read(ACCEPTED_REPORTS).withColumn(
        "disposition", lit("accepted")
    )
    return accepted_df.unionByName(source.read(QUARANTINED_REPORTS))


def stream_live_status(
    reports: DataFrame,
    targets: Targets,
    checkpoint: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain each item's latest state and totals. A late report adds to the totals but never overwrites a newer state."""

    def update_status(transaction: Transaction, new_reports_df: DataFrame) -> None:
        LIVE_STATUS.accumulate(
            transaction,
            new_reports_df.withColumns(
                {
                    "report_count": lit(1),
                    "first_ts": col("event_ts"),
                    "last_ts": col("event_ts"),
                }
            ),
            produced_qty=total("produced_qty"),
            report_count=F.sum("report_count"),
            first_ts=F.min("first_ts"),
            last_ts=F.max("last_ts"),
            **_latest_state_report(),
        )

    dated_df = reports.filter(is_dated_report()).select(_COUNTED_COLUMNS)
    return start_stream(
        dated_df,
        targets,
        _with_report_deduplication("live_status", update_status),
        checkpoint,
        every,
    )


def live_status(source: Tables) -> DataFrame:
    """Return each reported item's state and totals as of the last batch."""
    return (
        LIVE_STATUS.current(source)
        .drop(*REPORT_SORT_COLUMNS)
        .fillna({"state": WAITING})
    )


def stream_hourly_output(
    reports: DataFrame,
    planning: Tables,
    targets: Targets,
    checkpoint: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain report and unit counts per hour and category in `HOURLY_OUTPUT`. Late reports update past hours."""

    def update_totals(transaction: Transaction, new_reports_df: DataFrame) -> None:
        metrics_df = _with_category(new_reports_df, planning).select(
            hour_start("event_ts").alias("hour_start"),
            to_string_or_empty("category").alias("category"),
            lit(1).alias("report_count"),
            (col("state") == DONE).cast("int").alias("done_reports"),
            "produced_qty",
        )
        HOURLY_OUTPUT.accumulate(
            transaction,
            metrics_df,
            **{name: total(name) for name in metrics_df.columns[2:]},
        )

    dated_df = reports.filter(isnotnull("event_ts")).select(_COUNTED_COLUMNS)
    return start_stream(
        dated_df,
        targets,
        _with_report_deduplication("hourly_output", update_totals),
        checkpoint,
        every,
    )


def stream_stalls(
    reports: DataFrame,
    targets: Targets,
    checkpoint: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    silent_days: int = 3,
) -> StreamingQuery:
    """Record a stall when an unfinished item is inactive for over `silent_days`, and retract it if late reports fill the gap.

    Event time is bucketed into periods of `silent_days` days. A stall cannot fit within one period, so the state
    holds only each item's first and last event per period and does not grow with duplicates or bursts of reports.
    The open gap after an item's latest report is recorded immediately, along with the time it becomes an alert,
    because the item may never appear in a later batch. Read the results with `get_stall_alerts`.
    """

    def aggregate_periods(df: DataFrame) -> DataFrame:
        aggregations = {"first_ts": F.min("first_ts"), **_latest_state_report()}
        return df.groupBy("work_item_id", "period").agg(
            *[expr.alias(name) for name, expr in aggregations.items()]
        )

    def update_stalls(transaction: Transaction, batch_df: DataFrame) -> None:
        period = floor(unix_date(to_date("event_ts")) / silent_days)
        lookup = BatchLookup(
            aggregate_periods(
                batch_df.withColumns({"period": period, "first_ts": col("event_ts")})
            ),
            "work_item_id",
        )
        periods_df = aggregate_periods(
            lookup.rows.unionByName(lookup.among(transaction.read(ACTIVE_PERIODS)))
        )
        gaps_df = _find_reporting_gaps(periods_df, silent_days)
        existing_df = STALLS.touched_by(transaction, lookup).filter(~col("withdrawn"))
        changes_df = classify_changes(
            existing_df, gaps_df, ["history_id"], gaps_df.columns[1:]
        ).filter(col("action") != UNCHANGED)
        run_in_parallel(
            transaction.spark,
            lambda: transaction.append(ACTIVE_PERIODS, lookup.rows),
            lambda: STALLS.upsert(
                transaction,
                changes_df.withColumn("withdrawn", col("action") == RETAINED),
            ),
        )

    return start_stream(
        reports.filter(is_state_report()), targets, update_stalls, checkpoint, every
    )


def get_stall_alerts(source: Tables, now: datetime) -> DataFrame:
    """Return stalls that have ended, plus open stalls that exceed the inactivity threshold as of `now`."""
    is_overdue = col("alert_after") < lit(now.isoformat()).cast(TIMESTAMP)
    alerts_df = STALLS.current(source).filter(
        ~col("withdrawn") & (isnotnull("resumed_ts") | is_overdue)
    )
    return alerts_df.drop("alert_after", "withdrawn")


def _find_reporting_gaps(periods_df: DataFrame, silent_days: int) -> DataFrame:
    """Return reports in an unfinished state whose next report came over `silent_days` later or has not arrived yet."""
    # An item has at most one row per period.
    resumed_ts = lead("first_ts").over(
        Window.partitionBy("work_item_id").orderBy("period")
    )
    gaps_df = periods_df.select(
        "history_id",
        "work_item_id",
        "state",
        col("event_ts").alias("stalled_since"),
        resumed_ts.alias("resumed_ts"),
        (col("event_ts") + make_dt_interval(lit(silent_days))).alias("alert_after"),
    )
    is_open_or_overdue = isnull("resumed_ts") | (col("resumed_ts") > col("alert_after"))
    return gaps_df.filter((col("state") != DONE) & is_open_or_overdue)


def _with_report_deduplication(
    table_prefix: str, handler: BatchHandler
) -> BatchHandler:
    """Wrap `handler` so that it receives only new reports, deduplicated against a table of processed IDs."""
    seen_ids = Table(f"{table_prefix}_report_ids", {"history_id": BIGINT})

    def apply_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        lookup = BatchLookup(batch_df.distinct(), "history_id")
        new_reports_df = lookup.rows.join(
            lookup.among(transaction.read(seen_ids)), "history_id", "left_anti"
        )
        run_in_parallel(
            transaction.spark,
            lambda: transaction.append(seen_ids, new_reports_df),
            lambda: handler(transaction, new_reports_df),
        )

    return apply_batch


def _with_category(reports: DataFrame, planning: Tables) -> DataFrame:
    """Add the item's `category`, which is null only if the item is unknown. Only the reported items are read."""
    items_df = (
        planning.read(WORK_ITEMS)
        .select("id", to_string_or_empty("category"))
        .toDF("work_item_id", "category")
    )
    lookup = BatchLookup(reports, "work_item_id")
    return skew_join(lookup.rows, lookup.among(items_df), "work_item_id", "left")


def _latest_state_report() -> dict[str, Column]:
    return {
        name: latest_non_null("state")[name] for name in (*REPORT_SORT_COLUMNS, "state")
    }
