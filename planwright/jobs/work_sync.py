"""Work sync job: insert new pending steps as work items, then seed a status row for every item.

The two phases commit separately, items first. Each depends only on persisted state, so if the job stops
between them, the next run inserts no duplicates and backfills the missing status rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, when

from planwright.functions.numbers import total
from planwright.plans import work_load
from planwright.plans.backlog import build_backlog_snapshot, pending_work
from planwright.rules import DEFAULT_RULES, Rules
from planwright.schemas import (
    BIGINT,
    DOUBLE,
    TEXT,
    WORK_ITEMS,
    WORK_STATUS,
    Table,
    Tables,
)
from planwright.session import run_in_parallel
from planwright.sources.scratch import materialize_with_metrics, observe_metrics
from planwright.sources.targets import Targets, Transaction

log = logging.getLogger(__name__)

WORK_ITEM_ID_HIGH_WATER_MARK = "highest_work_item_id"

# Quarantine table with the raw ERP numeric values. `steps` is the number of identical steps that a row represents.
REJECTED_WORK = Table(
    "rejected_work",
    {
        "line_seq": BIGINT,
        "order_no": BIGINT,
        "product_code": TEXT,
        "process_code": TEXT,
        "category": TEXT,
        "ordered_qty": DOUBLE,
        "billed_qty": DOUBLE,
        "pending_qty": DOUBLE,
        "unit_price": DOUBLE,
        "run_time": DOUBLE,
        "reject_reason": TEXT,
        "steps": BIGINT,
    },
)


@dataclass(frozen=True)
class LoadReport:
    """Load metrics: pending steps by outcome, their distinct orders, and the number of pre-existing keys."""

    processed: int
    distinct_orders: int
    stored_keys: int
    inserted: int
    skipped: int
    excluded: int
    duplicates: int
    rejected: int
    inserted_pct: float | None


@dataclass(frozen=True)
class SeedReport:
    """Counts of status rows that were inserted or had their quantities reset, plus those rows with their `action`."""

    inserted: int
    reset: int
    changes: DataFrame = field(repr=False, compare=False)


def sync_work(
    erp: Tables, targets: Targets, rules: Rules = DEFAULT_RULES
) -> tuple[LoadReport, SeedReport]:
    """Load new work items, then seed their status rows."""
    return load_work_items(erp, targets, rules), seed_work_status(targets)


def refresh_and_sync_work(
    erp: Tables, targets: Targets, rules: Rules = DEFAULT_RULES
) -> tuple[DataFrame, LoadReport, SeedReport]:
    """Refresh existing items, then sync. Return the action taken on each existing item and both sync reports."""
    return refresh_work_items(erp, targets, rules), *sync_work(erp, targets, rules)


def load_work_items(
    erp: Tables, targets: Targets, rules: Rules = DEFAULT_RULES
) -> LoadReport:
    """Append new work items and overwrite the quarantine table with this run's rejected rows."""
    id_floor = get_max_stored_id(targets)

    def load(transaction: Transaction) -> LoadReport:
        existing_items = transaction.read(WORK_ITEMS)
        return insert_work_items(
            transaction,
            erp,
            existing_items,
            id_floor,
            rules,
            quarantine=transaction.replace,
        )

    report = targets.transact(load)
    log.info("Work items loaded: %s", report)
    return report


def get_max_stored_id(targets: Targets) -> int:
    """Return the highest id in use. Safe outside a transaction: jobs that add or delete ids raise the high-water mark."""
    return work_load.get_max_id(targets.read(WORK_ITEMS), targets.read(WORK_STATUS))


def insert_work_items(
    transaction: Transaction,
    erp: Tables,
    existing_items: DataFrame,
    id_floor: int,
    rules: Rules,
    quarantine: Callable[[Table, DataFrame], object],
) -> LoadReport:
    """Append pending steps whose keys are not in `existing_items`, and write rejected rows with `quarantine`.

    The ERP is read once. In steady state nearly all keys already exist, so steps are deduplicated on their
    codes alone, and the remaining columns are fetched from the backlog snapshot only for the inserted rows.
    """
    backlog, existing_key_count = run_in_parallel(
        transaction.spark,
        lambda: build_backlog_snapshot(erp, rules),
        work_load.stored_keys(existing_items).count,
    )
    candidates, candidate_observation = observe_metrics(
        work_load.select_narrow_candidates(backlog, erp, existing_items, rules),
        processed=total("steps"),
        excluded=total(when(col("skipped"), col("steps"))),
    )
    selected, metrics = materialize_with_metrics(
        candidates.filter(col("wanted")), winners=count_if(work_load.is_valid())
    )

    def insert_new_items() -> int:
        start_after = max(id_floor, transaction.mark(WORK_ITEM_ID_HIGH_WATER_MARK) or 0)
        if metrics["winners"]:
            transaction.set_mark(
                WORK_ITEM_ID_HIGH_WATER_MARK, start_after + metrics["winners"]
            )
        rows_with_ids = work_load.numbered_winners(
            selected, start_after, metrics["winners"]
        )
        new_items = work_load.to_work_rows(
            work_load.with_details(rows_with_ids, selected, backlog, metrics["winners"])
        )
        inserted = transaction.append(
            WORK_ITEMS, new_items if metrics["winners"] else new_items.limit(0)
        )
        if inserted != metrics["winners"]:
            raise ValueError(
                f"{metrics['winners']} new keys gave {inserted} items; is line_seq unique?"
            )
        return inserted

    def quarantine_rejected_rows() -> int:
        rejected_rows, rejected_observation = observe_metrics(
            work_load.get_rejected_rows(selected), steps=total("steps")
        )
        quarantine(REJECTED_WORK, rejected_rows)
        return rejected_observation.get["steps"]

    count_orders = backlog.lines.select("order_no").distinct().count
    inserted, rejected, order_count = run_in_parallel(
        transaction.spark, insert_new_items, quarantine_rejected_rows, count_orders
    )
    processed = candidate_observation.get["processed"]
    excluded = candidate_observation.get["excluded"]
    return LoadReport(
        processed=processed,
        distinct_orders=order_count,
        stored_keys=existing_key_count,
        inserted=inserted,
        skipped=processed - inserted,
        excluded=excluded,
        duplicates=processed - inserted - excluded - rejected,
        rejected=rejected,
        inserted_pct=_percent(inserted, processed),
    )


def _percent(numerator: int, denominator: int) -> float | None:
    return (
        float(
            (Decimal(100 * numerator) / denominator).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        )
        if denominator
        else None
    )


def seed_work_status(targets: Targets) -> SeedReport:
    """Insert missing status rows and reset incomplete ones. Append instead of merging if no existing row changes."""

    def seed(transaction: Transaction) -> SeedReport:
        items = transaction.read(WORK_ITEMS).select("id", "ordered_qty")
        status = transaction.read(WORK_STATUS)
        is_insert = col("action") == "insert"
        is_reset = col("action") == "reset"
        changes, counts = materialize_with_metrics(
            work_load.seed_status_rows(items, _mask_complete_rows(status)).filter(
                is_insert | is_reset
            ),
            inserted=count_if(is_insert),
            reset=count_if(is_reset),
            overwritten=count_if(is_reset & col("changed")),
        )
        write = transaction.merge if counts["overwritten"] else transaction.append
        write(WORK_STATUS, changes.filter(col("changed")))
        return SeedReport(counts["inserted"], counts["reset"], changes)

    report = targets.transact(seed)
    log.info("Work status seeded: %s", report)
    return report


def _mask_complete_rows(status: DataFrame) -> DataFrame:
    """Mask the non-key columns of rows that have both quantities. Seeding only needs to know that these rows exist."""
    qty_cols = ("produced_qty", "to_produce_qty")
    is_complete = isnotnull("produced_qty") & isnotnull("to_produce_qty")
    placeholders = {
        name: 0 if name in qty_cols else None
        for name in WORK_STATUS.columns
        if name != "id"
    }
    return status.withColumns(
        {
            name: when(is_complete, value).otherwise(col(name))
            for name, value in placeholders.items()
        }
    )


def refresh_work_items(
    erp: Tables, targets: Targets, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Update the due dates and quantities of unfinished items. Return each `id` with its `action`."""
    pending = pending_work(erp, rules)

    def refresh(transaction: Transaction) -> DataFrame:
        merged, counts = materialize_with_metrics(
            work_load.refreshed_items(
                pending, transaction.read(WORK_ITEMS), transaction.read(WORK_STATUS)
            ),
            updated=count_if(col("action") == "updated"),
        )
        log.info("Work items to refresh: %d", counts["updated"])
        if counts["updated"]:
            transaction.merge(WORK_ITEMS, merged.filter(col("action") == "updated"))
        return merged.select("id", "action")

    return targets.transact(refresh)
