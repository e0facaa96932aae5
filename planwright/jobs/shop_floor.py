"""Submit and apply shop-floor edits to status rows, which can arrive at any time.

Submitting an edit only appends to an inbox directory, so it neither blocks on nor conflicts with a running
job. The jobs consume pending edits on their own schedule and apply each exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    lit,
    now,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType

from planwright.operators.joins import anti_join
from planwright.operators.number_sets import BitmapSet
from planwright.plans.shop_floor import find_status_mismatches
from planwright.rules import DONE
from planwright.schemas import BIGINT, TEXT, WORK_HISTORY, WORK_STATUS, Table, Tables
from planwright.sources.files import StoragePath, make_unique_path
from planwright.sources.parquet import stream_parquet
from planwright.sources.scratch import materialize, materialize_with_count
from planwright.sources.targets import Targets, Transaction
from planwright.streaming.runner import AVAILABLE_NOW, start_stream

# `edited` lists the columns that an edit sets, which distinguishes an explicit null from an unchanged column.
STATUS_EDITS = Table(
    "status_edits",
    {**WORK_STATUS.columns, "edited": ArrayType(TEXT), "submitted_micros": BIGINT},
)
# Edits with no matching status row, for example because the row had just been purged.
UNMATCHED_EDITS = Table("unmatched_edits", {**STATUS_EDITS.columns, "edited": TEXT})

_EDITABLE_COLUMNS = [name for name in WORK_STATUS.columns if name != "id"]


def submit_edits(inbox: str, edits: DataFrame) -> None:
    """Queue partial updates to status rows by `id`. Only the columns present in `edits` will be overwritten."""
    unknown_cols = set(edits.columns) - set(WORK_STATUS.columns)
    if unknown_cols:
        raise ValueError(
            f"work_status has no columns: {', '.join(sorted(unknown_cols))}"
        )
    edits_with_metadata = edits.withColumns(
        {"edited": lit(edits.columns), "submitted_micros": unix_micros(now())}
    )
    STATUS_EDITS.conform(edits_with_metadata).write.parquet(
        make_unique_path(f"{inbox}/submitted", "edits")
    )


def apply_pending_edits(inbox: str, targets: Targets) -> None:
    """Apply the edits submitted since the last call, using last-write-wins for each row and column."""
    if StoragePath(targets.spark, f"{inbox}/submitted").exists():
        edits = stream_parquet(targets.spark, f"{inbox}/submitted/*", STATUS_EDITS)
        start_stream(
            edits, targets, _apply_edits, f"{inbox}/checkpoint", AVAILABLE_NOW
        ).awaitTermination()


def filter_in_progress(status: DataFrame) -> DataFrame:
    """Return unfinished status rows, excluding those with a null quantity, which the work sync will reset."""
    return status.filter(~col("state").eqNullSafe(DONE)).dropna(
        subset=["produced_qty", "to_produce_qty"]
    )


def build_produced_qty_edits(planning: Tables) -> DataFrame:
    """Build edits that set `produced_qty` of in-progress items to the total reported in their work history."""
    status = filter_in_progress(planning.read(WORK_STATUS))
    return (
        find_status_mismatches(
            status,
            BitmapSet(status, "id").inside(planning.read(WORK_HISTORY), "work_item_id"),
        )
        .filter(col("qty_differs"))
        .select("id", col("history_qty").try_cast("int").alias("produced_qty"))
        .filter(col("produced_qty") > 0)
    )


def _apply_edits(transaction: Transaction, batch: DataFrame) -> None:
    edits = materialize(batch)
    latest_value_aggs = [
        F.max(
            when(array_contains("edited", name), struct("submitted_micros", name))
        ).alias(name)
        for name in _EDITABLE_COLUMNS
    ]
    latest_edits = edits.groupBy("id").agg(struct(*latest_value_aggs).alias("edit"))
    edit = col("edit")
    updates = {
        name: when(edit[name].isNull(), col(name)).otherwise(edit[name][name])
        for name in _EDITABLE_COLUMNS
    }
    status = BitmapSet(edits, "id").inside(
        transaction.read(WORK_STATUS, near=edits), "id"
    )
    updated_status, updated_count = materialize_with_count(
        status.join(latest_edits, "id").withColumns(updates)
    )
    if updated_count:
        transaction.merge(WORK_STATUS, updated_status)
    transaction.append(UNMATCHED_EDITS, anti_join(edits, updated_status, "id"))
