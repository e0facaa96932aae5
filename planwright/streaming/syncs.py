"""Streaming versions of the work item and recipe syncs, which process only the rows added since the last batch."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from planwright.functions.text import code
from planwright.jobs.recipe_sync import (
    REJECTED_RECIPES,
    counted_comparison,
    dedupe_stored_recipes,
    log_changes,
    store_changes,
)
from planwright.jobs.work_sync import (
    get_max_stored_id,
    insert_work_items,
    seed_work_status,
)
from planwright.operators.joins import semi_join
from planwright.plans.recipes import RECIPE_KEY, extract_recipes, get_latest_recipes
from planwright.plans.work_load import seed_status_rows
from planwright.rules import DEFAULT_RULES, Rules
from planwright.schemas import (
    BIGINT,
    BILLING_DOCS,
    BILLING_LINES,
    CATALOG_ENTRIES,
    ORDER_LINES,
    RECIPES,
    ROUTINGS,
    SALES_ORDERS,
    TEXT,
    WORK_ITEMS,
    WORK_STATUS,
    Tables,
)
from planwright.session import run_in_parallel
from planwright.sources.parquet import OverlayTables
from planwright.sources.targets import Targets, Transaction
from planwright.streaming.results import MergeOnReadTable, BatchLookup
from planwright.streaming.runner import DEFAULT_TRIGGER_INTERVAL, start_stream

log = logging.getLogger(__name__)

# Tracks the highest `src_seq` seen for each recipe, which the recipes table itself doesn't store.
RECIPE_SOURCES = MergeOnReadTable(
    "recipe_sources",
    {"product_code": TEXT, "material_code": TEXT, "src_seq": BIGINT},
    RECIPE_KEY,
)


def stream_work_items(
    order_lines: DataFrame,
    erp: Tables,
    targets: Targets,
    checkpoint: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Load work items from a stream of order lines, keeping the first valid step that arrives for each key.

    Status rows for existing items are seeded once, at startup. After that each batch is append-only and
    writes its new items, their status rows and its rejected rows in a single commit.
    """
    _, max_stored_id = run_in_parallel(
        targets.spark,
        lambda: seed_work_status(targets),
        lambda: get_max_stored_id(targets),
    )

    def load_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        lines_lookup = BatchLookup(batch_df, "order_no")
        filtered_erp = _filter_erp_by_lines(lines_lookup, erp)
        stored_df = lines_lookup.among(transaction.read(WORK_ITEMS))
        report = insert_work_items(
            transaction,
            filtered_erp,
            stored_df,
            max_stored_id,
            rules,
            quarantine=transaction.append,
        )
        new_items_df = transaction.appended(WORK_ITEMS)
        transaction.append(
            WORK_STATUS,
            seed_status_rows(new_items_df, WORK_STATUS.empty(targets.spark)),
        )
        log.info("Work items loaded from a batch: %s", report)

    return start_stream(order_lines, targets, load_batch, checkpoint, every)


def _filter_erp_by_lines(lines_lookup: BatchLookup, erp: Tables) -> Tables:
    """Filter the large ERP tables to the rows related to the given order lines, to avoid shuffling them in full."""
    docs_lookup = BatchLookup(lines_lookup.among(erp.read(BILLING_DOCS)), "doc_no")
    routings_df = erp.read(ROUTINGS).withColumn("product_code", code("product_code"))
    filtered_tables = {
        ORDER_LINES: lines_lookup.rows,
        SALES_ORDERS: lines_lookup.among(erp.read(SALES_ORDERS)),
        BILLING_DOCS: docs_lookup.rows,
        BILLING_LINES: docs_lookup.among(erp.read(BILLING_LINES)),
        ROUTINGS: semi_join(
            routings_df,
            lines_lookup.rows.select(code("product_code")).distinct(),
            "product_code",
        ),
    }
    return OverlayTables(erp, filtered_tables)


def stream_recipes(
    bom: DataFrame,
    erp: Tables,
    targets: Targets,
    checkpoint: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Upsert recipes from a stream of bill-of-materials entries. A late entry never overwrites a newer one.

    Stored recipes are deduplicated once, at startup. Each batch reads and rewrites only the partitions that
    contain its products, and is append-only if it updates no existing recipes.
    """

    def upsert_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        lookup = BatchLookup(
            extract_recipes(batch_df, erp.read(CATALOG_ENTRIES), rules), "product_code"
        )
        seen_df = RECIPE_SOURCES.touched_by(transaction, lookup).withColumnRenamed(
            "src_seq", "seen_seq"
        )
        newer_df = (
            get_latest_recipes(lookup.rows)
            .join(seen_df, RECIPE_KEY, "left")
            .filter(isnull("seen_seq") | (col("src_seq") > col("seen_seq")))
        )
        stored_df = transaction.read(RECIPES, near=lookup.rows)
        comparison_df, counts = counted_comparison(lookup.among(stored_df), newer_df)
        sources_df = comparison_df.filter(isnotnull("new")).select(
            *RECIPE_KEY, "new.src_seq"
        )
        run_in_parallel(
            transaction.spark,
            lambda: store_changes(
                transaction, comparison_df, stored_df.columns, counts["updated"]
            ),
            lambda: log_changes(transaction, comparison_df),
            lambda: RECIPE_SOURCES.upsert(transaction, sources_df),
            lambda: transaction.append(
                REJECTED_RECIPES, lookup.rows.filter(isnotnull("reject_reason"))
            ),
        )

    dedupe_stored_recipes(targets)
    return start_stream(bom, targets, upsert_batch, checkpoint, every)
