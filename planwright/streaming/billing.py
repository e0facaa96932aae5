"""Streaming jobs that update the order backlog and match orders to invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from planwright.functions.numbers import null_to_zero
from planwright.operators.joins import skew_join
from planwright.plans.backlog import join_order_lines, open_orders, filter_outstanding
from planwright.plans.billing import ORDER_PRODUCT_KEY, aggregate_billed_quantities
from planwright.rules import INVOICE, DEFAULT_RULES, Rules
from planwright.schemas import (
    BIGINT,
    BILLING_DOCS,
    DOUBLE,
    ORDER_LINES,
    TEXT,
    TIMESTAMP,
    Table,
    Tables,
)
from planwright.session import run_in_parallel
from planwright.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_count,
)
from planwright.sources.targets import Targets, Transaction
from planwright.streaming.results import MergeOnReadTable, BatchLookup
from planwright.streaming.runner import DEFAULT_TRIGGER_INTERVAL, start_stream

# Fully billed lines are retained because a credit note can reopen them.
BILLED_LINES = MergeOnReadTable(
    "billed_order_lines",
    {
        "line_seq": BIGINT,
        "order_no": BIGINT,
        "product_code": TEXT,
        "ordered_qty": DOUBLE,
        "billed_qty": DOUBLE,
    },
    ["line_seq"],
)

ARRIVED_ORDERS = Table("arrived_orders", {"order_no": BIGINT, "order_ts": TIMESTAMP})
PENDING_INVOICES = Table(
    "early_invoices",
    {"order_no": BIGINT, "doc_no": BIGINT, "doc_ts": TIMESTAMP},
    split_by="order_no",
)
INVOICE_MATCHES = Table(
    "invoice_matches", {**ARRIVED_ORDERS.columns, **PENDING_INVOICES.columns}
)


def stream_backlog(
    billing_lines: DataFrame,
    erp: Tables,
    targets: Targets,
    checkpoint: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain the running billed total of each open order line. Read the result with `get_current_backlog`.

    The first run initializes the open lines as unbilled. Each micro-batch upserts only the affected lines.
    """

    def initialize_open_lines(transaction: Transaction) -> None:
        if not BILLED_LINES.exists(transaction):
            BILLED_LINES.upsert(
                transaction,
                join_order_lines(open_orders(erp, rules), erp.read(ORDER_LINES)),
            )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        batch_lookup = BatchLookup(batch_df, "doc_no")
        docs_df = batch_lookup.among(erp.read(BILLING_DOCS))
        delta_df = aggregate_billed_quantities(
            docs_df, batch_lookup.rows, rules
        ).withColumnRenamed("billed_qty", "added_qty")
        delta_lookup = BatchLookup(delta_df.filter(isnotnull("added_qty")), "order_no")
        lines_df = skew_join(
            BILLED_LINES.touched_by(transaction, delta_lookup),
            delta_lookup.rows,
            ORDER_PRODUCT_KEY,
        )
        BILLED_LINES.upsert(
            transaction,
            lines_df.withColumn(
                "billed_qty", null_to_zero("billed_qty") + col("added_qty")
            ),
        )

    targets.transact(initialize_open_lines)
    return start_stream(billing_lines, targets, process_batch, checkpoint, every)


def get_current_backlog(source: Tables) -> DataFrame:
    """Return the order lines that are not fully billed as of the latest micro-batch."""
    return filter_outstanding(BILLED_LINES.current(source))


def stream_invoice_matches(
    orders: DataFrame,
    docs: DataFrame,
    targets: Targets,
    checkpoint: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    within_days: int = 30,
) -> StreamingQuery:
    """Match orders to invoices issued up to `within_days` days later, regardless of which arrives first.

    Each order number arrives only once, so an invoice is resolved as soon as its order is known. Only
    invoices whose order has not yet arrived are buffered. Read the result with `invoiced_orders`.
    """
    orders = orders.select(*ARRIVED_ORDERS.columns).dropna()
    invoices = (
        docs.filter(col("doc_type") == INVOICE)
        .select(*PENDING_INVOICES.columns)
        .dropna()
    )
    deadline = col("order_ts") + make_dt_interval(lit(within_days))

    def enrich_new_invoices(
        transaction: Transaction, events_df: DataFrame
    ) -> DataFrame:
        """Left-join the batch's invoices to the known orders to add the order timestamp."""
        new_invoices = BatchLookup(
            events_df.select(invoices.columns).dropna(), "order_no"
        )
        known_orders_df = new_invoices.among(transaction.read(ARRIVED_ORDERS)).union(
            events_df.select(orders.columns).dropna()
        )
        return materialize(
            skew_join(new_invoices.rows, known_orders_df, "order_no", "left")
        )

    def resolve_pending_invoices(
        transaction: Transaction, events_df: DataFrame
    ) -> MaterializedResult:
        """Join the buffered invoices to the batch's orders."""
        new_orders = BatchLookup(events_df.select(orders.columns).dropna(), "order_no")
        pending_df = new_orders.among(transaction.read(PENDING_INVOICES))
        return materialize_with_count(
            skew_join(pending_df, new_orders.rows, "order_no")
        )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        events_df = materialize(batch_df)
        enriched_df, resolved = run_in_parallel(
            transaction.spark,
            lambda: enrich_new_invoices(transaction, events_df),
            lambda: resolve_pending_invoices(transaction, events_df),
        )
        if resolved.size:
            transaction.delete(
                PENDING_INVOICES, resolved.rows.select("order_no").distinct()
            )
        matches_df = enriched_df.unionByName(resolved.rows).filter(
            col("doc_ts").between(col("order_ts"), deadline)
        )
        run_in_parallel(
            transaction.spark,
            lambda: transaction.append(
                ARRIVED_ORDERS, events_df.select(orders.columns).dropna()
            ),
            lambda: transaction.append(
                PENDING_INVOICES, enriched_df.filter(isnull("order_ts"))
            ),
            lambda: transaction.append(INVOICE_MATCHES, matches_df),
        )

    return start_stream(
        orders.unionByName(invoices, allowMissingColumns=True),
        targets,
        process_batch,
        checkpoint,
        every,
    )


def invoiced_orders(source: Tables) -> DataFrame:
    """Return all order-invoice matches so far, plus one row with null invoice columns per unmatched order."""
    matches_df = source.read(INVOICE_MATCHES)
    unmatched_df = source.read(ARRIVED_ORDERS).join(
        matches_df.select("order_no").distinct(), "order_no", "left_anti"
    )
    return matches_df.unionByName(unmatched_df, allowMissingColumns=True)
