"""Schema definitions for the ERP and planning tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from planwright.rules import WAITING

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
DECIMAL_10_2 = DecimalType(10, 2)
DECIMAL_10_3 = DecimalType(10, 3)

MAX_CODE_LENGTH = 255


class MissingColumnsError(ValueError):
    """Raised when a stored table is missing declared columns."""


@dataclass(frozen=True)
class Table:
    """A table definition: name, column types, logical key, column defaults and storage layout.

    Folder storage partitions the table by the values of `partition_by`, or else by ranges or hashes of
    `split_by`, whose partitions are rewritten independently. A database enforces a unique key (`unique`),
    NOT NULL columns (`required`) and a foreign key (`parent`).
    """

    name: str
    columns: Mapping[str, DataType] = field(compare=False)
    key: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict, compare=False)
    partition_by: str | None = None
    split_by: str | None = None
    unique: bool = False
    required: tuple[str, ...] = ()
    parent: Table | None = None

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    def extended(self, stored_schema: StructType) -> Table:
        """Return this table extended with any site-specific columns, so that rewrites preserve them."""
        extra_columns = {
            column.name: column.dataType
            for column in stored_schema
            if column.name not in self.columns
        }
        return (
            replace(self, columns={**self.columns, **extra_columns})
            if extra_columns
            else self
        )

    def require_columns(self, actual_columns: list[str]) -> None:
        """Raise if a declared column is missing, since Spark would otherwise read it as all nulls."""
        missing = [name for name in self.columns if name not in actual_columns]
        if missing:
            raise MissingColumnsError(
                f"{self.name} lacks the columns: {', '.join(missing)}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast `df` to this table's schema, filling missing columns with their default or null."""
        actual_types = {column.name: column.dataType for column in df.schema}

        def cast_column(name: str, data_type: DataType):
            if actual_types.get(name) == data_type:
                return name
            value = col(name) if name in actual_types else lit(self.defaults.get(name))
            return value.cast(data_type).alias(name)

        return df.select(
            *[cast_column(name, data_type) for name, data_type in self.columns.items()]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(spark.range(0).drop("id").limit(0))


class Tables(Protocol):
    """Interface for reading declared tables."""

    def read(self, table: Table) -> DataFrame: ...


SALES_ORDERS = Table(
    "sales_orders",
    {
        "order_no": BIGINT,
        "status": TEXT,
        "order_ts": TIMESTAMP,
        "due_ts": TIMESTAMP,
        "order_note": TEXT,
        "customer_code": TEXT,
    },
    key=("order_no",),
)
ORDER_LINES = Table(
    "order_lines",
    {
        "line_seq": BIGINT,
        "order_no": BIGINT,
        "product_code": TEXT,
        "qty": DOUBLE,
        "unit_price": DOUBLE,
        "product_detail": TEXT,
    },
    key=("line_seq",),
)
CUSTOMERS = Table(
    "customers", {"customer_code": TEXT, "customer_name": TEXT}, key=("customer_code",)
)
CATALOG_ENTRIES = Table(
    "catalog_entries",
    {
        "code": TEXT,
        "kind": TEXT,
        "description": TEXT,
        "run_time": DOUBLE,
        "corrected_code": TEXT,
    },
    key=("code",),
)
ROUTINGS = Table("routings", {"product_code": TEXT, "process_code": TEXT})
BILLING_DOCS = Table(
    "billing_docs",
    {"doc_no": BIGINT, "doc_type": TEXT, "order_no": BIGINT, "doc_ts": TIMESTAMP},
)
BILLING_LINES = Table(
    "billing_lines", {"doc_no": BIGINT, "product_code": TEXT, "billed_qty": DOUBLE}
)
BOM = Table(
    "bom",
    {
        "src_seq": BIGINT,
        "product_code": TEXT,
        "material_code": TEXT,
        "material_qty": DOUBLE,
    },
    key=("src_seq",),
)

ROUTING_SEQUENCE = Table(
    "routing_sequence", {"product_code": TEXT, "process_code": TEXT, "step_no": INT}
)
WORK_SHIFTS = Table(
    "work_shifts",
    {"shift_id": BIGINT, "category": TEXT, "start_ts": TIMESTAMP, "work_minutes": INT},
    key=("shift_id",),
)
STOCK_LOTS = Table(
    "stock_lots",
    {"lot_id": BIGINT, "item_code": TEXT, "on_hand_qty": DOUBLE},
    key=("lot_id",),
)
PURCHASE_LINES = Table(
    "purchase_lines",
    {
        "purchase_seq": BIGINT,
        "item_code": TEXT,
        "status": TEXT,
        "due_ts": TIMESTAMP,
        "qty": DOUBLE,
        "received_qty": DOUBLE,
    },
    key=("purchase_seq",),
)

WORK_ITEMS = Table(
    "work_items",
    {
        "id": BIGINT,
        "order_no": BIGINT,
        "status": TEXT,
        "order_date": TEXT,
        "due_date": TEXT,
        "order_note": TEXT,
        "product_code": TEXT,
        "ordered_qty": INT,
        "billed_qty": INT,
        "pending_qty": INT,
        "unit_price": DECIMAL_10_2,
        "product_detail": TEXT,
        "customer_name": TEXT,
        "process_code": TEXT,
        "category": TEXT,
        "process_desc": TEXT,
        "run_time": INT,
    },
    key=("id",),
    split_by="id",
    unique=True,
    required=("order_no",),
)
WORK_STATUS = Table(
    "work_status",
    {
        "id": BIGINT,
        "state": TEXT,
        "produced_qty": INT,
        "to_produce_qty": INT,
        "sheet": TEXT,
        "sheets_used": INT,
        "total_time": DECIMAL_10_2,
        "notes": TEXT,
        "user_name": TEXT,
    },
    key=("id",),
    defaults={"state": WAITING},
    split_by="id",
    unique=True,
    parent=WORK_ITEMS,
)
WORK_HISTORY = Table(
    "work_history",
    {
        "history_id": BIGINT,
        "work_item_id": BIGINT,
        "event_ts": TIMESTAMP,
        "recorded_ts": TIMESTAMP,
        "state": TEXT,
        "produced_qty": INT,
        "user_name": TEXT,
    },
    key=("history_id",),
    split_by="work_item_id",
)
RECIPES = Table(
    "recipes",
    {
        "product_code": TEXT,
        "material_code": TEXT,
        "item_desc": TEXT,
        "material_qty": DECIMAL_10_3,
    },
    key=("product_code", "material_code"),
    split_by="product_code",
    unique=True,
)

ERP_TABLES = (
    SALES_ORDERS,
    ORDER_LINES,
    CUSTOMERS,
    CATALOG_ENTRIES,
    ROUTINGS,
    BILLING_DOCS,
    BILLING_LINES,
    BOM,
)
RESOURCE_TABLES = (ROUTING_SEQUENCE, WORK_SHIFTS, STOCK_LOTS, PURCHASE_LINES)
PLANNING_TABLES = (WORK_ITEMS, WORK_STATUS, WORK_HISTORY, RECIPES)
