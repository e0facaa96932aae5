"""Net the backlog against stock and open purchases to find shortages and order release dates.

When several orders need the same material, it is allocated by earliest due date.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from planwright.functions.numbers import finite_or_null, null_to_zero, total
from planwright.functions.text import code
from planwright.operators.joins import skew_join
from planwright.operators.ordered import OrderedGroups
from planwright.plans.billing import QUANTITY_TOLERANCE
from planwright.plans.bom import ProductStructure
from planwright.rules import OPEN_ORDER
from planwright.schemas import PURCHASE_LINES, STOCK_LOTS, Tables
from planwright.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

ORDER_PRIORITY_COLUMNS = ["undated", "due_ts", "order_no"]


def aggregate_stock(erp: Tables) -> DataFrame:
    """Sum stock lots into `stock_qty` per `code`. Lots may be negative, but the total is floored at 0."""
    on_hand = greatest(total(finite_or_null("on_hand_qty")), lit(0.0))
    return (
        erp.read(STOCK_LOTS)
        .groupBy(code("item_code", "code"))
        .agg(on_hand.alias("stock_qty"))
    )


def get_open_purchases(erp: Tables) -> DataFrame:
    """Return `code`, `due_ts` and `open_qty` for open purchase lines that are not fully received."""
    open_qty = null_to_zero(finite_or_null("qty")) - null_to_zero(
        finite_or_null("received_qty")
    )
    lines = erp.read(PURCHASE_LINES).filter(
        (col("status") == OPEN_ORDER) & (open_qty > 0)
    )
    return lines.select(code("item_code", "code"), "due_ts", open_qty.alias("open_qty"))


def compute_net_requirements(
    structure: ProductStructure, backlog: DataFrame, erp: Tables
) -> DataFrame:
    """Compute the net quantity to make or buy for each code, and the first order with a shortage.

    BOM levels are netted top-down. Each code's supply is allocated to orders by priority, and only unmet
    demand is exploded into material demand for the same order. The running total at every level therefore
    equals the requirement of that order and all earlier ones, independent of later orders.
    """
    direct_demand = materialize(
        _aggregate_demand_by_order(
            backlog.filter(isnotnull("product_code")), "product_code", "pending_qty"
        )
    )
    on_order = (
        get_open_purchases(erp)
        .groupBy("code")
        .agg(F.sum("open_qty").alias("on_order_qty"))
    )
    codes, code_metrics = materialize_with_metrics(
        structure.requirements(
            direct_demand.withColumnsRenamed(
                {"code": "product_code", "qty": "pending_qty"}
            )
        )
        .select("code", "planning_level", "direct_qty")
        .join(aggregate_stock(erp), "code", "left")
        .join(on_order, "code", "left")
        .fillna(0),
        deepest=null_to_zero(F.max("planning_level")),
    )
    code_attributes = codes.drop("direct_qty")
    usage = (
        structure.usage()
        .toDF("product", "code", "per_unit")
        .filter(col("per_unit") > 0)
    )
    materials = materialize(skew_join(usage, code_attributes, "code"))

    pending_demand = skew_join(direct_demand, code_attributes, "code")
    netted_levels = []
    for level in range(code_metrics["deepest"] + 1):
        is_current_level = col("planning_level") == level
        aggregated_demand = pending_demand.groupBy(
            *code_attributes.columns, *ORDER_PRIORITY_COLUMNS
        ).agg(F.sum("qty").alias("qty"))
        pending_demand, level_metrics = materialize_with_metrics(
            aggregated_demand, size=count_if(is_current_level)
        )
        netted_levels.append(
            materialize(
                _with_prior_demand(
                    pending_demand.filter(is_current_level), level_metrics["size"]
                )
            )
        )
        dependent_demand = skew_join(
            _get_production_demand(netted_levels[-1]), materials, "product"
        )
        dependent_demand = dependent_demand.withColumn(
            "qty", col("qty") * col("per_unit")
        ).select(pending_demand.columns)
        pending_demand = pending_demand.filter(~is_current_level).union(
            dependent_demand
        )

    first_short_order = F.min(
        when(
            _compute_shortage(col("ahead") + col("qty")) > 0,
            struct(*ORDER_PRIORITY_COLUMNS),
        )
    )["order_no"]
    totals = (
        reduce(DataFrame.unionByName, netted_levels)
        .groupBy("code")
        .agg(
            F.sum("qty").alias("gross_qty"),
            first_short_order.alias("first_short_order"),
        )
    )
    return (
        codes.join(totals, "code", "left")
        .fillna(0, "gross_qty")
        .select(
            "code",
            "planning_level",
            "direct_qty",
            "gross_qty",
            "stock_qty",
            "on_order_qty",
            _compute_shortage(col("gross_qty")).alias("net_qty"),
            "first_short_order",
        )
    )


def compute_release_dates(
    backlog: DataFrame, recipes: DataFrame, erp: Tables, run_date: date
) -> DataFrame:
    """Compute the date when all of each order's sheets are available, and its limiting material.

    An order keeps its allocation of one material even while short of another. Stock is available on `run_date`.
    Purchases arrive on their due date, but no earlier than the day after `run_date`. Undated purchases are ignored.
    """
    line_materials = skew_join(
        backlog, recipes.filter(col("material_qty") > 0), "product_code"
    )
    sheet_qty = col("pending_qty") * col("material_qty")
    demand = _with_prior_demand(
        *materialize_with_count(
            _aggregate_demand_by_order(line_materials, "material_code", sheet_qty)
        )
    )

    arrival_date = greatest(to_date("due_ts"), lit(run_date + timedelta(days=1)))
    purchases = (
        get_open_purchases(erp)
        .filter(isnotnull("due_ts"))
        .select("code", arrival_date, "open_qty")
    )
    arrivals = (
        aggregate_stock(erp)
        .select("code", lit(run_date), "stock_qty")
        .union(purchases)
        .toDF("code", "day", "qty")
    )
    # Window partitions stay small: each material has at most one row per day.
    cumulative_supply = F.sum("qty").over(Window.partitionBy("code").orderBy("day"))
    supply_schedule = (
        arrivals.groupBy("code", "day")
        .agg(F.sum("qty").alias("qty"))
        .withColumn("supplied", cumulative_supply)
        .groupBy("code")
        .agg(collect_list(struct("day", "supplied")).alias("days"))
    )

    cumulative_demand = col("ahead") + col("qty")
    covered_on = array_min(
        F.filter(
            "days",
            lambda day: day["supplied"] + QUANTITY_TOLERANCE >= cumulative_demand,
        )
    )["day"]
    shortage_count = count_if(isnull("covered_on"))
    # Nulls sort first, so a material that is never covered counts as the latest.
    limiting_material = F.min(struct(-unix_date("covered_on"), "code"))
    return (
        skew_join(demand, supply_schedule, "code", "left")
        .withColumn("covered_on", covered_on)
        .groupBy("order_no")
        .agg(
            count("*").alias("material_count"),
            shortage_count.alias("short_materials"),
            when(shortage_count == 0, F.max("covered_on")).alias("release_date"),
            limiting_material["code"].alias("limiting_material"),
        )
    )


def _aggregate_demand_by_order(
    lines: DataFrame, code_column: str, qty: Column | str
) -> DataFrame:
    """Sum the required `qty` per `code` and order."""
    lines_with_priority = lines.withColumn("undated", isnull("due_ts"))
    return lines_with_priority.groupBy(
        col(code_column).alias("code"), *ORDER_PRIORITY_COLUMNS
    ).agg(F.sum(qty).alias("qty"))


def _with_prior_demand(demand: DataFrame, row_count: int) -> DataFrame:
    """Add `ahead`: the cumulative demand for the same code from higher-priority orders."""
    return OrderedGroups(
        demand, ["code"], ORDER_PRIORITY_COLUMNS, row_count
    ).with_totals_before(demand, ahead=col("qty"))


def _compute_shortage(demand: Column) -> Column:
    shortage = demand - col("stock_qty") - col("on_order_qty")
    return when(shortage > QUANTITY_TOLERANCE, shortage).otherwise(0.0)


def _get_production_demand(demand: DataFrame) -> DataFrame:
    """Return the `qty` of each `product` that must be produced for each order."""
    prior_demand, qty = col("ahead"), col("qty")
    production_qty = when(_compute_shortage(prior_demand) > 0, qty).otherwise(
        _compute_shortage(prior_demand + qty)
    )
    return demand.select(
        col("code").alias("product"),
        *ORDER_PRIORITY_COLUMNS,
        production_qty.alias("qty"),
    ).filter(col("qty") > 0)
