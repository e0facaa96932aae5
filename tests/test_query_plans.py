"""Tests for query plan properties that only matter at scale and could otherwise regress unnoticed."""

import re

from planwright.plans.backlog import pending_work
from planwright.queries import backlog, quality
from planwright.sources.parquet import ParquetTables
from tests.support import get_executed_plan, settings


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(backlog.pending_order_profile(spark, small_dir))
    pushed_filters = dict(
        re.findall(r"(\w+)\.parquet\].*PushedFilters: (.*), ReadSchema", plan)
    )
    for table in ("sales_orders", "order_lines", "billing_docs"):
        assert "GreaterThanOrEqual(order_no,13215)" in pushed_filters[table]
    assert "EqualTo(status,A)" in pushed_filters["sales_orders"]
    assert "In(doc_type, [F,N])" in pushed_filters["billing_docs"]
    for unexpected in ("order_note", "product_detail", "customers.parquet", "Python"):
        assert unexpected not in plan


def test_no_broadcast_when_auto_broadcast_is_disabled(spark, small_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_executed_plan(
            backlog.pending_work(spark, small_dir)
        )


def test_name_normalization_evaluates_single_arrow_udf(spark, small_dir):
    plan = get_executed_plan(quality.duplicate_customer_backlog(spark, small_dir))
    assert re.findall(r"\w+EvalPython", plan) == ["ArrowEvalPython"]


def test_pending_work_scans_order_lines_and_routings_once(spark, small_dir):
    plan = (
        pending_work(ParquetTables(spark, small_dir))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert (
        len(re.findall(r"Relation \[line_seq", plan))
        == len(re.findall(r"Relation \[product_code", plan))
        == 1
    )
