"""Prediction queries. Each trains a model on a subset of the source data and scores the full dataset."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from planwright.models.late_work import predict_late_work
from planwright.models.production_time import estimate_production_times
from planwright.models.routing import suggest_routings
from planwright.models.sheet_usage import forecast_sheet_usage
from planwright.models.step_category import suggest_step_categories
from planwright.queries.defaults import FIRST_DAY, HOLD_OUT_FROM, RUN_DATE
from planwright.rules import DEFAULT_RULES, Rules
from planwright.schemas import (
    BILLING_DOCS,
    BILLING_LINES,
    CATALOG_ENTRIES,
    RECIPES,
    WORK_HISTORY,
    WORK_ITEMS,
    WORK_STATUS,
)
from planwright.sources.parquet import ParquetTables


def step_category_model(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict a category for every process, including misspelled ones that the keyword rules miss."""
    return suggest_step_categories(
        ParquetTables(spark, data_dir).read(CATALOG_ENTRIES), rules
    )


def production_time_model(
    spark: SparkSession,
    data_dir: str,
    hold_out_from: date = HOLD_OUT_FROM,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each work item's production time in minutes, using a model trained on completed work."""
    source = ParquetTables(spark, data_dir)
    return estimate_production_times(
        source.read(WORK_ITEMS), source.read(WORK_STATUS), hold_out_from, rules
    )


def late_work_risk_model(
    spark: SparkSession,
    data_dir: str,
    hold_out_from: date = HOLD_OUT_FROM,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the probability that each work item misses its due date, using features available at load time."""
    source = ParquetTables(spark, data_dir)
    return predict_late_work(
        source.read(WORK_ITEMS),
        source.read(WORK_HISTORY),
        hold_out_from,
        run_date,
        rules,
    )


def routing_suggestion_model(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the probability that each ordered product needs each step category, to suggest missing routings."""
    return suggest_routings(ParquetTables(spark, data_dir), rules)


def sheet_usage_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    hold_out_from: date = HOLD_OUT_FROM,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return a three-month usage forecast for each sheet material, alongside actual usage."""
    source = ParquetTables(spark, data_dir)
    billing_docs = source.read(BILLING_DOCS)
    billing_lines = source.read(BILLING_LINES)
    return forecast_sheet_usage(
        billing_docs,
        billing_lines,
        source.read(RECIPES),
        first_day,
        hold_out_from,
        rules=rules,
    )
