"""Shared defaults and helpers for the built-in queries: dates, scratch targets and report DataFrames."""

from __future__ import annotations

from datetime import date

import pyarrow
from pyspark.sql import DataFrame, SparkSession

from planwright.schemas import Table
from planwright.sources.folders import FolderTargets
from planwright.sources.parquet import ParquetTables
from planwright.sources.scratch import new_scratch_path

# The reporting period. Its last day is treated as the current date.
FIRST_DAY = date(2023, 1, 1)
RUN_DATE = date(2025, 8, 31)
# Start of the holdout period: models are trained on earlier data and evaluated from this date onward.
HOLD_OUT_FROM = date(2025, 6, 1)


def create_scratch_targets(source: ParquetTables, *tables: Table) -> FolderTargets:
    """Create targets in the shared scratch directory, initialized with only the specified source tables."""
    return FolderTargets(source.spark, new_scratch_path(source.spark, "targets")).adopt(
        source, tables
    )


def create_counts_df(
    spark: SparkSession, rows: list[dict[str, str | int]]
) -> DataFrame:
    """Create a DataFrame from the counts reported by a job."""
    return spark.createDataFrame(pyarrow.Table.from_pylist(rows))
