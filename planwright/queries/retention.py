"""Retention purge queries, including dry run and archiving."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from planwright.jobs.retention_purge import ARCHIVES, ITEM_ID_COLUMNS, purge_expired
from planwright.plans import retention
from planwright.queries.defaults import (
    RUN_DATE,
    create_counts_df,
    create_scratch_targets,
)
from planwright.rules import DEFAULT_RULES, Rules
from planwright.schemas import WORK_HISTORY, WORK_ITEMS, WORK_STATUS
from planwright.sources.parquet import ParquetTables


def retention_purge(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Purge expired work and return one row for each retained item, status and history row."""
    targets = create_scratch_targets(ParquetTables(spark, data_dir), *ITEM_ID_COLUMNS)
    purge_expired(targets, run_date, rules)
    retained_dfs = [
        targets.read(table).select(lit(table.name), *table.key, item_id_col)
        for table, item_id_col in ITEM_ID_COLUMNS.items()
    ]
    return reduce(DataFrame.union, retained_dfs).toDF(
        "table_name", "row_id", "work_item_id"
    )


def purge_summary(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Purge expired work and return the number of rows deleted from each table."""
    report = purge_expired(
        create_scratch_targets(ParquetTables(spark, data_dir), *ITEM_ID_COLUMNS),
        run_date,
        rules,
    )
    return create_counts_df(
        spark,
        [
            {"table_name": name, "rows_deleted": count}
            for name, count in asdict(report).items()
        ],
    )


def purge_preview(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Dry-run the purge and return each work item's purge decision, reason and history row count."""
    source = ParquetTables(spark, data_dir)
    purge_decisions = retention.purge_verdicts(
        source.read(WORK_ITEMS), source.read(WORK_STATUS), run_date, rules
    )
    return retention.with_history_rows(purge_decisions, source.read(WORK_HISTORY))


def purge_archive(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Move expired work to archives partitioned by due month, and return row and item counts per partition."""
    targets = create_scratch_targets(ParquetTables(spark, data_dir), *ITEM_ID_COLUMNS)
    purge_expired(targets, run_date, rules, archive=True)
    archived_dfs = [
        targets.read(ARCHIVES[table]).select(lit(table.name), "due_month", item_id_col)
        for table, item_id_col in ITEM_ID_COLUMNS.items()
    ]
    return (
        reduce(DataFrame.union, archived_dfs)
        .toDF("table_name", "due_month", "item_id")
        .groupBy("table_name", "due_month")
        .agg(
            F.count("*").alias("archived_rows"),
            count_distinct("item_id").alias("item_count"),
        )
    )
