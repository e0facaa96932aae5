"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from planwright.queries import sql
from planwright.schemas import ERP_TABLES, PLANNING_TABLES, RESOURCE_TABLES, Table

ALL_TABLES = (*ERP_TABLES, *RESOURCE_TABLES, *PLANNING_TABLES)


def write_rows(path: Path, table: Table, rows: list[dict]) -> None:
    assert all(row.keys() <= table.columns.keys() for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(
        pyarrow.Table.from_pylist(rows, to_arrow_schema(table.schema)), path
    )


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    assert rows_by_table.keys() <= {table.name for table in ALL_TABLES}
    for table in ALL_TABLES:
        write_rows(
            data_dir / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(data_dir)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def create_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
    )


def collect_sorted(result: DataFrame | pyarrow.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first. Floating-point columns come last in the sort key."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pyarrow.types.is_floating(table.schema[i].type),
    )
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_df_equal(
    actual: DataFrame | pyarrow.Table, expected: DataFrame | pyarrow.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected)
    ):
        if actual_row != expected_row:
            assert [actual_row] == approx_rows(expected_row)


def approx_rows(*rows: tuple) -> list[tuple]:
    """Wrap the floats in each row in `pytest.approx` so comparisons tolerate rounding error."""
    return [
        tuple(
            pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell
            for cell in row
        )
        for row in rows
    ]


def run_sql(data_dir: str, statement: str) -> pyarrow.Table:
    with duckdb.connect() as conn:
        for table in ALL_TABLES:
            conn.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return conn.sql(statement).to_arrow_table()


def run_reference_sql(data_dir: str, query_name: str) -> pyarrow.Table:
    """Run the named query's reference SQL in DuckDB and return the result."""
    return run_sql(data_dir, sql.build_statement(query_name))


def run_queries_concurrently(
    spark: SparkSession, queries: Mapping[str, Callable], data_dir: str
) -> dict[str, Future]:
    """Run queries in a thread pool, since on small tables each spends most of its time waiting."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda fn: fn(spark, data_dir).toArrow(), query)
            for name, query in queries.items()
        }


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run `action` and return its stage metrics, with automatic broadcast joins disabled to simulate large tables."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = [
        sc.statusTracker().getJobInfo(job_id)
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag)
    ]
    status_store, stages = jvm_sc.statusStore(), []
    # In a long session the status store evicts skipped stages first. All completed stages must still be present.
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    num_completed = sum(
        status_store.job(job.jobId).numCompletedStages() for job in jobs
    )
    assert sum(stage.status().name() == "COMPLETE" for stage in stages) == num_completed
    return stages


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by the query's scan nodes after statistics-based data skipping."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )
