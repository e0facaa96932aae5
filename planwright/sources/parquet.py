"""Batch and streaming Parquet readers for declared tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, raise_error, when
from pyspark.sql.types import StructField, StructType

from planwright.schemas import BIGINT, DOUBLE, INT, TEXT, TIMESTAMP, Table, Tables
from planwright.sources.files import StoragePath

FILES_PER_BATCH = 1000

# Sentinels that never occur in real data. Spark is set to return them instead of null when a file lacks a column.
_MISSING_COLUMN_SENTINELS = {
    BIGINT: "-9223372036854770001L",
    INT: "-2147480001",
    DOUBLE: "-1.790001E308D",
    TEXT: "'(no such column in this file)'",
    TIMESTAMP: "TIMESTAMP_NTZ '0001-02-03 04:05:06.000007'",
}


@lru_cache(maxsize=256)
def _read_footer_schema(spark: SparkSession, path: str, modified: int) -> StructType:
    return spark.read.parquet(path).schema


def get_stored_schema(spark: SparkSession, path: str) -> StructType:
    """Return the schema at `path`. Inference runs a Spark job, so the result is cached until the path is modified."""
    return _read_footer_schema(spark, path, StoragePath(spark, path).modified())


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a file or folder with the table's declared schema, failing if a column is missing."""
    stored_schema = get_stored_schema(spark, path)
    table.require_columns(stored_schema.fieldNames())
    return table.conform(spark.read.schema(stored_schema).parquet(path))


def stream_parquet(
    spark: SparkSession,
    folder: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a folder with the table's declared schema, reading at most `files_per_batch` files per micro-batch.

    New files must use the same column types as the existing ones. A file with a missing column fails any
    micro-batch that needs that column, so its rows are not silently skipped.
    """
    try:
        stored_schema = spark.read.parquet(folder).schema
    except AnalysisException:
        stored_schema = table.schema
    table.require_columns(stored_schema.fieldNames())
    types = {name: stored_schema[name].dataType for name in table.columns}
    sentinels = {
        name: _MISSING_COLUMN_SENTINELS[data_type]
        for name, data_type in types.items()
        if data_type in _MISSING_COLUMN_SENTINELS
    }
    fields = [
        StructField(
            name,
            data_type,
            metadata={"EXISTS_DEFAULT": sentinels[name]} if name in sentinels else None,
        )
        for name, data_type in types.items()
    ]

    def require_column(name: str) -> Column:
        error = raise_error(lit(f"a file of {table.name} lacks the column {name}"))
        return when(col(name) == expr(sentinels[name]), error).otherwise(col(name))

    df = (
        spark.readStream.schema(StructType(fields))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
    return table.conform(
        df.withColumns({name: require_column(name) for name in sentinels})
    )


@dataclass(frozen=True)
class ParquetTables:
    """A read-only table source backed by a folder with one `<table>.parquet` file or subfolder per table."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return StoragePath(self.spark, self.path(table)).exists()

    def read(self, table: Table) -> DataFrame:
        return read_parquet(self.spark, self.path(table), table)


@dataclass(frozen=True)
class OverlayTables:
    """A table source that overrides selected tables of `base` with the given DataFrames."""

    base: Tables
    replaced: Mapping[Table, DataFrame]

    def read(self, table: Table) -> DataFrame:
        return self.replaced[table] if table in self.replaced else self.base.read(table)
