"""Run NumPy code on the Arrow batches of a DataFrame, in chunks of bounded byte size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]

CHUNK_BYTES = 2 << 20


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, which every operator reads, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It yields mappings of column names to lists or arrays."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)

    def process_partition(batches):
        for columns in func(batches):
            yield from _to_arrow_table(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like `map_batches`, but apply `func` independently to each chunk from `iter_chunks`."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, max_bytes)), schema
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], np.ndarray], result_type: str
) -> Column:
    """Apply `func` to the `text` column as a scalar Arrow UDF. Nulls are passed to it as empty strings."""
    arrow_type = _prepare_arrow_schema(df.sparkSession, f"result {result_type}")[0].type

    @arrow_udf(result_type)
    def run(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts.fill_null("")})])
        return pa.array(
            np.concatenate([func(chunk["text"]) for chunk in chunks]), arrow_type
        )

    return run("text")


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by `keys` and apply `func` to each group. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)
    return df.groupBy(keys).applyInArrow(
        lambda group: _to_arrow_table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but cogroup two DataFrames by `keys`. Either side of a group may be empty."""
    arrow_schema = _prepare_arrow_schema(left.sparkSession, schema)
    cogrouped = left.groupBy(keys).cogroup(right.groupBy(keys))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: _to_arrow_table(
            func(left_group, right_group), arrow_schema
        ),
        schema,
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of each batch with less than `max_bytes` of `text`, not counting each slice's last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def batch_by_size(
    items: Iterable[Any], size_fn: Callable[[Any], int], target_size: int
) -> Iterator[list[Any]]:
    """Group consecutive items into lists, yielding each as soon as its total size reaches `target_size`."""
    buffer, buffer_size = [], 0
    for item in items:
        buffer.append(item)
        buffer_size += size_fn(item)
        if buffer_size >= target_size:
            yield buffer
            buffer, buffer_size = [], 0
    if buffer:
        yield buffer


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.table({name: columns[name] for name in schema.names}, schema=schema)


def _prepare_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    """Convert a DDL schema to Arrow. In local mode, also extend PYTHONPATH so workers can import this package."""
    sc = spark.sparkContext
    project_root = str(Path(__file__).resolve().parents[2])
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and project_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, project_root])
    return to_arrow_schema(StructType.fromDDL(schema))
