"""Backfill a streaming job from a stored table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from planwright.schemas import Table
from planwright.sources.parquet import FILES_PER_BATCH, ParquetTables, stream_parquet
from planwright.sources.scratch import new_scratch_path


def replay_as_stream(
    source: ParquetTables, table: Table, num_batches: int = 3
) -> DataFrame:
    """Replay a table unchanged as a stream, targeting at least `num_batches` micro-batches if it has enough rows.

    A file can't be split across micro-batches. A table with enough files is streamed in place; otherwise
    it is first copied into smaller files.
    """
    df = source.read(table)
    folder = source.path(table)
    file_count = len(df.inputFiles())
    if file_count < max(num_batches, 2):
        folder = new_scratch_path(source.spark, table.name)
        df.write.option(
            "maxRecordsPerFile", max(1, math.ceil(df.count() / num_batches))
        ).parquet(folder)
        file_count = len(
            source.spark.read.schema(table.schema).parquet(folder).inputFiles()
        )
    return stream_parquet(
        source.spark,
        folder,
        table,
        min(FILES_PER_BATCH, max(1, file_count // num_batches)),
    )
