"""Materialized intermediate tables that free disk space early, since they are as large as the corpus.

Like all intermediate tables, they are stored in the shared scratch directory and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from planwright.sources.scratch import observe_metrics, create_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class MaterializedFrame:
    """A DataFrame computed once and written to Parquet.

    `rows` reads it back, `size` is the row count and `totals` holds the requested sums. Upstream shuffle
    files are cleaned up immediately, as nothing will read them again.
    """

    def __init__(self, df: DataFrame, **sum_cols: Column | str):
        spark = df.sparkSession
        self._folder = create_scratch_folder(spark, "table")
        sum_exprs = {
            name: coalesce(F.sum(column), lit(0)) for name, column in sum_cols.items()
        }
        df, observation = observe_metrics(df, n_rows=count("*"), **sum_exprs)
        cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.mode("append").option("compression", "zstd").parquet(
                self._folder.path
            )
        finally:
            if cleanup_was_disabled:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
        self.rows = spark.read.schema(df.schema).parquet(self._folder.path)
        self.totals = dict(observation.get)
        self.size = self.totals.pop("n_rows")

    def drop(self) -> None:
        """Delete the table's files. DataFrames that depend on them must not be evaluated afterwards."""
        self._folder.delete()
