"""SparkSession setup and concurrent execution of independent Spark actions."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONF = {
    # Joins rely on adaptive query execution (AQE) to split skewed partitions and broadcast small inputs.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2000 shuffle partitions Spark averages block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.session.timeZone": "UTC",
    # Loops and micro-batches repeat the same plans; the default cache size would evict their compiled code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "planwright", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. The master and sizing are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]
