"""Run a stream so that each micro-batch is applied to the target tables exactly once.

The streaming jobs accept arbitrarily late data, so no watermark could ever evict rows from a state store.
They keep their state in the target tables instead. This also keeps adaptive query execution enabled within
a batch: Spark disables it for stateful queries, and the joins need it to handle skewed keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from planwright.sources.scratch import scratch_scope
from planwright.sources.targets import Targets, Transaction

DEFAULT_TRIGGER_INTERVAL = "10 minutes"
# Pass as the trigger interval to process all available data and then stop.
AVAILABLE_NOW = None

BatchHandler = Callable[[Transaction, DataFrame], None]


def start_stream(
    stream_df: DataFrame,
    targets: Targets,
    apply_batch: BatchHandler,
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call `apply_batch` in a transaction for each micro-batch. `trigger_interval` is a duration or `AVAILABLE_NOW`.

    The batch ID is committed atomically with the batch's changes, so a batch that Spark replays after
    a restart is detected and skipped. Restarting with the same `checkpoint` resumes the stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint tracks its batch IDs from scratch.
        progress_key = f"last_batch_{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}"

        def apply_once(transaction: Transaction) -> None:
            last_batch_id = transaction.mark(progress_key)
            if last_batch_id is None or batch_id > last_batch_id:
                apply_batch(transaction, batch_df)
                transaction.set_mark(progress_key, batch_id)

        with scratch_scope(targets.spark):
            targets.transact(apply_once)

    trigger = (
        {"availableNow": True}
        if trigger_interval is AVAILABLE_NOW
        else {"processingTime": trigger_interval}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
