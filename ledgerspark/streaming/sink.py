"""Start streaming queries that write their micro-batches through a `foreachBatch` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.runtime import scratch_scope, use_tuned_settings
from ledgerspark.sources.store import Store


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_fn: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to `write_fn`, checkpointing in the store under `name`.

    By default the query processes all available data and stops; with an interval such as `every="1 minute"`
    it keeps running. After a crash Spark replays the last batch, so `write_fn` must be idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_fn(batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", store.path(f"checkpoints/{name}"))
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    # A streaming query keeps the session config it was started with.
    with use_tuned_settings(stream_df.sparkSession):
        return writer.start()
