"""Replay archived rows through a stream, unchanged, to backfill its tables or test restart recovery."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.runtime import new_scratch_folder, use_tuned_settings
from ledgerspark.sources.deliveries import restore_files

DELIVERIES = 3


@dataclass(frozen=True)
class Feed:
    """Archived data split into batches (`portions`), which `deliver` writes to a job's input location.

    `source` returns the job's input: a streaming DataFrame or a landing folder path.
    """

    portions: Sequence[DataFrame]
    deliver: Callable[[DataFrame], None]
    source: Callable[[], DataFrame | str]


def create_table_feed(
    rows: DataFrame, order: Column, deliveries: int = DELIVERIES
) -> Feed:
    """Create a feed that delivers rows as Parquet files in ascending `order`. Ties go in the same batch."""
    spark = rows.sparkSession
    folder = _create_delivery_folder(spark)
    return Feed(
        _split_into_batches(rows, order, deliveries),
        lambda batch_df: batch_df.write.mode("append").parquet(folder),
        lambda: spark.readStream.schema(rows.schema).parquet(folder),
    )


def create_file_feed(files_df: DataFrame, deliveries: int = DELIVERIES) -> Feed:
    """Create a feed that delivers archived CSV files to a landing folder in `file_id` order."""
    folder = _create_delivery_folder(files_df.sparkSession)
    return Feed(
        _split_into_batches(files_df, col("file_id"), deliveries),
        lambda batch_df: restore_files(batch_df, folder),
        lambda: folder,
    )


def replay(start: Callable[..., StreamingQuery], *feeds: Feed) -> None:
    """Deliver the feeds' batches one at a time, running the job to completion with `catch_up` after each.

    Every delivery after the first is therefore processed by a restart from the checkpoint.
    """
    for batches in zip(*[feed.portions for feed in feeds], strict=True):
        for feed, batch_df in zip(feeds, batches):
            feed.deliver(batch_df)
        catch_up(start, *feeds)


def catch_up(start: Callable[..., StreamingQuery], *feeds: Feed) -> None:
    """Call `start` with the feeds' sources and block until the job has processed all delivered data."""
    with use_tuned_settings(feeds[0].portions[0].sparkSession):
        start(*(feed.source() for feed in feeds)).awaitTermination()


def _create_delivery_folder(spark: SparkSession) -> str:
    folder = new_scratch_folder(spark, "feed")
    folder.remove_on_exit()
    return folder.path


def _split_into_batches(rows: DataFrame, order: Column, count: int) -> list[DataFrame]:
    sort_key = order.cast("double")
    percentiles = [i / count for i in range(1, count + 1)]
    boundaries = (
        rows.agg(percentile_approx(sort_key, percentiles, 100)).first()[0] or []
    )
    batch_index = sum(
        ((sort_key > boundary).cast("int") for boundary in boundaries[:-1]), lit(0)
    )
    return [rows.where(batch_index == i) for i in range(count)]
