"""Load files from a landing folder into the staging table, each one atomically and only once."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    every,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from ledgerspark.functions.csv_lines import line_fields
from ledgerspark.operators.file_checks import (
    file_verdicts,
    is_data_line,
    malformed_lines,
)
from ledgerspark.operators.joins import anti_join, broadcast_if_small, lookup
from ledgerspark.runtime import cached, temporary_table, use_tuned_settings
from ledgerspark.schemas import LINE_KEY, SEEN_FILES
from ledgerspark.sources.deliveries import (
    create_empty_file_lines,
    file_id,
    list_files,
    numbered,
    read_lines,
)
from ledgerspark.sources.files import Folder
from ledgerspark.sources.stage_log import RowCounts
from ledgerspark.sources.store import Store


def wait_for_files(
    spark: SparkSession, folder: str, timeout_seconds: float, poll_seconds: float = 30.0
) -> None:
    """Poll until the folder is non-empty, raising `TimeoutError` after `timeout_seconds`."""
    deadline = time.monotonic() + timeout_seconds
    while not Folder(spark, folder).names():
        if time.monotonic() >= deadline:
            raise TimeoutError(
                f"No file arrived in {folder} within {timeout_seconds:g} seconds."
            )
        time.sleep(min(poll_seconds, timeout_seconds))


def load_folder(
    store: Store, folder: str, loaded_at: datetime | None = None
) -> RowCounts:
    """Load the new or modified files under `folder`. Files older than the oldest of these are not opened."""
    all_files = list_files(store.spark, folder)
    new_files = lookup(
        all_files,
        store.seen_files.read(),
        SEEN_FILES.names,
        "left_anti",
        nulls_match=True,
    )
    file_stats = Observation()
    new_files = new_files.observe(
        file_stats,
        count("*").alias("files"),
        F.min(unix_micros("modified_at")).alias("oldest"),
    )
    with use_tuned_settings(store.spark), temporary_table(new_files) as pending_files:
        if not file_stats.get["files"]:
            return RowCounts()
        lines = read_lines(
            store.spark,
            folder,
            timestamp_micros(lit(file_stats.get["oldest"]).cast("long")),
        )
        counts = load_lines(
            store, lines.unionByName(create_empty_file_lines(pending_files)), loaded_at
        )
        store.seen_files.append(pending_files)
    return counts


def load_lines(
    store: Store, raw_lines: DataFrame, loaded_at: datetime | None = None
) -> RowCounts:
    """Record the validation result and malformed lines of each file in `raw_lines`, and stage the accepted files.

    Each result includes the file's target staging batch. When a file is read again, after an interruption or
    because its modification time changed, only that batch and later ones need to be checked for its lines.
    """
    with (
        numbered(raw_lines) as lines,
        cached(
            file_verdicts(lines).withColumn("file_id", file_id(col("digest")))
        ) as file_results,
    ):
        previous_results = store.file_verdicts.near(file_results).select(
            "file_id", "staging_batch"
        )
        new_line_count = when(isnull("staging_batch"), col("data_lines"))
        prior_batch = when(
            col("accepted") & (col("data_lines") > 0), col("staging_batch")
        )
        lines_in, lines_rejected, oldest_batch, all_accepted = (
            file_results.join(previous_results, "file_id", "left")
            .agg(
                F.sum(new_line_count),
                F.sum(when(~col("accepted"), new_line_count)),
                F.min(prior_batch),
                every("accepted"),
            )
            .first()
        )
        store.file_verdicts.append_missing(
            file_results.withColumn(
                "staging_batch", lit(store.staging.last_batch() + 1)
            )
        )

        validated = lookup(
            lines,
            broadcast_if_small(file_results.select("file", "file_id", "accepted")),
            ["file"],
            "inner",
        )
        if not all_accepted:
            store.malformed_lines.append_missing(malformed_lines(validated))
        to_stage = validated.where(col("accepted") & is_data_line()).withColumnRenamed(
            "file_id", "load_id"
        )
        if oldest_batch:
            to_stage = anti_join(
                to_stage, store.staging.read_from(oldest_batch), LINE_KEY
            )
        load_timestamp = lit(loaded_at) if loaded_at else current_timestamp()
        parsed = to_stage.withColumns(
            {"fields": line_fields(col("line_text")), "loaded_at": load_timestamp}
        )
        lines_staged = store.staging.append(
            parsed.select("fields.*", *LINE_KEY, "loaded_at", "arrival")
        )
    return RowCounts(lines_in or 0, lines_staged, lines_rejected or 0)
