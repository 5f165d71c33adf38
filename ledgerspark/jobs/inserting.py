"""Clean staged rows, quarantine invalid ones and insert new ones into the analytics table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ledgerspark.operators import cleaning
from ledgerspark.operators.joins import lookup
from ledgerspark.runtime import (
    cached,
    use_sort_settings,
    create_small_df,
    temporary_table,
)
from ledgerspark.schemas import INSERTED_BATCHES, STAGING
from ledgerspark.sources.stage_log import RowCounts
from ledgerspark.sources.store import Store


def insert_staged(store: Store, run_time: datetime, strict: bool = False) -> RowCounts:
    """Insert rows from the staging batches that have not been processed yet."""
    insert_fn = insert_whole_loads if strict else insert_new
    return process_staged_batches(
        store, lambda staged: insert_fn(store, staged, run_time)
    )


def process_staged_batches(
    store: Store, insert_fn: Callable[[DataFrame], RowCounts]
) -> RowCounts:
    """Pass the unprocessed staging batches to `insert_fn`, then checkpoint the latest batch number.

    An interruption before the checkpoint replays the batches, which is safe because existing ids are skipped.
    """
    checkpoints = store.inserted_batches
    latest_batch = store.staging.last_batch()
    last_processed_batch = (
        checkpoints.read().agg(F.max("batch_no")).first()[0]
        if checkpoints.is_written()
        else 0
    )
    if latest_batch <= last_processed_batch:
        return RowCounts()
    counts = insert_fn(
        store.staging.read_from(last_processed_batch + 1).drop("batch_no")
    )
    checkpoints.append(
        create_small_df(store.spark, [(latest_batch,)], INSERTED_BATCHES)
    )
    return counts


def insert_new(store: Store, staged: DataFrame, run_time: datetime) -> RowCounts:
    """Quarantine invalid rows and insert one row per new id.

    Even a count reads every column of a streaming micro-batch, so rows are counted during the validation scan.
    """
    observation = Observation()
    with temporary_table(
        staged.observe(observation, count("*").alias("rows")).where(
            cleaning.is_invalid()
        )
    ) as invalid:
        rows_in = observation.get["rows"]
        rows_rejected = quarantine(store, invalid)
    new_transactions = cleaning.get_new_transactions(
        staged, store.transactions.read(), run_time, rows_in
    )
    with use_sort_settings(staged.sparkSession, rows_in):
        return RowCounts(
            rows_in, store.transactions.append(new_transactions), rows_rejected
        )


def insert_whole_loads(
    store: Store, staged: DataFrame, run_time: datetime
) -> RowCounts:
    """Strict mode: reject any load with an invalid new row, and insert the other loads' new rows without deduplicating."""
    with (
        temporary_table(
            cleaning.flag_existing_ids(staged, store.transactions.read())
        ) as flagged,
        cached(cleaning.load_verdicts(flagged)) as load_results,
    ):
        store.load_verdicts.append_missing(load_results)
        rejected_count = when(~col("accepted"), col("staged_rows"))
        rows_in, rows_rejected = (
            total or 0
            for total in load_results.agg(
                F.sum("staged_rows"), F.sum(rejected_count)
            ).first()
        )
        to_insert = lookup(
            flagged.where("NOT known"),
            load_results.where("accepted").select("load_id"),
            ["load_id"],
            "left_semi",
        )
        rows_inserted = store.transactions.append(
            cleaning.to_analytics_rows(to_insert, run_time)
        )
    return RowCounts(rows_in, rows_inserted, rows_rejected)


def quarantine(store: Store, staged: DataFrame) -> int:
    """Quarantine the invalid lines that are not already quarantined, and return the number added."""
    return store.quarantine.append_missing(
        cleaning.get_invalid_lines(staged.select(*STAGING.names))
    )
