"""Shared setup for the predefined queries: temporary stores and a fixed run time for reproducible results."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators.joins import anti_join
from ledgerspark.runtime import new_scratch_folder
from ledgerspark.schemas import ID
from ledgerspark.sources.datasets import read_analytics, read_staged, read_table
from ledgerspark.sources.deliveries import restore_files
from ledgerspark.sources.store import Store

RUN_TIME = datetime(2025, 10, 1, tzinfo=timezone.utc)


def create_empty_store(spark: SparkSession) -> Store:
    """Create a temporary store that is deleted when the application exits."""
    folder = new_scratch_folder(spark, "store")
    folder.remove_on_exit()
    return Store(spark, folder.path, f"ledger_{uuid.uuid4().hex[:12]}")


def create_store_with_history(spark: SparkSession, data_dir: str) -> Store:
    """Create a store seeded with a copy of the exported analytics table."""
    store = create_empty_store(spark)
    store.analytics.start_from(read_analytics(spark, data_dir))
    return store


def append_exported_staging(store: Store, data_dir: str) -> Store:
    """Append the exported staging rows to the store's staging table."""
    store.staging.append(read_staged(store.spark, data_dir))
    return store


def get_inserted_rows(store: Store, data_dir: str) -> DataFrame:
    """Return the stored transactions whose ID is not in the exported analytics table."""
    return anti_join(
        store.transactions.read(), read_analytics(store.spark, data_dir), [ID]
    )


def restore_landing_folder(store: Store, data_dir: str) -> str:
    """Restore the archived files to the store's landing folder and return its path."""
    landing_dir = store.path("landing")
    restore_files(read_table(store.spark, data_dir, "landing_files"), landing_dir)
    return landing_dir
