"""Ingestion queries that load delivered files and clean the transactions."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerspark.jobs.daily_totals import refresh_daily_totals
from ledgerspark.jobs.inserting import insert_staged, quarantine
from ledgerspark.jobs.loading import load_folder
from ledgerspark.jobs.merging import backfill_labels
from ledgerspark.operators import cleaning, file_checks
from ledgerspark.plans.workspace import (
    RUN_TIME,
    create_empty_store,
    get_inserted_rows,
    restore_landing_folder,
    create_store_with_history,
    append_exported_staging,
)
from ledgerspark.schemas import CSV_FIELDS, ID, LINE_KEY
from ledgerspark.sources.datasets import read_analytics, read_staged, read_table
from ledgerspark.sources.deliveries import split_archived_files


def csv_load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files twice to exercise idempotency and return the staging table."""
    store = create_empty_store(spark)
    landing_dir = restore_landing_folder(store, data_dir)
    load_folder(store, landing_dir)
    load_folder(store, landing_dir)
    return store.staging.read().select(
        col("load_id").alias("file_id"), "line_no", *CSV_FIELDS.names
    )


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed CSV lines that would fail a load, with their location and rejection reason."""
    table = create_empty_store(spark).malformed_lines
    table.append(
        file_checks.malformed_lines(
            split_archived_files(read_table(spark, data_dir, "landing_files"))
        )
    )
    return table.read()


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check deliveries for unexpected headers, empty files and duplicate content before loading."""
    return file_checks.audit_deliveries(read_table(spark, data_dir, "landing_files"))


def parse_posting_dates(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Parse the staged posting dates and mark each as parsed, defaulted or impossible."""
    return cleaning.get_date_parse_status(
        read_staged(spark, data_dir), run_time.astimezone(timezone.utc).date()
    )


def normalize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct raw variants of each normalized description."""
    return cleaning.count_description_variants(read_staged(spark, data_dir))


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the staged amounts and flag missing, malformed and out-of-range values."""
    return cleaning.get_amount_parse_status(read_staged(spark, data_dir))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid staged rows to separate tables and return the quarantined rows."""
    store = create_empty_store(spark)
    staged_df = read_staged(spark, data_dir)
    quarantine(store, staged_df)
    store.save("passing_rows", cleaning.get_valid_lines(staged_df))
    return store.quarantine.read().select(
        *LINE_KEY, ID, "posting_date", "amount_ccy", *cleaning.validation_error_flags()
    )


def unrecovered_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid rows with no valid staged or stored version, so they can be requested from the bank again."""
    unrecovered_df = cleaning.get_unrecovered_lines(
        read_staged(spark, data_dir), read_analytics(spark, data_dir)
    )
    return unrecovered_df.select(
        *LINE_KEY, ID, "posting_date", "amount_ccy", *cleaning.validation_error_flags()
    )


def dedupe_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staging by transaction ID, keeping the earliest delivery with row and version counts."""
    return cleaning.get_earliest_deliveries(read_staged(spark, data_dir))


def etl_insert_new(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Insert new staged transactions, rerun to exercise idempotency, and return the inserted rows."""
    store = append_exported_staging(
        create_store_with_history(spark, data_dir), data_dir
    )
    insert_staged(store, run_time)
    insert_staged(store, run_time)
    return get_inserted_rows(store, data_dir).select(
        ID,
        "posting_date",
        "normalized_desc",
        "transaction_amount",
        "user_feedback_cat",
        "ingestion_timestamp",
    )


def etl_strict_loads(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Insert staged loads on an all-or-nothing basis and return the outcome of each load."""
    store = append_exported_staging(
        create_store_with_history(spark, data_dir), data_dir
    )
    insert_staged(store, run_time, strict=True)
    return store.load_verdicts.read().drop("offending_line_no")


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered rows with changed values, which an insert-only load silently skips."""
    return cleaning.find_amended_redeliveries(
        read_staged(spark, data_dir), read_analytics(spark, data_dir)
    )


def backfill_late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing labels from later deliveries of the same ID and return the full updated table."""
    update = backfill_labels(
        create_store_with_history(spark, data_dir), read_staged(spark, data_dir)
    )
    return update.read().select(ID, "posting_date", "user_feedback_cat", "backfilled")


def refresh_days_with_late_rows(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write daily totals, insert the staged transactions, and refresh the totals for the affected dates."""
    store = append_exported_staging(
        create_store_with_history(spark, data_dir), data_dir
    )
    refresh_daily_totals(store)
    insert_staged(store, run_time)
    return refresh_daily_totals(store).read()


def signed_totals_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum debits and credits per currency from staging, since the analytics table omits sign and currency."""
    return cleaning.compute_signed_totals(read_staged(spark, data_dir))
