"""Pipeline monitoring queries for row counts, restart points, failures and retries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerspark.jobs.accounting import log_row_counts
from ledgerspark.operators import run_logs
from ledgerspark.plans.workspace import create_empty_store
from ledgerspark.sources.datasets import read_analytics, read_staged, read_table


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return input, output and dropped row counts for each stage from validation to the training gate."""
    stage_log = create_empty_store(spark).log
    log_row_counts(
        stage_log, read_staged(spark, data_dir), read_analytics(spark, data_dir)
    )
    return stage_log.read().select(
        col("stage_name").alias("stage"),
        "rows_in",
        "rows_out",
        col("rows_rejected").alias("rows_dropped"),
    )


def run_restart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's status and, if it is incomplete, the stage to resume from."""
    return run_logs.find_restart_points(read_table(spark, data_dir, "stage_log"))


def stage_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stage's failures, recoveries, most frequent error and median duration."""
    return run_logs.summarize_failures(read_table(spark, data_dir, "stage_log"))


def embedding_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the logged embedding calls against the retry policy."""
    return run_logs.audit_retries(read_table(spark, data_dir, "embedding_calls"))
