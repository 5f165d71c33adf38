"""End-to-end runs of the categorization pipeline, from store setup to the published view."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from ledgerspark.functions.vectors import dimensions
from ledgerspark.jobs.accounting import (
    RUN_SUMMARY_SCHEMA,
    get_store_totals,
    summarize_run,
)
from ledgerspark.jobs.categorize import RunSettings, categorize
from ledgerspark.operators.reports import compute_daily_control_totals, report
from ledgerspark.plans.workspace import (
    RUN_TIME,
    create_empty_store,
    restore_landing_folder,
    create_store_with_history,
    append_exported_staging,
)
from ledgerspark.runtime import create_small_df
from ledgerspark.sources.datasets import read_analytics, read_table
from ledgerspark.sources.deliveries import restore_files
from ledgerspark.sources.store import Store

# Each run except the last only sees files that arrived before its cutoff.
CUT_OFFS = tuple(datetime(2025, 9, day, tzinfo=timezone.utc) for day in (11, 21))


def categorize_end_to_end(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run all stages on the landed CSV files and return the view's rows, with `scored_now` flagging new predictions."""
    store = create_store_with_history(spark, data_dir)
    run = categorize(
        store, restore_landing_folder(store, data_dir), RunSettings(run_time)
    )
    return report(run.scoring.read(), "scored_now")


def categorize_first_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the analytics table, the first model and the view from staged rows alone."""
    store = append_exported_staging(create_empty_store(spark), data_dir)
    categorize(store, settings=RunSettings(run_time))
    return store.view().drop("final_category")


def categorize_successive_runs(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the pipeline on three incremental file batches and return each run's summary and resulting table totals."""
    initial_store = create_empty_store(spark)
    files_df = read_table(spark, data_dir, "landing_files")
    landing_dir = initial_store.path("landing")
    summaries = []
    arrival_batch = sum(
        (col("arrived_at") >= cut_off).cast("int") for cut_off in CUT_OFFS
    )
    totals = get_store_totals(initial_store)
    for batch_index in range(len(CUT_OFFS) + 1):
        restore_files(
            files_df.where(arrival_batch == batch_index), landing_dir, by_arrival=True
        )
        store = Store(spark, initial_store.root, initial_store.namespace)
        run_id = categorize(store, landing_dir, RunSettings(run_time)).run_id
        previous_totals = totals
        totals = get_store_totals(store)
        summaries.append(summarize_run(store.log, run_id, previous_totals, totals))
    return create_small_df(spark, summaries, RUN_SUMMARY_SCHEMA)


def categorize_resume_after_stop(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stop and resume a run after the insert, during embedding and after training, then return final control totals."""
    store = append_exported_staging(
        create_store_with_history(spark, data_dir), data_dir
    )
    settings = RunSettings(run_time, embedding_writes=2)
    run_id = store.log.next_run_id()
    for stop_at in ("insert_new", "embed", "train", None):
        reopened_store = Store(spark, store.root, store.namespace)
        categorize(
            reopened_store,
            None,
            settings,
            run_id,
            lambda stage, stop_at=stop_at: stage == stop_at,
        )
    return compute_daily_control_totals(store.transactions.read())


def create_analytics_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical data into a new partitioned store, rerun setup, and return control totals per posting date."""
    store = create_empty_store(spark)
    store.create()
    store.analytics.append(read_analytics(spark, data_dir))
    store.create()
    metrics_df = store.analytics.measured(
        store.transactions.read(), dims=dimensions(col("text_embedding"))
    )
    sum_exprs = F.sum(zeroifnull("dims")).alias("vector_values"), F.sum(
        "transaction_amount"
    ).alias("total_amount")
    return compute_daily_control_totals(metrics_df, *sum_exprs).drop(
        "embedded_rows", "predicted_rows"
    )
