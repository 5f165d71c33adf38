"""Replay the exported tables through the streaming jobs in batches, restarting between batches."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, unix_seconds

from ledgerspark.embedding.embedder import get_embedder_name
from ledgerspark.embedding.trigrams import trigram_vectors
from ledgerspark.jobs.modelling import check_gate
from ledgerspark.learning.examples import build_text_examples
from ledgerspark.learning.training import BASELINE_NETWORK, train
from ledgerspark.operators.reports import report
from ledgerspark.operators.training_sets import get_labelled_texts
from ledgerspark.plans.workspace import (
    RUN_TIME,
    create_empty_store,
    get_inserted_rows,
    create_store_with_history,
)
from ledgerspark.schemas import ID
from ledgerspark.sources.datasets import (
    read_analytics,
    read_feedback,
    read_scores,
    read_staged,
    read_table,
)
from ledgerspark.sources.store import Store
from ledgerspark.streaming import feedback, ingest, monitors
from ledgerspark.streaming.replay import (
    Feed,
    catch_up,
    create_file_feed,
    replay,
    create_table_feed,
)


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage CSV files on arrival, restart with no new input, and return staged row counts per file."""
    store = create_empty_store(spark)
    feed = _file_feed(spark, data_dir)
    replay(partial(ingest.load_on_arrival, store), feed)
    catch_up(partial(ingest.load_on_arrival, store), feed)
    staged_by_file = store.staging.read().groupBy(col("load_id").alias("file_id"))
    counts_df = staged_by_file.agg(
        count("*").alias("loaded_rows"), count("category_label").alias("labelled_rows")
    )
    return (
        store.file_verdicts.read()
        .select("file_id", "accepted")
        .join(counts_df, "file_id", "left")
        .fillna(0)
    )


def stream_etl_insert(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Insert new transactions into the analytics table as loads arrive and return the inserted rows."""
    store = create_store_with_history(spark, data_dir)
    replay(
        partial(ingest.insert_on_arrival, store, run_time=run_time),
        _load_feed(spark, data_dir),
    )
    inserted_df = get_inserted_rows(store, data_dir)
    return inserted_df.select(
        ID, "posting_date", "normalized_desc", "transaction_amount", "user_feedback_cat"
    )


def stream_score_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score staged rows on arrival with a model trained on the stored descriptions."""
    store = _create_store_with_text_model(spark, data_dir)
    if store.models.load():
        replay(partial(ingest.score_on_arrival, store), _load_feed(spark, data_dir))
    return ingest.scored_lines(store).read()


def stream_categorize_files(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest incoming CSV files into a new store and categorize the rows with a model trained on historical data."""
    store = _create_store_with_text_model(spark, data_dir)
    replay(
        partial(ingest.categorize_on_arrival, store, run_time=run_time),
        _file_feed(spark, data_dir),
    )
    return report(store.transactions.read())


def stream_feedback_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each transaction's current label, handling late, duplicate and out-of-order feedback events."""
    store = create_empty_store(spark)
    replay(
        partial(feedback.track_current_labels, store), _feedback_feed(spark, data_dir)
    )
    return feedback.current_labels(store)


def stream_live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the prediction and feedback streams and return daily agreement counts per model."""
    store = create_empty_store(spark)
    replay(
        partial(feedback.match_feedback, store),
        _score_feed(spark, data_dir),
        _feedback_feed(spark, data_dir),
    )
    return feedback.compute_live_accuracy(feedback.feedback_matches(store).read())


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, undated and late rows per load date as loads arrive."""
    store = create_empty_store(spark)
    replay(partial(monitors.monitor_loads, store), _load_feed(spark, data_dir))
    return monitors.load_quality(store).read()


def stream_low_confidence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the seven-day sliding windows in which a model has too many low-confidence predictions."""
    store = create_empty_store(spark)
    replay(partial(monitors.monitor_confidence, store), _score_feed(spark, data_dir))
    return monitors.confidence_windows(store).read()


def _create_store_with_text_model(spark: SparkSession, data_dir: str) -> Store:
    """Create an empty store, with a model trained on labelled historical descriptions if the training gate passes."""
    history_df = read_analytics(spark, data_dir)
    store = create_empty_store(spark)
    if check_gate(history_df, usable=col("normalized_desc").isNotNull()).passed:
        model = train(
            build_text_examples(get_labelled_texts(history_df), trigram_vectors),
            BASELINE_NETWORK,
        ).model
        store.models.save(
            replace(model, embedders=(get_embedder_name(trigram_vectors),))
        )
    return store


def _file_feed(spark: SparkSession, data_dir: str) -> Feed:
    return create_file_feed(read_table(spark, data_dir, "landing_files"))


def _load_feed(spark: SparkSession, data_dir: str) -> Feed:
    return create_table_feed(read_staged(spark, data_dir), col("load_id"))


def _score_feed(spark: SparkSession, data_dir: str) -> Feed:
    return create_table_feed(read_scores(spark, data_dir), unix_seconds("scored_at"))


def _feedback_feed(spark: SparkSession, data_dir: str) -> Feed:
    return create_table_feed(
        read_feedback(spark, data_dir), unix_seconds("received_at")
    )
