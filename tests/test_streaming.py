"""Tests for stream crash recovery and for streams whose results cannot be expressed in SQL."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from ledgerspark.plans import ingestion_sql, streams, streams_sql
from ledgerspark.plans.shared_sql import CHECKED_ROWS, NEW_ROWS
from ledgerspark.schemas import ID, LINE_KEY, STAGING
from ledgerspark.sources.deliveries import stream_lines
from ledgerspark.streaming import ingest, replay
from ledgerspark.streaming.ingest import insert_on_arrival, score_on_arrival
from ledgerspark.streaming.sink import start_stream
from tests.support.comparing import (
    accuracy,
    assert_same_rows,
    collect_records,
    run_sql,
    values,
)
from tests.support.rows import deliver, frame, make_staged_row, write_tables
from tests.support.sessions import assert_partitioned_and_clustered, local_path


@pytest.fixture
def crashes(monkeypatch):
    """Fail a stream between writing and committing its second micro-batch, so that Spark replays the batch."""
    failed_batch_ids = []
    original_foreach_batch = DataStreamWriter.foreachBatch
    original_catch_up = replay.catch_up

    def write_and_fail_once(write_batch, batch_df, batch_id):
        write_batch(batch_df, batch_id)
        if batch_id == 1 and not failed_batch_ids:
            failed_batch_ids.append(batch_id)
            raise OSError("the machine is gone")

    def catch_up_with_retry(*args):
        try:
            original_catch_up(*args)
        except StreamingQueryException:
            original_catch_up(*args)

    monkeypatch.setattr(
        DataStreamWriter,
        "foreachBatch",
        lambda writer, func: original_foreach_batch(
            writer, partial(write_and_fail_once, func)
        ),
    )
    monkeypatch.setattr(replay, "catch_up", catch_up_with_retry)
    return failed_batch_ids


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(streams_sql) if name.startswith("STREAM_")]
)
def test_batch_replay_is_idempotent(spark, odd_data, crashes, name):
    result_df = getattr(streams, name)(spark, odd_data)
    assert crashes
    assert_same_rows(
        result_df.toArrow(), run_sql(odd_data, getattr(streams_sql, name.upper()))
    )


def test_invalid_delivery_is_quarantined_once_without_blocking_later_deliveries(
    spark, store, crashes
):
    rows = [
        make_staged_row("A", 1),
        make_staged_row("B", 2, amount_ccy=None),
        make_staged_row("A", 3, 2),
        make_staged_row("B", 3, 3),
    ]
    replay.replay(
        partial(insert_on_arrival, store),
        replay.create_table_feed(frame(spark, STAGING, rows), col("load_id")),
    )
    assert crashes
    assert values(store.analytics.read(), ID) == ["A", "B"]
    assert values(store.quarantine.read(), ID) == ["B"]
    assert_partitioned_and_clustered(store)


def test_file_backlog_is_processed_in_bounded_batches(spark, store, landing):
    for i in range(5):
        deliver(landing, f"{i}.csv", [])
    batch_sizes = []
    lines_df = stream_lines(spark, landing, files_per_batch=2)
    start_stream(
        lines_df, store, "probe", lambda batch_df: batch_sizes.append(batch_df.count())
    ).awaitTermination()
    assert batch_sizes == [2, 2, 1]


def test_many_small_files_are_processed_in_one_batch(spark, store, landing):
    for i in range(1_100):
        deliver(landing, f"{i}.csv", [])
    batch_sizes = []
    lines_df = stream_lines(spark, landing)
    start_stream(
        lines_df, store, "probe", lambda batch_df: batch_sizes.append(batch_df.count())
    ).awaitTermination()
    assert batch_sizes == [1_100]


def test_file_backlog_is_listed_once_across_batches(store, landing, monkeypatch):
    for i in range(2):
        deliver(landing, f"{i}.csv", [f"T{i},01-03-2025,shop,1,EUR,"])
    Path(landing, "no bytes.csv").touch()
    monkeypatch.setattr(
        ingest, "stream_lines", partial(stream_lines, files_per_batch=2)
    )
    monkeypatch.setattr(
        ingest, "list_files", list_files_spy := Mock(wraps=ingest.list_files)
    )
    ingest.load_on_arrival(store, landing).awaitTermination()
    assert list_files_spy.call_count == 1
    assert values(store.file_verdicts.read(), "accepted", "data_lines") == [
        (True, 0),
        (True, 1),
        (True, 1),
    ]


def test_adaptive_execution_is_enabled_in_micro_batches_for_skewed_joins(spark, store):
    config_key = "spark.sql.adaptive.enabled"
    observed_values = []

    def start_query(stream_df):
        return start_stream(
            stream_df,
            store,
            "probe",
            lambda batch_df: observed_values.append(
                batch_df.sparkSession.conf.get(config_key)
            ),
        )

    replay.replay(
        start_query, replay.create_table_feed(spark.range(1), col("id"), deliveries=1)
    )
    assert observed_values == ["true"]
    assert local_path(store.path("checkpoints/probe/commits/0")).exists()


def test_scoring_requires_saved_model(spark, store):
    with pytest.raises(FileNotFoundError, match="No model"):
        score_on_arrival(store, frame(spark, STAGING, []))


def test_each_line_with_description_is_scored_once_using_only_its_text(spark, odd_data):
    scored_df = streams.stream_score_on_arrival(spark, odd_data)
    expected_sql = f"""WITH {CHECKED_ROWS}
        SELECT DISTINCT load_id, line_no, text AS normalized_desc, category_label FROM checked WHERE text NOT NULL"""
    assert_same_rows(
        scored_df.select(*LINE_KEY, "normalized_desc", "category_label").toArrow(),
        run_sql(odd_data, expected_sql),
    )
    rows = collect_records(scored_df)
    predictions = {
        (row["normalized_desc"], row["predicted_category"], row["confidence_score"])
        for row in rows
    }
    assert len(predictions) == len({row["normalized_desc"] for row in rows})
    assert all(row["needs_review"] == (row["confidence_score"] < 0.5) for row in rows)
    assert accuracy(rows, "category_label") > 0.7


def test_incoming_files_are_ingested_and_categorized(
    spark, odd_data, crashes, tmp_path
):
    staged = run_sql(odd_data, ingestion_sql.CSV_LOAD_STAGING).rename_columns(
        {"file_id": "load_id"}
    )
    expected = run_sql(
        write_tables(tmp_path, raw_transactions=staged.to_pylist()),
        f"WITH {NEW_ROWS} FROM new_rows",
    )
    result_df = streams.stream_categorize_files(spark, odd_data)
    assert crashes
    assert_same_rows(result_df.select(*expected.column_names).toArrow(), expected)
    rows = collect_records(result_df)
    assert all(
        (row["predicted_category"] is None) == (row["normalized_desc"] is None)
        for row in rows
    )
    assert accuracy(rows, "user_feedback_cat") > 0.7
