"""End-to-end tests for the categorize job: output, training data check, retries and restarts."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from ledgerspark.jobs.categorize import (
    STAGES,
    RunSettings,
    TrainingDataError,
    categorize,
)
from ledgerspark.learning.classifier import NetworkSettings
from ledgerspark.operators.run_logs import find_restart_points
from ledgerspark.plans import ingestion_sql, whole_runs
from ledgerspark.plans.shared_sql import NEW_ROWS
from ledgerspark.schemas import ANALYTICS, ID
from ledgerspark.sources.datasets import read_analytics
from tests.support.comparing import (
    accuracy,
    assert_same_rows,
    collect_records,
    run_sql,
    values,
)
from tests.support.rows import (
    HEADER,
    NOON,
    axis_vector,
    deliver,
    frame,
    read_rows,
    shop_lines,
    make_stored_row,
    write_tables,
)
from tests.support.sessions import assert_partitioned_and_clustered, data_files

FAST_SETTINGS = RunSettings(
    NOON, min_training_rows=50, network=NetworkSettings(max_epochs=3)
)
FACT_COLUMNS = [
    ID,
    "posting_date",
    "normalized_desc",
    "transaction_amount",
    "user_feedback_cat",
]


def stage_outcomes(store, stage):
    return [
        outcome
        for _, outcome in values(
            store.log.read().where(col("stage_name") == stage), "try_no", "outcome"
        )
    ]


def make_flaky_call(num_failures, func):
    errors = [OSError("storage is gone")] * num_failures

    def call():
        if errors:
            raise errors.pop()
        func()

    return call


def test_landing_files_are_appended_to_history_and_categorized(
    spark, odd_data, tmp_path
):
    loaded = run_sql(odd_data, ingestion_sql.CSV_LOAD_STAGING).rename_columns(
        {"file_id": "load_id"}
    )
    history = read_rows(odd_data, "transaction_analytics")
    staged_data = write_tables(
        tmp_path, raw_transactions=loaded.to_pylist(), transaction_analytics=history
    )
    expected_sql = f"WITH {NEW_ROWS} FROM new_rows UNION ALL SELECT {', '.join(FACT_COLUMNS)} FROM transaction_analytics"
    prediction_columns = [ID, "predicted_category", "confidence_score"]
    existing_predictions_sql = f"SELECT {', '.join(prediction_columns)} FROM transaction_analytics WHERE predicted_category <> ''"

    result_df = whole_runs.categorize_end_to_end(spark, odd_data)
    assert_same_rows(
        result_df.select(*FACT_COLUMNS).toArrow(), run_sql(staged_data, expected_sql)
    )
    unchanged_df = result_df.where("NOT scored_now AND predicted_category <> ''")
    assert_same_rows(
        unchanged_df.select(*prediction_columns).toArrow(),
        run_sql(odd_data, existing_predictions_sql),
    )
    assert (
        accuracy(collect_records(result_df.where("scored_now")), "user_feedback_cat")
        > 0.7
    )


def test_first_run_categorizes_all_rows_with_descriptions(spark, small_data, tmp_path):
    staged_data = write_tables(
        tmp_path, raw_transactions=read_rows(small_data, "raw_transactions")
    )
    result_df = whole_runs.categorize_first_run(spark, small_data)
    assert_same_rows(
        result_df.select(*FACT_COLUMNS).toArrow(),
        run_sql(staged_data, f"WITH {NEW_ROWS} FROM new_rows"),
    )
    rows = collect_records(result_df)
    assert all(
        (row["predicted_category"] is None) == (row["normalized_desc"] is None)
        for row in rows
    )
    assert accuracy(rows, "user_feedback_cat") > 0.7


def test_incremental_runs_process_only_new_data(store, landing):
    deliver(landing, "first.csv", shop_lines(120))
    categorize(store, landing, FAST_SETTINGS)
    initial_vector_files = set(data_files(store.vectors))
    assert_partitioned_and_clustered(store)

    deliver(
        landing,
        "second.csv",
        [*shop_lines(5), "NEW,02-03-2025,night railway 999,-4,EUR,"],
    )
    run = categorize(store, landing, FAST_SETTINGS)
    rows_out = dict(
        values(
            store.log.read().where(col("run_id") == run.run_id),
            "stage_name",
            "rows_out",
        )
    )
    assert [
        rows_out[stage]
        for stage in ("load_staging", "insert_new", "embed", "score_merge")
    ] == [6, 1, 1, 1]
    assert rows_out["gate"] == rows_out["train"] == 90
    assert store.models.model_id() == 1
    assert (
        initial_vector_files < set(data_files(store.vectors))
        and store.vectors.read().count() == 121
    )
    assert store.view().count() == 121
    new_df = store.view().where(col(ID) == "NEW")
    assert values(new_df, "final_category", "category_source") == [
        ("Travel", "Predicted")
    ]


def test_rerun_on_sample_history_leaves_data_files_unchanged(spark, store, small_data):
    store.analytics.start_from(read_analytics(spark, small_data))
    categorize(store, settings=FAST_SETTINGS)
    files_before = data_files(store.vectors), data_files(store.transactions)
    categorize(store, settings=FAST_SETTINGS)
    assert (data_files(store.vectors), data_files(store.transactions)) == files_before


def test_successive_runs_report_per_run_metrics(spark, tmp_path):
    def make_landing_file(file_id, day_offset, lines):
        arrived_at = whole_runs.CUT_OFFS[0] + timedelta(days=day_offset)
        return {
            "file_id": file_id,
            "file_name": "",
            "arrived_at": arrived_at,
            "csv_text": "\n".join([HEADER, *lines]),
        }

    # The malformed lines are synthetic. File 9 arrived before file 2, so its unlabelled X is the one inserted.
    files = [
        make_landing_file(9, -3, ["X,01-03-2025,,1,EUR,"]),
        make_landing_file(2, -2, ["X,01-03-2025,shop,1,EUR,Food", *shop_lines(40)]),
    ]
    files += [
        make_landing_file(3, -1, ["too,short"]),
        make_landing_file(4, 10, []),
        make_landing_file(5, 11, [*shop_lines(800), "T1,,,n/a,,"]),
    ]
    runs_df = whole_runs.categorize_successive_runs(
        spark, write_tables(tmp_path, landing_files=files)
    )
    assert values(runs_df, *runs_df.columns) == [
        (1, 2, 1, 42, 0, 41, 40, 0, 41, 30, False, 0),
        (2, 0, 0, 0, 0, 0, 0, 0, 41, 30, False, 0),
        (3, 2, 0, 801, 1, 760, 760, 800, 801, 600, True, 600),
    ]


def test_resuming_after_each_stage_skips_completed_stages(store, landing):
    deliver(landing, "day.csv", shop_lines(120))
    for stop_at in STAGES:
        run = categorize(
            store, landing, FAST_SETTINGS, run_id=1, should_stop=stop_at.__eq__
        )
        assert run.finished == (stop_at == STAGES[-1])
    for stage in ("load_staging", "insert_new", "embed", "train", "score_merge"):
        assert stage_outcomes(store, stage) == ["success"]
    assert store.models.model_id() == 1
    assert values(store.view().groupBy("final_category").count(), "count") == [
        40,
        40,
        40,
    ]


def test_insufficient_training_data_keeps_existing_model_and_skips_scoring(
    spark, store
):
    rows = [
        make_stored_row(
            f"T{n}", user_feedback_cat=f"C{n % 2}", text_embedding=axis_vector(n % 2)
        )
        for n in range(50)
    ]
    store.analytics.append(frame(spark, ANALYTICS, rows))
    categorize(store, settings=FAST_SETTINGS)
    store.analytics.append(frame(spark, ANALYTICS, [make_stored_row("NEW")]))
    assert categorize(store).finished
    assert store.models.model_id() == 1
    assert values(store.view().where(col(ID) == "NEW"), "category_source") == [
        "Uncategorized"
    ]
    with pytest.raises(TrainingDataError, match="50 labelled rows"):
        categorize(store, settings=RunSettings(require_model=True))


def test_failed_stage_is_retried_once(store, monkeypatch):
    monkeypatch.setattr(store, "create_tables", make_flaky_call(1, store.create_tables))
    assert categorize(store).finished
    assert stage_outcomes(store, "create_tables") == ["failed", "success"]


def test_second_failure_aborts_run_and_logs_restart_point(store, monkeypatch):
    monkeypatch.setattr(store, "create_tables", make_flaky_call(2, store.create_tables))
    with pytest.raises(OSError):
        categorize(store)
    restart_points = values(
        find_restart_points(store.log.read()),
        "stages_done",
        "resume_stage",
        "status",
        "error_text",
    )
    assert restart_points == [(2, 3, "failed", "OSError: storage is gone")]
    assert categorize(store, run_id=1).finished
