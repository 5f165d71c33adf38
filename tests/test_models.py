"""Test the ML queries: deterministic properties against brute force, and model quality by holdout accuracy."""

import hashlib
import math
from collections import Counter
from functools import cache

import numpy as np
import pytest

from ledgerspark.functions.arrays import normalize_rows
from ledgerspark.learning.classifier import NetworkSettings
from ledgerspark.learning.evaluation import fit_holdout_curve
from ledgerspark.learning.linear import fit_linear
from ledgerspark.learning.shards import ConvergenceError
from ledgerspark.operators.training_sets import get_trainable_rows
from ledgerspark.plans import labelling_sql, models
from ledgerspark.schemas import ID
from ledgerspark.sources.datasets import read_analytics
from tests.support.comparing import (
    accuracy,
    assert_same_rows,
    collect_records,
    run_sql,
    values,
)
from tests.support.rows import (
    axis_vector,
    is_full_and_finite,
    read_rows,
    make_stored_row,
    write_tables,
)

on_edge_case_and_medium_data = pytest.mark.parametrize(
    "data", ["odd", "medium"], indirect=True
)


@cache
def trainable(data):
    rows = read_rows(data, "transaction_analytics")
    return [
        {
            ID: row[ID],
            "label": row["user_feedback_cat"],
            "vector": row["text_embedding"],
        }
        for row in rows
        if row["user_feedback_cat"] is not None and is_full_and_finite(row)
    ]


def id_hash(row):
    return int(hashlib.md5(row[ID].encode()).hexdigest()[:8], 16)


def held_out(data):
    return [row for row in trainable(data) if id_hash(row) % 100 < 20]


def class_sizes(data):
    return Counter(row["label"] for row in trainable(data))


def count_by_columns(rows, *column_names):
    return Counter(repr([row[name] for name in column_names]) for row in rows)


@pytest.fixture(scope="module")
def too_little_data(tmp_path_factory):
    rows = [
        make_stored_row(
            f"T{n}", user_feedback_cat="Food", text_embedding=axis_vector(n)
        )
        for n in range(499)
    ]
    return write_tables(tmp_path_factory.mktemp("little"), transaction_analytics=rows)


@on_edge_case_and_medium_data
def test_oversampling_brings_each_class_close_to_majority_size(spark, data):
    class_counts = class_sizes(data)
    class_stats = collect_records(models.balanced_training_rows(spark, data))
    majority_count = max(class_counts.values())
    assert {row["label"]: row["source_rows"] for row in class_stats} == class_counts
    for row in class_stats:
        assert row["factor"] == pytest.approx(majority_count / row["source_rows"])
        assert (
            math.floor(row["factor"])
            <= row["balanced_rows"] / row["source_rows"]
            <= math.ceil(row["factor"])
        )
        assert abs(row["balanced_rows"] - majority_count) <= max(
            30, majority_count / 10
        )


def test_saved_classifier_fits_training_data(spark, odd_data):
    class_counts = class_sizes(odd_data)
    class_stats = collect_records(models.train_classifier(spark, odd_data))
    assert {row["label"]: row["training_rows"] for row in class_stats} == class_counts
    for row in class_stats:
        assert row["class_weight"] * row["training_rows"] == pytest.approx(
            class_counts.total() / len(class_counts)
        )
    assert sum(row["correct_rows"] for row in class_stats) > 0.7 * class_counts.total()


def test_scoring_fills_only_missing_predictions(spark, odd_data):
    history = read_rows(odd_data, "transaction_analytics")
    unchanged = [
        row
        for row in history
        if row["predicted_category"] or not is_full_and_finite(row)
    ]
    rows = collect_records(models.predict_and_merge(spark, odd_data))
    scored = [row for row in rows if row["scored_now"]]
    columns = [ID, "predicted_category", "confidence_score"]
    assert count_by_columns(rows, ID, "user_feedback_cat") == count_by_columns(
        history, ID, "user_feedback_cat"
    )
    assert count_by_columns(rows, *columns) - count_by_columns(
        scored, *columns
    ) == count_by_columns(unchanged, *columns)
    assert all(0 < row["confidence_score"] <= 1 for row in scored)
    assert accuracy(scored, "user_feedback_cat") > 0.7


def test_retraining_uses_new_labels_and_rescores_all_eligible_rows(spark, odd_data):
    result = models.retrain_after_feedback(spark, odd_data).toArrow()
    columns = [ID, "user_feedback_cat"]
    assert_same_rows(
        result.select(columns),
        run_sql(odd_data, labelling_sql.MERGE_LABEL_FEEDBACK).select(columns),
    )
    history = [
        row | {"due": is_full_and_finite(row)}
        for row in read_rows(odd_data, "transaction_analytics")
    ]
    expected = count_by_columns(history, ID, "predicted_category", "due")
    assert (
        count_by_columns(result.to_pylist(), ID, "old_prediction", "rescored")
        == expected
    )


def test_retrained_model_fits_updated_sample_labels(spark, medium_data):
    rescored_df = models.retrain_after_feedback(spark, medium_data).where("rescored")
    assert accuracy(collect_records(rescored_df), "user_feedback_cat") > 0.7


def test_skips_training_with_insufficient_data(spark, too_little_data):
    assert models.train_classifier(spark, too_little_data).isEmpty()
    assert (
        models.predict_and_merge(spark, too_little_data).where("NOT scored_now").count()
        == 499
    )
    assert models.linear_baseline_fit(spark, too_little_data).isEmpty()
    assert models.backtest_on_latest_month(spark, too_little_data).isEmpty()


@on_edge_case_and_medium_data
def test_holdout_predictions(spark, data):
    rows = collect_records(models.holdout_predictions(spark, data))
    assert count_by_columns(rows, ID, "label") == count_by_columns(
        held_out(data), ID, "label"
    )
    assert all(0 <= row["label_prob"] <= row["confidence_score"] <= 1 for row in rows)
    assert accuracy(rows) > 0.7


def test_holdout_quality_report(spark, medium_data):
    report = {
        row["averaging"]: row
        for row in collect_records(models.holdout_quality_report(spark, medium_data))
    }
    assert set(report) == {"macro", "weighted"}
    assert report["weighted"]["n_rows"] == len(held_out(medium_data))
    assert report["weighted"]["f1"] > 0.7 and report["weighted"]["auc"] > 0.9

    pairs = values(
        models.holdout_predictions(spark, medium_data), "label", "predicted_category"
    )
    actual, predicted = map(Counter, zip(*pairs))
    true_pos = Counter(label for label, prediction in pairs if label == prediction)
    class_metrics = [
        (
            true_pos[label] / max(predicted[label], 1),
            true_pos[label] / max(actual[label], 1),
            2 * true_pos[label] / total,
        )
        for label, total in (actual + predicted).items()
    ]
    assert [
        report["macro"][metric] for metric in ("precision", "recall", "f1")
    ] == pytest.approx(np.mean(class_metrics, axis=0))


@on_edge_case_and_medium_data
def test_early_stopping_ends_at_first_epoch_without_improvement(spark, data):
    curve = collect_records(models.early_stopping_curve(spark, data))
    losses = [row["holdout_loss"] for row in curve if row["ran"]]
    assert [(row["round_no"], row["ran"]) for row in curve] == [
        (n, n <= len(losses)) for n in range(1, 21)
    ]
    assert losses[:-1] == sorted(set(losses[:-1]), reverse=True)
    assert len(losses) == 20 or losses[-1] >= losses[-2]
    assert [row["round_no"] for row in curve if row["kept"]] == [
        1 + losses.index(min(losses))
    ]
    assert min(losses) < math.log(
        len({row["label"] for row in trainable(data) if id_hash(row) % 100 >= 20})
    )


@pytest.mark.parametrize("max_rows", [NetworkSettings.max_rows, 50])
def test_best_epoch_losses_match_unweighted_log_loss_of_selected_model(
    spark, odd_data, max_rows
):
    settings = NetworkSettings(max_epochs=3, max_rows=max_rows)
    fit = fit_holdout_curve(
        get_trainable_rows(read_analytics(spark, odd_data)), settings
    )
    rows = trainable(odd_data)
    probs = fit.model.network.probabilities(
        normalize_rows(np.array([row["vector"] for row in rows]))
    )
    label_probs = [
        dict(zip(fit.model.labels, row_probs)).get(row["label"], 0)
        for row, row_probs in zip(rows, probs)
    ]
    losses = -np.log(np.maximum(label_probs, 1e-15))
    is_holdout = np.array([id_hash(row) % 100 < 20 for row in rows])
    assert fit.losses[fit.kept_epoch - 1] == pytest.approx(
        (losses[~is_holdout].mean(), losses[is_holdout].mean()), rel=1e-4
    )


def test_logistic_regression_raises_when_not_converged(spark, odd_data):
    with pytest.raises(ConvergenceError):
        fit_linear(
            get_trainable_rows(read_analytics(spark, odd_data)), max_iterations=2
        )


def test_tuning_flags_best_of_four_networks(spark, odd_data):
    rows = collect_records(models.tune_network_settings(spark, odd_data))
    n_holdout = len(held_out(odd_data))
    settings = [(row["hidden_layers"], row["dropout_pct"]) for row in rows]
    assert settings == [("64", 0), ("64", 20), ("128,64,32", 0), ("128,64,32", 20)]
    assert {(row["train_rows"], row["holdout_rows"]) for row in rows} == {
        (len(trainable(odd_data)) - n_holdout, n_holdout)
    }
    best = max(rows, key=lambda row: row["weighted_f1"])
    assert [row for row in rows if row["best"]] == [best]
    assert best["accuracy"] > 0.7


def test_linear_baseline_matches_gradient_descent_optimum(spark, odd_data):
    class_counts = class_sizes(odd_data)
    rows = trainable(odd_data)
    inputs = np.array([[*row["vector"], 1.0] for row in rows])
    one_hot = np.array(
        [[row["label"] == label for label in class_counts] for row in rows]
    )
    weights = np.array(
        [[1 / (len(class_counts) * class_counts[row["label"]])] for row in rows]
    )
    l2_mask = np.append(np.ones(len(inputs[0]) - 1), 0)[:, None]
    coefficients = velocity = np.zeros((len(inputs[0]), len(class_counts)))
    for _ in range(1_000):
        probs = np.exp(inputs @ coefficients)
        probs /= probs.sum(axis=1, keepdims=True)
        velocity = 0.93 * velocity - 2 * (
            inputs.T @ (weights * (probs - one_hot)) + 0.001 * l2_mask * coefficients
        )
        coefficients = coefficients + velocity
    expected = {
        label: probs[one_hot[:, index], index].mean()
        for index, label in enumerate(class_counts)
    }

    class_stats = collect_records(models.linear_baseline_fit(spark, odd_data))
    assert {row["label"]: row["training_rows"] for row in class_stats} == class_counts
    assert {row["label"]: row["mean_own_prob"] for row in class_stats} == pytest.approx(
        expected, abs=1e-4
    )


@on_edge_case_and_medium_data
def test_out_of_fold_predictions_flag_suspect_labels(spark, data):
    rows = collect_records(models.cross_validated_label_check(spark, data))
    assert count_by_columns(rows, ID, "label") == count_by_columns(
        trainable(data), ID, "label"
    )
    for row in rows:
        assert row["fold"] == id_hash(row) % 5
        assert row["suspect"] == (
            row["predicted_category"] != row["label"] and row["confidence_score"] >= 0.5
        )
    assert accuracy(rows) > 0.7


def test_evaluation_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [make_stored_row(f"T{n}", text_embedding=axis_vector(n)) for n in range(200)]
    rows = [
        row | {"user_feedback_cat": f"{id_hash(row) % 100 < 20} {id_hash(row) % 5}"}
        for row in rows
    ]
    data = write_tables(tmp_path, transaction_analytics=rows)
    assert accuracy(collect_records(models.holdout_predictions(spark, data))) == 0
    assert (
        accuracy(collect_records(models.cross_validated_label_check(spark, data))) == 0
    )


@on_edge_case_and_medium_data
def test_backtest(spark, data):
    history = [
        row
        | {
            "label": row["user_feedback_cat"],
            "month": f"{row['ingestion_timestamp']:%Y-%m}",
        }
        for row in read_rows(data, "transaction_analytics")
        if None not in (row["normalized_desc"], row["user_feedback_cat"])
    ]
    latest_month = max(row["month"] for row in history)
    seen_texts = {
        row["normalized_desc"] for row in history if row["month"] < latest_month
    }
    expected = [
        row | {"text_seen": row["normalized_desc"] in seen_texts}
        for row in history
        if row["month"] == latest_month
    ]
    rows = collect_records(models.backtest_on_latest_month(spark, data))
    columns = [ID, "normalized_desc", "label", "text_seen"]
    assert count_by_columns(rows, *columns) == count_by_columns(expected, *columns)
    assert len(count_by_columns(rows, "normalized_desc", "confidence_score")) == len(
        count_by_columns(rows, "normalized_desc")
    )
    assert accuracy(rows) > 0.7
