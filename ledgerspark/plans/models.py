"""Training, evaluation and inference for category classifiers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from ledgerspark.functions.pointers import has_model_input
from ledgerspark.functions.rows import is_embedded
from ledgerspark.jobs.merging import merge_feedback
from ledgerspark.jobs.modelling import check_gate, score_stored, train_model
from ledgerspark.learning import evaluation
from ledgerspark.learning.classifier import NetworkSettings
from ledgerspark.learning.examples import build_vector_examples
from ledgerspark.learning.linear import fit_linear, mean_true_class_probabilities
from ledgerspark.learning.training import train
from ledgerspark.operators import training_sets
from ledgerspark.operators.backlog import check_training_gate
from ledgerspark.operators.quality import compute_summary_metrics
from ledgerspark.plans.workspace import create_empty_store, create_store_with_history
from ledgerspark.runtime import materialize, create_small_df
from ledgerspark.schemas import DOUBLE, BOOLEAN, ID, INT, LONG, TEXT, columns
from ledgerspark.sources.datasets import read_analytics, read_feedback

logger = logging.getLogger(__name__)

# Listed in order of preference, which breaks ties between equal scores.
CANDIDATE_NETWORKS = tuple(
    NetworkSettings(hidden_layers, dropout)
    for hidden_layers in ((64,), (128, 64, 32))
    for dropout in (0.0, 0.2)
)

_CURVE = columns(
    round_no=INT, ran=BOOLEAN, train_loss=DOUBLE, holdout_loss=DOUBLE, kept=BOOLEAN
)
_LINEAR_FIT = columns(label=TEXT, training_rows=LONG, mean_own_prob=DOUBLE)
_COMPARISON = columns(
    hidden_layers=TEXT,
    dropout_pct=INT,
    train_rows=LONG,
    holdout_rows=LONG,
    accuracy=DOUBLE,
    weighted_f1=DOUBLE,
    best=BOOLEAN,
)


def training_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether there are enough labelled embeddings to train a model."""
    return check_training_gate(read_analytics(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each labelled transaction ID to the training or holdout split."""
    return training_sets.assign_holdout_split(read_analytics(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's row count and training weight without fitting a model."""
    return training_sets.with_class_weights(
        materialize(
            training_sets.count_rows_per_class(_read_trainable_rows(spark, data_dir))
        )
    )


def balanced_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an oversampled, roughly balanced training set and return the class sizes before and after."""
    trainable_df = _read_trainable_rows(spark, data_dir)
    factors_df = training_sets.with_oversampling_factors(
        materialize(training_sets.count_rows_per_class(trainable_df))
    )
    balanced_df = create_empty_store(spark).save(
        "balanced_rows", training_sets.oversample(trainable_df, factors_df)
    )
    class_counts_df = balanced_df.groupBy("label").agg(
        count("*").alias("balanced_rows")
    )
    return factors_df.withColumnRenamed("training_rows", "source_rows").join(
        class_counts_df, "label"
    )


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier if the gate passes, then count the reloaded model's correct rows per class."""
    model_registry = create_empty_store(spark).models
    trainable_df = _read_trainable_rows(spark, data_dir)
    gate_passed = check_gate(
        read_analytics(spark, data_dir), usable=is_embedded()
    ).passed
    if gate_passed and (model := train(build_vector_examples(trainable_df)).model):
        model_registry.save(model)
    predicted_label = evaluation.predict_top_or_null(
        model_registry.load(), col("text_embedding")
    ).label
    class_counts_df = (
        trainable_df.where(lit(gate_passed))
        .groupBy("label")
        .agg(
            count("*").alias("training_rows"),
            count_if(predicted_label == col("label")).alias("correct_rows"),
        )
    )
    weighted_df = training_sets.with_class_weights(materialize(class_counts_df))
    return weighted_df.select("label", "training_rows", "class_weight", "correct_rows")


def predict_and_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, fill in missing predictions, rerun the merge to exercise idempotency, and return all stored rows."""
    store = create_store_with_history(spark, data_dir)
    if check_gate(store.transactions.read()).passed:
        train_model(store)
    update = score_stored(store)
    score_stored(store)
    return update.read().select(
        ID, "user_feedback_cat", "scored_now", "predicted_category", "confidence_score"
    )


def retrain_after_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge label feedback, retrain, and overwrite predictions for all rows the new model can score."""
    store = create_store_with_history(spark, data_dir)
    merge_feedback(store, read_feedback(spark, data_dir))
    if check_gate(store.transactions.read(), usable=has_model_input()).passed:
        train_model(store)
    updated_df = score_stored(store, replace=True).read()
    old_prediction = when(col("scored_now"), col("old_prediction")).otherwise(
        col("predicted_category")
    )
    return updated_df.select(
        ID,
        "user_feedback_cat",
        old_prediction.alias("old_prediction"),
        col("scored_now").alias("rescored"),
        "predicted_category",
        "confidence_score",
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with a model fitted on the training split, saving class probabilities and metrics."""
    scored_df, _ = _evaluate_on_holdout(spark, data_dir)
    return scored_df.drop("probs")


def holdout_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return macro and weighted precision, recall, F1 and AUC on the holdout set."""
    _, metrics_df = _evaluate_on_holdout(spark, data_dir)
    return metrics_df


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with early stopping on holdout loss, save the best epoch's model, and return the learning curve."""
    settings = NetworkSettings(min_gain=0.0)
    fit = evaluation.fit_holdout_curve(_read_trainable_rows(spark, data_dir), settings)
    if fit.model:
        create_empty_store(spark).models.save(fit.model)
    losses_by_epoch = dict(enumerate(fit.losses, 1))
    curve_rows = [
        (
            epoch,
            epoch in losses_by_epoch,
            *losses_by_epoch.get(epoch, (None, None)),
            epoch == fit.kept_epoch,
        )
        for epoch in range(1, settings.max_epochs + 1)
    ]
    return create_small_df(spark, curve_rows, _CURVE)


def tune_network_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare network architectures and dropout rates on the holdout set, and save the best model."""
    fits, metrics_df = evaluation.compare_on_holdout(
        _read_trainable_rows(spark, data_dir), CANDIDATE_NETWORKS
    )
    # Support-weighted recall equals accuracy. Round F1 to 12 decimals so floating-point error does not break ties.
    scores = {
        row.candidate: (row.n_rows, row.recall, round(row.f1, 12))
        for row in metrics_df.collect()
    }
    best_index = max(sorted(scores), key=lambda index: scores[index][-1], default=0)
    if fits[best_index].model:
        create_empty_store(spark).models.save(fits[best_index].model)
    comparison_rows = [
        (
            ",".join(map(str, settings.hidden_layers)),
            round(100 * settings.dropout),
            sum(fit.class_rows.values()),
            *scores.get(index, (0, None, None)),
            index == best_index,
        )
        for index, (settings, fit) in enumerate(zip(CANDIDATE_NETWORKS, fits))
    ]
    return create_small_df(spark, comparison_rows, _COMPARISON)


def linear_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the linear baseline, and return each label's mean true-class probability on the training set."""
    trainable_df = _read_trainable_rows(spark, data_dir)
    model = fit_linear(trainable_df)
    if model is None:
        return create_small_df(spark, [], _LINEAR_FIT)
    model.save(create_empty_store(spark).path("linear_baseline"))
    return mean_true_class_probabilities(model, trainable_df)


def cross_validated_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag human labels that disagree with a high-confidence out-of-fold prediction."""
    return evaluation.score_out_of_fold(_read_trainable_rows(spark, data_dir))


def backtest_on_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest text classification by training on earlier months and scoring the latest month."""
    return evaluation.backtest_latest_month(
        training_sets.get_labelled_texts(read_analytics(spark, data_dir))
    )


def _read_trainable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_sets.get_trainable_rows(read_analytics(spark, data_dir))


def _evaluate_on_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    store = create_empty_store(spark)
    scored_df = store.save(
        "holdout_scores",
        evaluation.holdout_scores(_read_trainable_rows(spark, data_dir)),
    )
    metrics_df = store.save("holdout_metrics", compute_summary_metrics(scored_df))
    logger.info(
        "Holdout metrics, saved with the scores in %s: %s",
        store.root,
        metrics_df.collect(),
    )
    return scored_df, metrics_df
