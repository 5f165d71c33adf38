"""Evaluation metrics for stored predictions and classifier versions."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import quality
from ledgerspark.operators.scores import compute_version_churn
from ledgerspark.sources.datasets import read_analytics, read_scores


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of predicted categories against human labels."""
    return quality.compute_confusion_matrix(_read_labelled_predictions(spark, data_dir))


def class_precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-category precision, recall and F1 for the stored predictions."""
    return quality.compute_class_metrics(_read_labelled_predictions(spark, data_dir))


def averaged_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro, weighted and micro averages of precision, recall and F1 for the stored predictions."""
    return quality.compute_averaged_metrics(_read_labelled_predictions(spark, data_dir))


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration by comparing confidence scores with observed accuracy."""
    return quality.compute_calibration(_read_labelled_predictions(spark, data_dir))


def auc_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each model and category."""
    return quality.compute_one_vs_rest_auc(
        read_analytics(spark, data_dir), read_scores(spark, data_dir)
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifier versions by accuracy and log loss."""
    return quality.build_leaderboard(
        read_analytics(spark, data_dir), read_scores(spark, data_dir)
    )


def model_version_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many transactions change category between classifier versions."""
    return compute_version_churn(read_scores(spark, data_dir))


def predicted_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distribution of predicted categories."""
    return quality.compute_prediction_drift(read_analytics(spark, data_dir))


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.get_labelled_predictions(read_analytics(spark, data_dir))
