"""Queries that derive predictions from classifier scores or categorize transactions without a classifier."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.jobs.merging import merge_scores, rescore_from_newest
from ledgerspark.learning.clusters import cluster_unlabelled
from ledgerspark.learning.similarity import (
    find_closest_centroids,
    find_nearest_labelled,
)
from ledgerspark.operators import merchants, scores
from ledgerspark.operators.updates import count_category_transitions
from ledgerspark.plans.workspace import create_store_with_history
from ledgerspark.schemas import ID
from ledgerspark.sources.datasets import read_analytics, read_scores


def top_category_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class distribution's top category, confidence and margin over the runner-up."""
    return scores.compute_prediction_margins(read_scores(spark, data_dir))


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the class distributions to one row per ID, model and label, for tools that cannot read arrays."""
    return scores.explode_label_probabilities(read_scores(spark, data_dir))


def merge_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing predictions from the classifier scores and return the full merged table."""
    update = merge_scores(
        create_store_with_history(spark, data_dir), read_scores(spark, data_dir)
    )
    return update.read().select(ID, "predicted_category", "confidence_score", "merged")


def rescore_with_newest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite predictions with those of the latest model and return category transition counts."""
    return count_category_transitions(
        rescore_from_newest(
            create_store_with_history(spark, data_dir), read_scores(spark, data_dir)
        ).read()
    )


def merchant_history_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize unlabelled rows by their merchant's most frequent human label."""
    return merchants.categorize_by_history(read_analytics(spark, data_dir))


def merchant_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled merchant names to their canonical spelling."""
    return merchants.group_spelling_variants(read_analytics(spark, data_dir))


def category_centroid_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unlabelled row the human label with the nearest embedding centroid."""
    return find_closest_centroids(read_analytics(spark, data_dir))


def nearest_labelled_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest labelled neighbours of each unlabelled description by embedding similarity."""
    return find_nearest_labelled(read_analytics(spark, data_dir))


def discover_category_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the unlabelled rows to suggest categories that may be missing from the taxonomy."""
    return cluster_unlabelled(read_analytics(spark, data_dir))
