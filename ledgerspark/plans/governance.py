"""Category governance through a published taxonomy, so categories can change without a code release."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.jobs.merging import migrate_to_taxonomy
from ledgerspark.operators import taxonomy
from ledgerspark.plans.workspace import create_store_with_history
from ledgerspark.schemas import ID
from ledgerspark.sources.datasets import read_analytics, read_table
from ledgerspark.sources.taxonomy import all_terms, current_terms


def taxonomy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate all published taxonomy documents as category and term rows."""
    return all_terms(_read_taxonomy_versions(spark, data_dir))


def taxonomy_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored names are missing from the current taxonomy and which categories are unused."""
    return taxonomy.check_conformance(
        read_analytics(spark, data_dir),
        current_terms(_read_taxonomy_versions(spark, data_dir)),
    )


def taxonomy_alias_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map legacy label names and spelling variants to current categories."""
    return taxonomy.resolve_labels(
        read_analytics(spark, data_dir),
        current_terms(_read_taxonomy_versions(spark, data_dir)),
    )


def taxonomy_migrate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the analytics table to the current taxonomy, clearing predictions of retired categories for rescoring."""
    migrated = migrate_to_taxonomy(
        create_store_with_history(spark, data_dir),
        _read_taxonomy_versions(spark, data_dir),
    ).read()
    return migrated.select(
        ID,
        "user_feedback_cat",
        "predicted_category",
        "confidence_score",
        "prediction_cleared",
    )


def taxonomy_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each taxonomy version changed and how many stored rows are affected."""
    return taxonomy.compute_change_impact(
        read_analytics(spark, data_dir), _read_taxonomy_versions(spark, data_dir)
    )


def taxonomy_term_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign categories to uncategorized rows by matching taxonomy terms in their descriptions."""
    return taxonomy.categorize_by_terms(
        read_analytics(spark, data_dir),
        current_terms(_read_taxonomy_versions(spark, data_dir)),
    )


def _read_taxonomy_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxonomy_versions")
