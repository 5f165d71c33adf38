"""The analyst-facing reporting view and its aggregate reports."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import reports
from ledgerspark.plans.workspace import create_empty_store
from ledgerspark.schemas import ANALYTICS
from ledgerspark.sources.datasets import read_analytics, table_path
from ledgerspark.sources.files import Folder


def reporting_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the reporting view, where user labels take precedence over predictions."""
    store = create_empty_store(spark)
    export_dir = Folder(spark, table_path(data_dir, "transaction_analytics"))
    store.create_namespace()
    spark.catalog.createTable(
        table := f"{store.namespace}.exported",
        export_dir.full_path(),
        "parquet",
        ANALYTICS,
    )
    store.publish_view(table)
    return store.view()


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the reporting view by final category and category source."""
    return reports.compute_category_totals(read_analytics(spark, data_dir))


def monthly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly amounts per category, with month-over-month change and share of the monthly total."""
    return reports.compute_monthly_trend(read_analytics(spark, data_dir))


def top_merchants_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by total amount in each category."""
    return reports.get_top_merchants(read_analytics(spark, data_dir))


def daily_category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category coverage and labelled, predicted and uncategorized row counts per posting date."""
    return reports.compute_daily_coverage(read_analytics(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the transaction amount for each category."""
    return reports.compute_amount_quantiles(read_analytics(spark, data_dir))
