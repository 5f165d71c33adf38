"""Readers for a data directory of exported `<name>.parquet` tables, used by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark import schemas

SCHEMAS = {
    "raw_transactions": schemas.STAGING,
    "transaction_analytics": schemas.ANALYTICS,
    "landing_files": schemas.LANDING_FILES,
    "temp_embeddings": schemas.VECTOR_BATCH,
    "class_scores": schemas.CLASS_SCORES,
    "label_feedback": schemas.LABEL_FEEDBACK,
    "taxonomy_versions": schemas.TAXONOMY_VERSIONS,
    "stage_log": schemas.STAGE_LOG,
    "embedding_calls": schemas.EMBEDDING_CALLS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_transactions")


def read_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_analytics")


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_scores")


def read_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_feedback")
