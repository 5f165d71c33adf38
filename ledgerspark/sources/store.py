"""Storage for all tables, models and logs of one categorization pipeline, under a single root folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerspark import schemas
from ledgerspark.learning.classifier import ModelRegistry
from ledgerspark.operators.reports import REPORT_COLUMNS
from ledgerspark.runtime import use_tuned_settings
from ledgerspark.sources.analytics import AnalyticsTables
from ledgerspark.sources.files import Folder
from ledgerspark.sources.stage_log import StageLog
from ledgerspark.sources.table import KeyedTable, StagingTable, Table, to_sql_literal


class Store:
    """Tables, models and logs under `root`. Staging, analytics and the reporting view are registered in `namespace`."""

    def __init__(self, spark: SparkSession, root: str, namespace: str):
        self.spark = spark
        self.root = Folder(spark, root).full_path()
        self.namespace = namespace
        self.view_name = f"{namespace}.reporting_view"

        staging_name = "raw_transactions"
        self.staging = StagingTable(
            spark,
            self.path(staging_name),
            schemas.ARRIVED_LINES,
            f"{namespace}.{staging_name}",
        )
        self.analytics = AnalyticsTables(spark, self.root, namespace)
        self.transactions, self.vectors = (
            self.analytics.transactions,
            self.analytics.vectors,
        )
        self.seen_files = self.table("seen_files", schemas.SEEN_FILES)
        self.file_verdicts = self.keyed_table(
            "file_verdicts", schemas.FILE_RESULTS, ["file_id"]
        )
        self.malformed_lines = self.keyed_table(
            "malformed_lines", schemas.MALFORMED_LINES, ["file_id", "line_no"]
        )
        self.inserted_batches = self.table("inserted_batches", schemas.INSERTED_BATCHES)
        self.quarantine = self.keyed_table(
            "quarantine", schemas.QUARANTINE, schemas.LINE_KEY
        )
        self.load_verdicts = self.keyed_table(
            "load_verdicts", schemas.LOAD_RESULTS, ["load_id"]
        )
        self.unmatched_feedback = self.keyed_table(
            "unmatched_feedback", schemas.LABEL_FEEDBACK, ["feedback_id"]
        )
        self.conflicting_vectors = self.table(
            "conflicting_vectors", schemas.CONFLICTING_VECTORS
        )
        self.embedding_calls = self.table("embedding_calls", schemas.SERVICE_CALLS)
        self.models = ModelRegistry(spark, self.path("models"))
        self.log = StageLog(spark, self.path("stage_log"))
        self.switch_log = StageLog(spark, self.path("switch_log"))

    def exists(self) -> bool:
        """Return whether anything has been written to the store."""
        return bool(Folder(self.spark, self.root).names())

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def table(self, folder: str, schema: StructType, **table_options) -> Table:
        """Return a table in this store, forwarding `table_options` to `Table`."""
        return Table(self.spark, self.path(folder), schema, **table_options)

    def keyed_table(
        self, folder: str, schema: StructType, keys: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(folder), schema, keys)

    def save(self, folder: str, df: DataFrame) -> DataFrame:
        """Overwrite a derived table with `df` and read it back."""
        table = self.table(folder, df.schema)
        table.replace(df)
        return table.read()

    def create(self) -> None:
        """Create the namespace and its tables if they do not exist. Existing rows are preserved."""
        self.create_namespace()
        self.create_tables()

    def create_namespace(self) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {to_sql_literal(self.root)}"
        )

    def create_tables(self) -> None:
        self.staging.register()
        self.analytics.register()

    def publish_view(self, source: str | None = None) -> None:
        """Create or replace the reporting view, which reflects later changes to `source` (default: transactions)."""
        query = f"SELECT {', '.join(REPORT_COLUMNS)} FROM {source or self.transactions.name}"
        with use_tuned_settings(self.spark):
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.view_name} AS {query}")

    def view(self) -> DataFrame:
        return self.spark.table(self.view_name)
