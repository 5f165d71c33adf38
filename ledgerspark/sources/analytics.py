"""The analytics table, stored as narrow, mutable transactions and wide, immutable vectors.

A vector takes 6 KB, while the rest of a row takes about 100 bytes. Each transaction therefore stores
only a `vector` pointer, so updating labels, predictions or even vectors rewrites only the narrow
table. Rows with the same text share one stored vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ledgerspark import schemas
from ledgerspark.functions.compact import FULL_VECTOR_SQL, full_vector
from ledgerspark.functions.pointers import (
    MODEL_INPUT_STATES,
    IMPORTED,
    POINTER_KEY,
    vector_pointer,
)
from ledgerspark.functions.vectors import content_hash, health
from ledgerspark.operators.joins import prefilter_by_keys, salted_lookup
from ledgerspark.runtime import use_tuned_settings
from ledgerspark.sources.table import BatchTable, Table


class AnalyticsTables:
    """The transaction and vector tables under `root`, and the view `name` that joins them into `ANALYTICS` rows."""

    def __init__(self, spark: SparkSession, root: str, namespace: str):
        self.name = f"{namespace}.transaction_analytics"
        self.transactions = Table(
            spark,
            f"{root}/transactions",
            schemas.TRANSACTIONS,
            partition_by=["posting_date"],
            cluster_by=["user_feedback_cat", "transaction_amount"],
            required=[
                "transaction_id",
                "posting_date",
                "transaction_amount",
                "ingestion_timestamp",
            ],
            name=f"{namespace}.transactions",
        )
        self.vectors = BatchTable(
            spark, f"{root}/vectors", schemas.VECTORS, f"{namespace}.vectors"
        )

    def register(self) -> None:
        self.transactions.register()
        self.vectors.register()
        vector_expr = f"{FULL_VECTOR_SQL} AS text_embedding"
        select_exprs = (
            vector_expr if name == "text_embedding" else f"t.{name}"
            for name in schemas.ANALYTICS.names
        )
        join_condition = " AND ".join(
            f"t.vector.{name} = v.{name}" for name in POINTER_KEY
        )
        with use_tuned_settings(self.vectors.spark):
            self.vectors.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.name} AS SELECT /*+ MERGE(v) */ {', '.join(select_exprs)} "
                f"FROM {self.transactions.name} t LEFT JOIN {self.vectors.name} v ON {join_condition}"
            )

    def read(self) -> DataFrame:
        """Read all `ANALYTICS` columns. Read `transactions` instead if vectors are not needed."""
        df = self.measured(
            self.transactions.read(), text_embedding=col("text_embedding")
        )
        return df.select(*schemas.ANALYTICS.names)

    def append(self, df: DataFrame) -> int:
        """Append rows that have all `ANALYTICS` columns and return the number written."""
        return self.transactions.append(self.with_pointers(df))

    def start_from(self, history_df: DataFrame) -> None:
        """Atomically seed the table with historical rows, unless it has already been written to."""
        if not self.transactions.is_written():
            self.transactions.replace(self.with_pointers(history_df))

    def with_pointers(self, df: DataFrame) -> DataFrame:
        """Store each distinct `text_embedding` and return `df` with that column replaced by a `vector` pointer."""
        vector = col("text_embedding")
        keyed_df = df.withColumn("vector_key", content_hash(vector))
        batch_no = self.vectors.last_batch() + 1
        metadata = {
            "batch_no": lit(batch_no).cast("long"),
            "health": health(vector),
            "embedder": lit(IMPORTED),
        }
        # Deduplicate on the hash: sorting by one key is much cheaper than grouping by 768 values.
        distinct_df = (
            keyed_df.where(vector.isNotNull())
            .select("vector_key", vector)
            .dropDuplicates(["vector_key"])
        )
        self.vectors.append(distinct_df.withColumns(metadata))
        result_df = keyed_df.withColumns(metadata).withColumn(
            "vector", when(vector.isNotNull(), vector_pointer())
        )
        return result_df.drop(vector, "vector_key", *metadata)

    def model_inputs(self, keys_df: DataFrame) -> DataFrame:
        """Read model-ready compact vectors, prefiltered by `POINTER_KEY`. The result may include extra keys."""
        (min_batch_no,) = keys_df.agg(F.min("batch_no")).first()
        recent_df = self.vectors.read_from(
            min_batch_no or self.vectors.last_batch() + 1
        )
        return prefilter_by_keys(
            recent_df.where(col("health").isin(*MODEL_INPUT_STATES)),
            keys_df,
            POINTER_KEY,
        )

    def measured(self, df: DataFrame, **metrics: Column) -> DataFrame:
        """Add `metrics` computed from `text_embedding` before the join. Rows without an embedding get nulls."""
        vectors_df = self.vectors.read().withColumn("text_embedding", full_vector())
        metrics_df = vectors_df.select(
            *POINTER_KEY, *(expr.alias(name) for name, expr in metrics.items())
        )
        keyed_df = df.withColumns({name: col("vector")[name] for name in POINTER_KEY})
        # Force a sort-merge join: vectors compress so well that Spark might broadcast them based on on-disk size.
        return salted_lookup(keyed_df, metrics_df, POINTER_KEY, strategy="merge").drop(
            *POINTER_KEY
        )
