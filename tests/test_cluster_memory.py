"""Tests for per-task memory usage during vector clustering."""

from pyspark.sql.functions import array_repeat, col, lit

from ledgerspark.functions.arrays import to_matrix
from ledgerspark.learning import clusters
from ledgerspark.runtime import configured
from ledgerspark.schemas import ID, VECTOR_SIZE
from tests.support.comparing import values


def test_clustering_does_not_materialize_full_shard_as_matrix(spark, monkeypatch):
    def to_matrix_with_limit(vectors):
        if len(vectors) > 1_000:
            raise MemoryError(f"{len(vectors)} vectors at once")
        return to_matrix(vectors)

    monkeypatch.setattr(clusters, "to_matrix", to_matrix_with_limit)
    monkeypatch.setattr(clusters, "shard_count", lambda rows: 1)
    df = spark.range(2_400, numPartitions=1).select(
        col("id").cast("string").alias(ID),
        lit("SHOP").alias("normalized_desc"),
        lit(None).cast("string").alias("user_feedback_cat"),
        array_repeat(col("id") % 2 + 1.0, VECTOR_SIZE).alias("text_embedding"),
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"}):
        cluster_sizes_df = (
            clusters.cluster_unlabelled(df, clusters=2)
            .groupBy("cluster", "sq_distance")
            .count()
        )
        assert values(cluster_sizes_df, "sq_distance", "count") == [(0.0, 1_200)] * 2
