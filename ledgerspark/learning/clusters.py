"""Cluster unlabelled transactions to find candidate categories missing from the taxonomy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from ledgerspark.functions.arrays import stable_argmax, in_slices, to_matrix
from ledgerspark.functions.rows import is_labelled
from ledgerspark.functions.vectors import is_nonzero_model_input
from ledgerspark.learning.shards import ConvergenceError, Shards, shard_count, sharded
from ledgerspark.schemas import ID, VECTOR_SIZE


def cluster_unlabelled(
    analytics: DataFrame,
    clusters: int = 20,
    unsettled: float = 0.01,
    seed: int = 0,
    max_passes: int = 200,
) -> DataFrame:
    """Return each unlabelled row's `cluster` and its `sq_distance` to the exact mean of that cluster.

    Centroids are initialized with MLlib k-means and refined until at most the fraction `unsettled` of rows
    is closer to another cluster's mean. Raises `ConvergenceError` if that takes more than `max_passes`.
    """
    unlabelled = analytics.where(
        ~is_labelled() & is_nonzero_model_input(col("text_embedding"))
    )
    centres = means = np.zeros((1, VECTOR_SIZE))
    if row_count := unlabelled.count():
        with sharded(
            unlabelled.select("text_embedding"), shard_count(row_count)
        ) as shards:
            features = shards.rows.select(
                array_to_vector("text_embedding").alias("features")
            )
            centres = np.array(
                KMeans(k=clusters, maxIter=10, seed=seed).fit(features).clusterCenters()
            )
            means, _ = _update_centroids(shards, centres, centres)
            for _ in range(max_passes):
                next_means, reassigned_count = _update_centroids(shards, means, centres)
                if reassigned_count <= unsettled * row_count:
                    break
                centres, means = means, next_means
            else:
                raise ConvergenceError(
                    f"The clusters have not settled in {max_passes} passes."
                )

    @arrow_udf("struct<cluster: int, sq_distance: double>")
    @in_slices
    def assign_clusters(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        assignments = _nearest_centroid(matrix, centres)
        distances = np.square(matrix - means[assignments]).sum(axis=1)
        return pa.StructArray.from_arrays(
            [assignments.astype(np.int32), distances], ["cluster", "sq_distance"]
        )

    return unlabelled.withColumn("placed", assign_clusters("text_embedding")).select(
        ID, "normalized_desc", "placed.*"
    )


def _nearest_centroid(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each row's nearest centroid index. Near-ties pick the first, so rounding error cannot split identical rows."""
    return stable_argmax(matrix @ centres.T - np.square(centres).sum(axis=1) / 2)


def _update_centroids(
    shards: Shards, centres: np.ndarray, earlier: np.ndarray
) -> tuple[np.ndarray, int]:
    """Run one k-means iteration. Return the new means and the number of rows reassigned since the `earlier` centroids."""

    def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch["text_embedding"])
        assignments = _nearest_centroid(matrix, centres)
        membership = np.arange(len(centres))[:, None] == assignments
        is_reassigned = assignments != _nearest_centroid(matrix, earlier)
        return np.column_stack(
            [
                membership @ matrix,
                membership.sum(axis=1),
                (membership & is_reassigned).sum(axis=1),
            ]
        )

    totals = shards.streamed_total(compute_partial_sums).reshape(len(centres), -1)
    sums, sizes = totals[:, :-2], totals[:, -2:-1]
    return np.where(sizes > 0, sums / np.maximum(sizes, 1), centres), int(
        totals[:, -1].sum()
    )
