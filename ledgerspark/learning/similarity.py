"""Category suggestions based on embedding similarity, without a trained model."""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from ledgerspark.functions.arrays import (
    stable_argmax,
    pack_unit_vector,
    to_matrix,
    normalize_rows,
)
from ledgerspark.functions.rows import is_labelled
from ledgerspark.functions.vectors import is_nonzero_model_input, is_zero
from ledgerspark.learning.search import SearchSettings, approximate_search
from ledgerspark.runtime import materialize
from ledgerspark.schemas import ID

# 6 MB of centroids.
CENTROIDS_PER_PASS = 1_000

_CLOSEST_CENTROID_SCHEMA = "struct<category: string, similarity: double>"


def find_nearest_labelled(
    analytics_df: DataFrame, k: int = 5, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find the `k` nearest labelled descriptions for each unlabelled description, by embedding similarity."""
    vector = col("text_embedding")
    vectors_df = materialize(
        analytics_df.where(
            col("normalized_desc").isNotNull() & is_nonzero_model_input(vector)
        )
        .select(
            col("normalized_desc").alias("name"),
            pack_unit_vector(vector).alias("features"),
            is_labelled().alias("labelled"),
        )
        .distinct()
    )
    queries, candidates = (
        vectors_df.where(condition).drop("labelled")
        for condition in ("NOT labelled", "labelled")
    )
    return approximate_search(queries, candidates, k, settings).select(
        col("name").alias("normalized_desc"),
        "rank",
        col("match").alias("neighbour_desc"),
        "similarity",
    )


def compute_label_centroids(analytics_df: DataFrame) -> DataFrame:
    """Return the mean vector of each user-assigned label as (category, centroid), excluding all-zero centroids.

    Values are partially aggregated by label and position before the shuffle, so large classes do not cause skew.
    """
    vector = col("text_embedding")
    exploded_df = analytics_df.where(
        is_labelled() & is_nonzero_model_input(vector)
    ).select(
        col("user_feedback_cat").alias("category"),
        posexplode(vector).alias("position", "value"),
    )
    means_df = exploded_df.groupBy("category", "position").agg(
        avg("value").alias("mean")
    )
    centroid = sort_array(collect_list(struct("position", "mean")))["mean"]
    return (
        means_df.groupBy("category")
        .agg(centroid.alias("centroid"))
        .where(~is_zero(col("centroid")))
    )


def find_closest_centroids(
    analytics_df: DataFrame, centroids_per_pass: int = CENTROIDS_PER_PASS
) -> DataFrame:
    """Return the `category` whose centroid has the highest cosine `similarity` to each unlabelled row.

    Each pass sends `centroids_per_pass` centroids to the executors and updates every row's best match.
    """
    vector = col("text_embedding")
    unlabelled_df = analytics_df.where(~is_labelled() & is_nonzero_model_input(vector))
    result_df = unlabelled_df.select(
        ID, vector, lit(None).cast(_CLOSEST_CENTROID_SCHEMA).alias("closest")
    )
    centroids = (
        compute_label_centroids(analytics_df).orderBy("category").toLocalIterator()
    )
    while batch := list(islice(centroids, centroids_per_pass)):
        keep_current = col("closest.similarity") >= col("rival.similarity") - 1e-12
        best_match = when(keep_current, col("closest")).otherwise(col("rival"))
        result_df = (
            result_df.withColumn("rival", _closest_centroid(vector, batch))
            .withColumn("closest", best_match)
            .drop("rival")
        )
        if len(batch) == centroids_per_pass:
            result_df = materialize(result_df)
    return result_df.select(ID, "closest.*")


def _closest_centroid(vector: Column, centroids: list) -> Column:
    categories = [row.category for row in centroids]
    unit_centroids = normalize_rows(np.array([row.centroid for row in centroids]))

    @arrow_udf(_CLOSEST_CENTROID_SCHEMA)
    def find_closest(vectors: pa.Array) -> pa.Array:
        similarities = normalize_rows(to_matrix(vectors)) @ unit_centroids.T
        fields = [
            pa.array(categories).take(stable_argmax(similarities)),
            similarities.max(axis=1),
        ]
        return pa.StructArray.from_arrays(fields, ["category", "similarity"])

    return find_closest(vector)
