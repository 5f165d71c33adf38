"""Approximate nearest-neighbour cosine search between two large sets of named unit vectors (name, features).

As in an inverted file (IVF) index, each candidate is assigned to the cell of its nearest centroid. A query
probes only the cells whose centroids are within a margin of its nearest one, estimated from the data.
The cell count grows with the square root of the candidate count, so the fraction of pairs compared falls.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    explode,
    lit,
    max_by,
    pmod,
    xxhash64,
)

from ledgerspark.functions.arrays import normalize_rows, unpack_vectors
from ledgerspark.learning.shards import shard_count, sharded
from ledgerspark.learning.tiles import (
    MATCH_SCHEMA,
    TILE_SIZE,
    top_k_matches,
    find_matches_within_cells,
    ranked,
)
from ledgerspark.operators.joins import lookup, top_n_per_key
from ledgerspark.runtime import materialize
from ledgerspark.schemas import VECTOR_SIZE

# Size limit checked before the centroids are broadcast. Enough for 500 billion distinct candidates.
CENTROID_BYTES = 2**29

_KMEANS_ITERATIONS = 3
_SIMILARITIES_PER_BATCH = 2**24
_RESCORE_CELL_FACTOR = 10


@dataclass(frozen=True)
class SearchSettings:
    """Approximate search settings. `recall` is the target fraction of results that are true nearest neighbours.

    Every row is included in the search, but two samples tune it: the centroids are fitted on
    `rows_per_centre` candidates each, and an exact search for `trial_queries` queries estimates how many
    cells to probe for the target recall. Each task compares about `tile_size` rows from each side.
    """

    recall: float = 0.97
    rows_per_centre: int = 256
    trial_queries: int = 500
    tile_size: int = TILE_SIZE


def approximate_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the `k` most similar candidate names for each query name, with their `rank`.

    The similarity of a returned pair is always exact: the maximum over all vectors of the two names.
    Both inputs are read several times.
    """
    probes_df, index_df, num_cells = assign_cells(queries, candidates, k, settings)
    matches_df = ranked(
        find_matches_within_cells(probes_df, index_df, k, settings.tile_size), k
    )
    return _rescore_pairs(
        matches_df,
        queries,
        candidates,
        k,
        num_cells * _RESCORE_CELL_FACTOR,
        settings.tile_size,
    )


def assign_cells(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> tuple[DataFrame, DataFrame, int]:
    """Return the queries exploded by probed `cell`, the candidates with their assigned `cell`, and the cell count."""
    num_candidates = candidates.count()
    if not num_candidates:
        return (
            queries.limit(0).withColumn("cell", lit(0)),
            candidates.withColumn("cell", lit(0)),
            1,
        )
    num_cells = math.ceil(math.sqrt(num_candidates / 20))
    if num_cells * VECTOR_SIZE * 4 > CENTROID_BYTES:
        raise ValueError(
            f"The centres for {num_candidates} candidates are too large to broadcast."
        )
    centres = _fit_centroids(
        candidates,
        min(1.0, num_cells * settings.rows_per_centre / num_candidates),
        num_candidates,
        num_cells,
    )
    # Names with identical vectors tie for every query, so only the first k can ever be returned.
    pruned_df = top_n_per_key(candidates, ["features"], ["name"], k).drop("rank")
    index_df = materialize(pruned_df.withColumn("cell", _nearest_cell(centres)))
    # Every query also probes a cell with at least k distinct names, or all cells if there is none.
    name_counts = dict(index_df.groupBy("cell").agg(count_distinct("name")).collect())
    has_k_names = np.array([name_counts.get(cell, 0) >= k for cell in range(num_cells)])
    probed_cells = _cells_to_probe(
        centres,
        _estimate_probe_margin(queries, index_df, centres.value, k, settings),
        has_k_names,
    )
    return (
        materialize(queries.withColumn("cells", probed_cells)).withColumn(
            "cell", explode("cells")
        ),
        index_df,
        num_cells,
    )


def _rescore_pairs(
    matches_df: DataFrame,
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    num_cells: int,
    tile_size: int,
) -> DataFrame:
    """Rescore matched pairs using all their vectors, since the most similar ones may have been in different cells."""
    multi_vector_df = _names_with_multiple_vectors(queries).union(
        _names_with_multiple_vectors(candidates)
    )
    if multi_vector_df.isEmpty():
        return matches_df
    matches_df = materialize(matches_df)
    by_name_df, by_match_df = (
        lookup(matches_df, multi_vector_df.toDF(key), [key], "left_semi")
        for key in ("name", "match")
    )
    pairs_df = materialize(by_name_df.union(by_match_df))
    probes_df = pairs_df.select(
        "name", pmod(xxhash64("match"), lit(num_cells)).alias("cell")
    ).distinct()
    matched_candidates = lookup(
        candidates,
        pairs_df.select(col("match").alias("name")).distinct(),
        ["name"],
        "left_semi",
    )
    index_df = matched_candidates.withColumn(
        "cell", pmod(xxhash64("name"), lit(num_cells))
    )
    rescored_df = find_matches_within_cells(
        lookup(queries, probes_df, ["name"], "inner"), index_df, k, tile_size
    )
    return ranked(matches_df.drop("rank").union(rescored_df), k)


def _names_with_multiple_vectors(df: DataFrame) -> DataFrame:
    return df.groupBy("name").count().where(col("count") > 1).select("name")


def _sample_unit_vectors(df: DataFrame, sample_size: int) -> np.ndarray:
    """Collect up to `sample_size` unit vectors, selected by hash so that the sample is deterministic."""
    sample_df = (
        df.select("features", xxhash64("name", "features").alias("order"))
        .orderBy("order")
        .limit(sample_size)
    )
    return unpack_vectors(
        pa.array([row.features for row in sample_df.collect()], pa.binary())
    )


def _fit_centroids(
    candidates: DataFrame, fraction: float, num_candidates: int, num_cells: int
) -> Broadcast:
    """Run a few spherical k-means iterations. Centroids only route the search, so a `fraction` of the rows suffices."""
    broadcast = candidates.sparkSession.sparkContext.broadcast
    centres = broadcast(_sample_unit_vectors(candidates, num_cells))
    with sharded(
        candidates.select("features").sample(fraction, seed=0),
        shard_count(int(num_candidates * fraction)),
    ) as shards:
        for _ in range(_KMEANS_ITERATIONS):
            sums = shards.total(partial(_sums_by_cell, centres=centres)).reshape(
                num_cells, -1
            )
            # Add a small multiple of the previous centroid so that an empty cluster keeps its position.
            centres = broadcast(
                normalize_rows(sums + 1e-6 * centres.value).astype(np.float32)
            )
    return centres


def _iter_centroid_similarities(
    vectors: np.ndarray, centres: Broadcast
) -> Iterator[np.ndarray]:
    """Yield cosine similarities to all centroids, one batch of vectors at a time."""
    num_batches = math.ceil(len(vectors) * len(centres.value) / _SIMILARITIES_PER_BATCH)
    return (
        batch @ centres.value.T
        for batch in np.array_split(vectors, max(num_batches, 1))
    )


def _nearest_centroid(vectors: np.ndarray, centres: Broadcast) -> np.ndarray:
    return np.concatenate(
        [
            similarities.argmax(axis=1)
            for similarities in _iter_centroid_similarities(vectors, centres)
        ]
    )


def _sums_by_cell(shard: pa.Table, centres: Broadcast) -> np.ndarray:
    vectors = unpack_vectors(shard["features"])
    sums = np.zeros_like(centres.value)
    np.add.at(sums, _nearest_centroid(vectors, centres), vectors)
    return sums


def _nearest_cell(centres: Broadcast) -> Column:
    @arrow_udf("int")
    def nearest_cell(features: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centroid(unpack_vectors(features), centres), pa.int32()
        )

    return nearest_cell("features")


def _estimate_probe_margin(
    queries: DataFrame,
    index_df: DataFrame,
    centres: np.ndarray,
    k: int,
    settings: SearchSettings,
) -> float:
    """Estimate the centroid similarity margin needed for the target recall, using an exact search on sampled queries."""
    query_sample = _sample_unit_vectors(queries, settings.trial_queries)
    if not len(query_sample):
        return 0.0

    def exact_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_indices, candidate_indices, similarities = top_k_matches(
                query_sample, pa.table(batch), k
            )
            fields = [
                query_indices,
                batch["name"].take(candidate_indices),
                similarities,
                batch["cell"].take(candidate_indices),
            ]
            yield pa.record_batch(fields, [*MATCH_SCHEMA.names, "cell"])

    matches_df = index_df.mapInArrow(
        exact_search, "name long, match string, similarity double, cell int"
    )
    ground_truth = (
        ranked(matches_df, k, max_by("cell", "similarity").alias("cell"))
        .select("name", "cell")
        .collect()
    )
    centroid_similarities = query_sample @ centres.T
    margins = [
        centroid_similarities[query].max() - centroid_similarities[query, cell]
        for query, cell in ground_truth
    ]
    return float(np.quantile(margins, settings.recall, method="higher"))


def _cells_to_probe(
    centres: Broadcast, margin: float, has_k_names: np.ndarray
) -> Column:
    def select_cells(similarities: np.ndarray) -> pa.Array:
        thresholds = np.minimum(
            similarities.max(axis=1) - margin,
            similarities.max(axis=1, where=has_k_names, initial=-np.inf),
        )
        probe_mask = similarities >= thresholds[:, None] - 1e-6
        offsets = np.concatenate([[0], np.cumsum(probe_mask.sum(axis=1))])
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.nonzero(probe_mask)[1].astype(np.int32)
        )

    @arrow_udf("array<int>")
    def cells_to_probe(features: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                select_cells(batch)
                for batch in _iter_centroid_similarities(
                    unpack_vectors(features), centres
                )
            ]
        )

    return cells_to_probe("features")
