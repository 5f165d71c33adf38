"""Exact cosine search among rows (name, features, cell) in the same cell, tiled to bound the task size.

A name may have several vectors, in which case the most similar one is used. Each task computes cosine
similarities by matrix multiplication and emits only the top k matches for each query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ledgerspark.functions.arrays import unpack_vectors
from ledgerspark.operators.joins import lookup, top_n_per_key
from ledgerspark.runtime import materialize, spread
from ledgerspark.schemas import DOUBLE, TEXT, columns

MATCH_SCHEMA = columns(name=TEXT, match=TEXT, similarity=DOUBLE)

TILE_SIZE = 4_000

_QUERY_BATCH_SIZE = 512
_TILE_KEY = ("cell", "query_tile", "candidate_tile")


def find_matches_within_cells(
    queries: DataFrame, candidates: DataFrame, k: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return `MATCH_SCHEMA` rows that include each query name's top `k` candidate names in its cells; see `ranked`.

    Large cells are split into tiles on both sides, so no task holds much more than `tile_size` rows of either.
    """
    cells_df = queries.selectExpr("cell", "true AS asks").union(
        candidates.selectExpr("cell", "false")
    )
    tile_counts_df = materialize(
        cells_df.groupBy("cell").agg(
            (floor(count_if("asks") / tile_size) + 1).alias("query_tiles"),
            (floor(count_if(~col("asks")) / tile_size) + 1).alias("candidate_tiles"),
        )
    )
    queries, candidates = (
        lookup(df, tile_counts_df, ["cell"], "inner") for df in (queries, candidates)
    )
    return _search_tiles(queries, candidates, k)


def ranked(matches_df: DataFrame, k: int, *extra_aggs: Column) -> DataFrame:
    """Return the top `k` matches for each name with their `rank`. Pairs are deduplicated by maximum similarity."""
    pairs_df = matches_df.groupBy("name", "match").agg(
        F.max("similarity").alias("similarity"), *extra_aggs
    )
    return top_n_per_key(pairs_df, ["name"], [desc("similarity"), "match"], k)


def top_k_matches(
    queries: np.ndarray, candidates: pa.Table, k: int
) -> tuple[np.ndarray, ...]:
    """Return (query index, candidate index, similarity) for each query's top `k` distinct names, breaking ties by name."""
    name_order = pc.sort_indices(candidates["name"]).to_numpy()
    names = candidates["name"].take(name_order).combine_chunks().dictionary_encode()
    vectors = unpack_vectors(candidates["features"])[name_order].astype(np.float64)
    name_ids = names.indices.to_numpy()
    results = [(np.zeros(0, int), name_order[:0], np.zeros(0))]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        similarities = np.round(
            queries[start : start + _QUERY_BATCH_SIZE] @ vectors.T, 12
        )
        row_indices = np.arange(len(similarities))
        for _ in range(min(k, len(names.dictionary))):
            best_indices = similarities.argmax(axis=1)
            results.append(
                (
                    start + row_indices,
                    name_order[best_indices],
                    similarities[row_indices, best_indices].clip(-1, 1),
                )
            )
            similarities[name_ids[best_indices, None] == name_ids] = -np.inf
    return tuple(np.concatenate(chunks) for chunks in zip(*results))


def _search_tiles(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    def search_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        query_indices, candidate_indices, similarities = top_k_matches(
            unpack_vectors(query_tile["features"]), candidate_tile, k
        )
        return pa.table(
            [
                query_tile["name"].take(query_indices),
                candidate_tile["name"].take(candidate_indices),
                similarities,
            ],
            MATCH_SCHEMA.names,
        )

    query_groups = _group_by_tile(queries, "query", "candidate")
    candidate_groups = _group_by_tile(candidates, "candidate", "query")
    return query_groups.cogroup(candidate_groups).applyInArrow(
        search_tile, MATCH_SCHEMA
    )


def _group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
    """Hash each row to one tile on its own side, and replicate it across all tiles of the other side."""
    tile_cols = {
        f"{side}_tile": pmod(xxhash64("name", "features"), col(f"{side}_tiles")),
        f"{other_side}_tile": explode(sequence(lit(0), col(f"{other_side}_tiles") - 1)),
    }
    tiled_df = df.withColumns(tile_cols)
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    aliased_df = tiled_df.select(
        *[col(name).alias(name) for name in (*_TILE_KEY, "name", "features")]
    )
    return spread(aliased_df, *_TILE_KEY).groupBy(*_TILE_KEY)
