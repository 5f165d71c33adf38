import math

import numpy as np
import pytest

from ledgerspark.functions.arrays import normalize_rows
from ledgerspark.llm import queries
from ledgerspark.llm.grid_join import (
    GridSettings,
    find_candidate_block_pairs,
    build_grid_ordered_blocks,
    find_near_duplicate_vectors,
    fit_principal_axes,
)
from tests.llm.support import (
    brute_force_components,
    sorted_rows,
    sample,
    table,
    with_conflicting_columns,
)
from tests.support.sessions import shuffled_bytes

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_clusters(rows, threshold=0.9):
    def normalize(vector):
        if (
            vector
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        ):
            return np.array(vector) / math.hypot(*vector)
        return np.zeros(0)

    unit_vectors = [normalize(vector) for _, vector in rows]
    return brute_force_components(
        [vec_id for vec_id, _ in rows],
        lambda a, b: len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= threshold,
    )


def edge_case_rows():
    rng = np.random.default_rng(0)
    dense_cluster = rng.normal(size=6) + rng.normal(scale=0.25, size=(300, 6))
    vectors = [
        *rng.normal(size=(350, 6)).tolist(),
        *dense_cluster.tolist(),
        *[dense_cluster[0].tolist()] * 20,
    ]
    vectors += [
        None,
        [],
        [0.0] * 6,
        [0.0] * 6,
        [1.0, None],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    vectors += [
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
        [1.0] * 3_000,
        [2.0] * 3_000,
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    return [*rows, rows[0], (None, vectors[1]), (None, [5.0])]


@pytest.mark.parametrize(
    "settings",
    [GridSettings(), GridSettings(block_vectors=30)],
    ids=["usual", "many_blocks"],
)
def test_links_and_components_match_brute_force(spark, settings):
    rows = edge_case_rows()
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(table(spark, EMBEDDINGS_SCHEMA, rows)), settings
    )
    assert sorted_rows(result_df.collect()) == brute_force_clusters(rows)


def test_query_matches_brute_force_on_sample_data(spark, small_data):
    result_df = queries.embedding_duplicates(spark, small_data)
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    rows = [
        (row["vec_id"], row["embedding"]) for row in sample(small_data, "embeddings")
    ]
    assert sorted_rows(result_df.collect()) == brute_force_clusters(rows)


def test_prunes_most_block_pairs_for_low_rank_data(spark):
    rng = np.random.default_rng(1)
    settings = GridSettings(threshold=0.99, axes=4, block_vectors=20)
    vectors = (rng.normal(size=(2_000, 3)) @ rng.normal(size=(3, 32))).tolist()
    nodes_df = table(
        spark,
        "node long, copies long, vector array<double>",
        ((n, 1, v) for n, v in enumerate(vectors)),
    )
    blocks = build_grid_ordered_blocks(
        nodes_df, fit_principal_axes(nodes_df, settings), settings
    )
    assert find_candidate_block_pairs(blocks, settings).count() < 0.25 * (100 * 101 / 2)


def test_blocks_are_not_shuffled_once_per_candidate_pair(spark):
    vectors = np.random.default_rng(4).normal(size=(3_000, 64))
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    bytes_before = shuffled_bytes(spark)
    assert find_near_duplicate_vectors(
        embeddings_df, GridSettings(block_vectors=100)
    ).where("kept").count() == len(vectors)
    assert vectors.nbytes < shuffled_bytes(spark) - bytes_before < 6 * vectors.nbytes


def test_reduced_vectors_upper_bound_cosine_and_prune_most_unrelated_pairs(spark):
    rng = np.random.default_rng(2)
    unit_vectors = normalize_rows(rng.normal(size=(1_000, 64)))
    axes = fit_principal_axes(
        table(
            spark,
            "vector array<double>",
            [(vector,) for vector in unit_vectors.tolist()],
        ),
        GridSettings(),
    )
    reduced_vectors = axes.outlines(unit_vectors)
    assert (
        reduced_vectors.shape[1] <= 32
        and np.triu(reduced_vectors @ reduced_vectors.T >= 0.9, 1).sum() < 50
    )
    for dim in (5, 64, 100):
        unseen_vectors = normalize_rows(rng.normal(size=(200, dim)))
        assert (
            axes.outlines(unseen_vectors) @ axes.outlines(unseen_vectors).T
            >= unseen_vectors @ unseen_vectors.T - 1e-5
        ).all()


def test_distinguishes_cosines_within_float32_error_of_threshold(spark):
    rng, rows = np.random.default_rng(3), []
    for pair_index in range(200):
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2))).Q.T
        cosine = 0.9 + (1e-11 if pair_index % 2 else -1e-11)
        rows += [
            (2 * pair_index, base.tolist()),
            (
                2 * pair_index + 1,
                (cosine * base + math.sqrt(1 - cosine**2) * orthogonal).tolist(),
            ),
        ]
    result_df = find_near_duplicate_vectors(
        table(spark, EMBEDDINGS_SCHEMA, rows), GridSettings(axes=64)
    )
    assert {row.vec_id: row.n_links for row in result_df.collect()} == {
        vec_id: vec_id // 2 % 2 for vec_id, _ in rows
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(table(spark, EMBEDDINGS_SCHEMA, [])).collect() == []
    )
