"""Test nearest-neighbour search, centroid matching and clustering against brute-force results."""

from collections import defaultdict
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from ledgerspark.functions.arrays import normalize_rows
from ledgerspark.learning.clusters import cluster_unlabelled
from ledgerspark.learning.search import SearchSettings, assign_cells
from ledgerspark.learning.shards import ConvergenceError
from ledgerspark.learning.similarity import (
    find_closest_centroids,
    find_nearest_labelled,
)
from ledgerspark.plans import predictions
from ledgerspark.schemas import ANALYTICS, ID, VECTOR_SIZE
from ledgerspark.sources.datasets import read_analytics
from tests.support.comparing import collect_records, values
from tests.support.rows import (
    axis_vector,
    frame,
    is_full_and_finite,
    read_rows,
    make_stored_row,
    write_tables,
)


def rows_with_nonzero_embeddings(data):
    rows = read_rows(data, "transaction_analytics")
    return [
        row for row in rows if is_full_and_finite(row) and any(row["text_embedding"])
    ]


def all_similarities(data):
    """Return the maximum cosine similarity between each unlabelled description and each labelled description."""
    rows = [
        row
        for row in rows_with_nonzero_embeddings(data)
        if row["normalized_desc"] is not None
    ]
    texts = [row["normalized_desc"] for row in rows]
    is_labelled = [row["user_feedback_cat"] is not None for row in rows]
    matrix = np.array([row["text_embedding"] for row in rows])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    max_similarities = defaultdict(dict)
    for query_idx in np.flatnonzero(np.logical_not(is_labelled)):
        for text, is_candidate, cosine in zip(
            texts, is_labelled, (matrix @ matrix[query_idx]).tolist()
        ):
            if is_candidate:
                max_similarities[texts[query_idx]][text] = max(
                    cosine, max_similarities[texts[query_idx]].get(text, -1)
                )
    return max_similarities


@pytest.mark.parametrize("data", ["odd", "medium"], indirect=True)
@pytest.mark.parametrize(
    "settings",
    [SearchSettings(), SearchSettings(tile_size=40)],
    ids=["usual", "many_tiles"],
)
def test_neighbour_search_has_exact_similarities_and_high_recall(spark, data, settings):
    expected = all_similarities(data)
    neighbours_by_text = defaultdict(list)
    for row in collect_records(
        find_nearest_labelled(read_analytics(spark, data), settings=settings).orderBy(
            "rank"
        )
    ):
        neighbours_by_text[row["normalized_desc"]].append(row)
    assert neighbours_by_text.keys() == expected.keys()
    hits = []
    for text, rows in neighbours_by_text.items():
        similarities = [row["similarity"] for row in rows]
        assert [row["rank"] for row in rows] == [1, 2, 3, 4, 5]
        assert len({row["neighbour_desc"] for row in rows}) == 5
        assert similarities == sorted(similarities, reverse=True)
        assert similarities == pytest.approx(
            [expected[text][row["neighbour_desc"]] for row in rows], abs=1e-6
        )
        hits += [
            similarity >= sorted(expected[text].values())[-5] - 1e-6
            for similarity in similarities
        ]
    assert fmean(hits) >= 0.9


def test_text_with_multiple_vectors_reports_max_similarity_at_zero_target_recall(
    spark, tmp_path
):
    vectors = np.random.default_rng(0).normal(size=(300, VECTOR_SIZE)).tolist()
    rows = [
        make_stored_row(
            "T",
            normalized_desc=f"SHOP {n % 31}",
            text_embedding=vector,
            user_feedback_cat="" if n % 4 else None,
        )
        for n, vector in enumerate(vectors)
    ]
    expected = all_similarities(write_tables(tmp_path, transaction_analytics=rows))
    neighbours = collect_records(
        find_nearest_labelled(
            frame(spark, ANALYTICS, rows),
            settings=SearchSettings(recall=0.0, tile_size=40),
        )
    )
    assert len(neighbours) == 5 * len(expected)
    for row in neighbours:
        assert row["similarity"] == pytest.approx(
            expected[row["normalized_desc"]][row["neighbour_desc"]], abs=1e-6
        )


@pytest.mark.parametrize("tile_size", [2, 100])
def test_neighbour_search_returns_all_candidates_when_fewer_than_k(spark, tile_size):
    rows = [
        make_stored_row(
            "A", normalized_desc="SHOP", text_embedding=axis_vector(0, 1e200)
        ),
        make_stored_row(
            "B",
            normalized_desc="SHOP",
            text_embedding=axis_vector(0, 1e-200),
            user_feedback_cat="",
        ),
        make_stored_row(
            "C",
            normalized_desc="SHOP",
            text_embedding=axis_vector(1),
            user_feedback_cat="",
        ),
        make_stored_row(
            "D",
            normalized_desc="",
            text_embedding=axis_vector(0, -1.0),
            user_feedback_cat="Food",
        ),
    ]
    neighbours_df = find_nearest_labelled(
        frame(spark, ANALYTICS, rows), settings=SearchSettings(tile_size=tile_size)
    )
    assert values(neighbours_df, "rank", "neighbour_desc", "similarity") == [
        (1, "SHOP", 1),
        (2, "", -1),
    ]


def test_neighbour_search_breaks_ties_by_description(spark):
    tied_rows = [
        make_stored_row(
            "T",
            normalized_desc=f"{n:03d}",
            text_embedding=axis_vector(0),
            user_feedback_cat="",
        )
        for n in range(200)
    ]
    df = frame(
        spark,
        ANALYTICS,
        [*tied_rows, make_stored_row("T", text_embedding=axis_vector(0))],
    )
    neighbours_df = find_nearest_labelled(df, settings=SearchSettings(tile_size=50))
    assert values(neighbours_df, "neighbour_desc") == [
        "000",
        "001",
        "002",
        "003",
        "004",
    ]


def test_candidate_pair_fraction_decreases_as_data_grows(spark):
    rng = np.random.default_rng(0)
    basis = rng.normal(size=(6, VECTOR_SIZE))

    def make_unit_vectors_df(size):
        unit_vectors = normalize_rows(rng.normal(size=(size, 6)) @ basis).astype(
            np.float32
        )
        return spark.createDataFrame(
            pa.table(
                {"name": map(str, range(size)), "features": map(bytes, unit_vectors)}
            )
        )

    def compute_pair_fraction(size):
        queries_df, candidates_df, _ = assign_cells(
            make_unit_vectors_df(200), make_unit_vectors_df(size), 5
        )
        return queries_df.select("cell").join(
            candidates_df.select("cell"), "cell"
        ).count() / (200 * size)

    assert compute_pair_fraction(8_000) < 0.4 * compute_pair_fraction(250)


def test_clustering_raises_when_not_converged(spark, odd_data):
    with pytest.raises(ConvergenceError):
        cluster_unlabelled(
            read_analytics(spark, odd_data), unsettled=-1.0, max_passes=1
        )


def test_multi_pass_centroid_search_matches_single_pass(spark, odd_data):
    analytics_df = read_analytics(spark, odd_data)
    single_pass, multi_pass = (
        values(
            find_closest_centroids(analytics_df, max_centroids),
            ID,
            "category",
            "similarity",
        )
        for max_centroids in (1_000, 2)
    )
    assert [row[:2] for row in multi_pass] == [row[:2] for row in single_pass]
    assert [row[2] for row in multi_pass] == pytest.approx(
        [row[2] for row in single_pass], abs=1e-12
    )


@pytest.mark.parametrize("data", ["odd", "medium"], indirect=True)
def test_clustering_converges_and_reports_distances_to_exact_centroids(
    spark, data, tmp_path
):
    history = [
        row | {ID: f"{n:06d}"}
        for n, row in enumerate(read_rows(data, "transaction_analytics"))
    ]
    unique_id_data = write_tables(tmp_path, transaction_analytics=history)
    expected = [
        row
        for row in rows_with_nonzero_embeddings(unique_id_data)
        if row["user_feedback_cat"] is None
    ]
    rows = collect_records(
        predictions.discover_category_candidates(spark, unique_id_data).orderBy(ID)
    )
    assert [row[ID] for row in rows] == [row[ID] for row in expected]

    matrix = np.array([row["text_embedding"] for row in expected])
    clusters = np.array([row["cluster"] for row in rows])
    distances = {
        c: np.square(matrix - matrix[clusters == c].mean(axis=0)).sum(axis=1)
        for c in set(clusters)
    }
    assigned_distances = np.array(
        [distances[cluster][index] for index, cluster in enumerate(clusters)]
    )
    assert set(clusters) <= set(range(20))
    assert [row["sq_distance"] for row in rows] == pytest.approx(assigned_distances)
    assert len(np.unique(np.column_stack([matrix, clusters]), axis=0)) == len(
        np.unique(matrix, axis=0)
    )
    assert (
        np.mean(assigned_distances <= np.min(list(distances.values()), axis=0) + 1e-9)
        >= 0.98
    )
    assert (
        assigned_distances.sum() <= 0.8 * np.square(matrix - matrix.mean(axis=0)).sum()
    )
