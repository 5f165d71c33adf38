"""Tests that sparse vectors are stored without zeros and round-trip losslessly. All vectors are synthetic."""

import numpy as np

from ledgerspark.functions.arrays import compacted, to_matrix
from ledgerspark.jobs.embedding import embed_pending
from ledgerspark.schemas import ANALYTICS, ID, VECTOR_SIZE
from tests.support.comparing import values
from tests.support.rows import axis_vector, frame, make_stored_row
from tests.support.sessions import data_files, count_parquet_values

MATRIX = np.array(
    [
        axis_vector(0),
        np.arange(VECTOR_SIZE) / 7,
        np.zeros(VECTOR_SIZE),
        axis_vector(5, -0.0),
        np.sum(
            [
                axis_vector(3, 0.1),
                axis_vector(4, -2.5),
                axis_vector(VECTOR_SIZE - 1, 1e-300),
            ],
            axis=0,
        ),
    ]
)


def test_compacted_vector_slices_round_trip_exactly():
    for start in range(len(MATRIX)):
        for stop in range(start, len(MATRIX) + 1):
            assert (
                to_matrix(compacted(MATRIX)[start:stop]).tobytes()
                == MATRIX[start:stop].tobytes()
            )


def test_stored_vectors_are_read_back_as_dense_vectors(spark, store):
    matrix = MATRIX
    store.create()
    store.analytics.append(
        frame(
            spark,
            ANALYTICS,
            [make_stored_row(key, normalized_desc=key) for key in "01234"],
        )
    )
    embed_pending(store, lambda texts: matrix[list(map(int, texts))])
    for stored_df in (store.analytics.read(), spark.table(store.analytics.name)):
        vectors = [row.text_embedding for row in stored_df.orderBy(ID).collect()]
        assert np.array(vectors).tobytes() == MATRIX.tobytes()
    statuses = values(
        store.transactions.read().select(ID, "vector.health"), ID, "health"
    )
    assert [status for _, status in statuses] == ["ok", "ok", "zero", "zero", "ok"]


def test_trigram_vectors_are_stored_without_zeros(spark, store):
    store.analytics.append(
        frame(
            spark,
            ANALYTICS,
            [make_stored_row("T", normalized_desc=f"SHOP {n}") for n in range(50)],
        )
    )
    embed_pending(store)
    assert 0 < count_parquet_values(data_files(store.vectors)) < 50 * VECTOR_SIZE / 10
