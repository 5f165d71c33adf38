"""Test how embedding service responses are written to the store. The outage is simulated."""

import numpy as np
import pytest

from ledgerspark.embedding.service import EmbeddingService
from ledgerspark.embedding.trigrams import trigram_vectors
from ledgerspark.jobs.embedding import EmbeddingError, embed_pending
from ledgerspark.schemas import ANALYTICS, VECTOR_SIZE
from tests.support.comparing import values
from tests.support.rows import frame, make_stored_row
from tests.support.sessions import data_files, count_parquet_values


def test_partial_failure_stores_sparse_embeddings_for_correct_texts(spark, store):
    def flaky_embed(texts):
        if texts.batch_no % 3 == 1:
            raise RuntimeError("HTTP 503")
        return trigram_vectors(texts)

    texts = [f"SHOP {n:04d}" for n in range(1_200)]
    store.analytics.append(
        frame(
            spark,
            ANALYTICS,
            [make_stored_row("T", normalized_desc=text) for text in texts],
        )
    )
    with pytest.raises(EmbeddingError, match="HTTP 503"):
        embed_pending(
            store,
            EmbeddingService("flaky", flaky_embed, lanes=1, sleep=lambda seconds: None),
        )

    expected_texts = [text for index, text in enumerate(texts) if index // 15 % 3]
    embedded_rows = values(
        store.analytics.read().where("text_embedding IS NOT NULL"),
        "normalized_desc",
        "text_embedding",
    )
    assert [text for text, _ in embedded_rows] == expected_texts
    assert np.array_equal(
        [vector for _, vector in embedded_rows], trigram_vectors(expected_texts)
    )
    expected_calls = [
        (batch_no, 0 if batch_no % 3 == 1 else 15) for batch_no in range(1, 81)
    ]
    assert (
        values(store.embedding_calls.read(), "batch_no", "rows_filled")
        == expected_calls
    )
    assert (
        count_parquet_values(data_files(store.vectors))
        < len(expected_texts) * VECTOR_SIZE / 10
    )
