"""The common embedder interface: a callable that maps a list of texts to one vector per text."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ledgerspark.embedding.trigrams import trigram_vectors
from ledgerspark.functions.arrays import compacted, from_matrix
from ledgerspark.schemas import COMPACT_VECTOR, VECTOR, VECTOR_SIZE

RawEmbeddings = Sequence[Sequence[float] | None] | np.ndarray
Embedder = Callable[[list[str]], RawEmbeddings]


def get_embedder_name(embedder: object) -> str:
    """Return the name stored with the embedder's vectors: its `name`, or else its function or class name."""
    return getattr(embedder, "name", None) or getattr(
        embedder, "__name__", type(embedder).__name__
    )


def validate_embeddings(
    embeddings: RawEmbeddings, expected_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Validate embeddings and return them as a matrix, with a mask of the null or empty rows filled with zeros."""
    if len(embeddings) != expected_count:
        raise ValueError(
            f"The embedder returned {len(embeddings)} vectors for {expected_count} texts."
        )
    sizes = np.array(
        [0 if embedding is None else len(embedding) for embedding in embeddings],
        dtype=int,
    )
    if invalid_sizes := set(sizes.tolist()) - {0, VECTOR_SIZE}:
        raise ValueError(
            f"The embedder returned a vector of {min(invalid_sizes)} values instead of {VECTOR_SIZE}."
        )
    is_fallback = sizes == 0
    if is_fallback.any():
        embeddings = [
            np.zeros(VECTOR_SIZE) if empty else embedding
            for embedding, empty in zip(embeddings, is_fallback)
        ]
    vectors = np.asarray(embeddings, dtype=np.float64).reshape(
        expected_count, VECTOR_SIZE
    )
    if not np.isfinite(vectors).all():
        raise ValueError("The embedder returned a value that is missing or not finite.")
    return vectors, is_fallback


def embed_column(
    text: Column, embedder: Embedder = trigram_vectors, compact: bool = False
) -> Column:
    """Embed the text as a dense vector or `COMPACT_VECTOR` without a shuffle. Null input returns null."""

    @arrow_udf(COMPACT_VECTOR if compact else VECTOR)
    def embed(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        distinct_texts = encoded.dictionary.to_pylist()
        vectors, _ = validate_embeddings(
            embedder(distinct_texts) if distinct_texts else [], len(distinct_texts)
        )
        return (compacted if compact else from_matrix)(vectors).take(encoded.indices)

    return embed(text)
