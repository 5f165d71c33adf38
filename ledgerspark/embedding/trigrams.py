"""Offline embedder that hashes character trigrams into buckets and L2-normalizes the counts.

It needs no external service, is deterministic, and gives misspellings of a merchant name similar vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    get,
    inline_outer,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
)

from ledgerspark.functions.text import stable_bucket
from ledgerspark.runtime import spread
from ledgerspark.schemas import VECTOR_SIZE

_BITS_PER_CODE_POINT = 21

# The same trigrams recur across small batches. A full cache uses about 10 MB.
_TRIGRAM_CACHE_SIZE = 2**16


def compute_trigram_weights(analytics_df: DataFrame) -> DataFrame:
    """Return the non-zero entries (normalized_desc, bucket, n, weight) of each distinct description's vector.

    Buckets are sorted and counted within each row, so only the texts are shuffled.
    """
    texts_df = spread(
        analytics_df.select("normalized_desc")
        .where(length("normalized_desc") >= 3)
        .distinct()
    )
    chars = col("chars")
    buckets = col("buckets")
    bounds = col("bounds")
    column_exprs = {
        "chars": split("normalized_desc", ""),
        "buckets": sort_array(
            transform(
                sequence(lit(0), size(chars) - 3),
                lambda i: stable_bucket(
                    concat(chars[i], chars[i + 1], chars[i + 2]), VECTOR_SIZE
                ),
            )
        ),
        "bounds": F.filter(
            sequence(lit(0), size(buckets)),
            lambda i: ~get(buckets, i).eqNullSafe(get(buckets, i - 1)),
        ),
        "cells": transform(
            F.slice(bounds, 1, size(bounds) - 1),
            lambda start, i: struct(
                buckets[start].alias("bucket"),
                (bounds[i + 1] - start).cast("long").alias("n"),
            ),
        ),
        "length": sqrt(
            aggregate("cells", lit(0.0), lambda acc, entry: acc + entry.n * entry.n)
        ),
    }
    for name, expr in column_exprs.items():
        texts_df = texts_df.withColumn(name, expr)
    entries_df = texts_df.select("normalized_desc", "length", inline_outer("cells"))
    return entries_df.select(
        "normalized_desc", "bucket", "n", (col("n") / col("length")).alias("weight")
    )


def trigram_vectors(texts: Sequence[str]) -> np.ndarray:
    """Compute dense trigram vectors for one batch within a task. Texts under three characters get zero vectors."""
    joined = "".join(texts)
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
    text_indices = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_codes = sum(
        code_points[starts + offset] << (offset * _BITS_PER_CODE_POINT)
        for offset in range(3)
    )
    _, first_indices, inverse = np.unique(
        trigram_codes, return_index=True, return_inverse=True
    )
    buckets = np.array(
        [_bucket(joined[i : i + 3]) for i in starts[first_indices].tolist()],
        dtype=np.int64,
    )
    flat_indices, counts = np.unique(
        text_indices[starts] * VECTOR_SIZE + buckets[inverse], return_counts=True
    )
    row_indices = flat_indices // VECTOR_SIZE
    vectors = np.zeros((len(texts), VECTOR_SIZE))
    vectors.flat[flat_indices] = (
        counts / np.sqrt(np.bincount(row_indices, counts**2))[row_indices]
    )
    return vectors


@lru_cache(_TRIGRAM_CACHE_SIZE)
def _bucket(trigram: str) -> int:
    return (
        int(hashlib.md5(trigram.encode(), usedforsecurity=False).hexdigest()[:8], 16)
        % VECTOR_SIZE
    )
