"""Tests for the offline embedder's overhead on small batches."""

import hashlib
from unittest.mock import Mock

import numpy as np

from ledgerspark.embedding.trigrams import trigram_vectors


def test_trigram_hashes_are_cached_across_batches(monkeypatch):
    texts = [f"CORNER SHOP {n}" for n in range(30)]
    expected_vectors = trigram_vectors(texts)
    monkeypatch.setattr(hashlib, "md5", md5_spy := Mock(wraps=hashlib.md5))
    batched_vectors = np.concatenate(
        [trigram_vectors(texts[:15]), trigram_vectors(texts[15:])]
    )
    assert np.array_equal(batched_vectors, expected_vectors) and md5_spy.call_count == 0
