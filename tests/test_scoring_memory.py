"""Test a task's peak memory usage when scoring a batch of vectors."""

import numpy as np
from pyspark.sql import functions as F

from ledgerspark.functions.arrays import from_matrix, normalize_rows
from ledgerspark.learning.classifier import Classifier, NetworkSettings
from ledgerspark.learning.network import Network
from ledgerspark.schemas import VECTOR_SIZE
from tests.support.memory import measure_peak_bytes


def test_scoring_does_not_copy_entire_batch(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda return_type: lambda func: func)
    model = Classifier(
        ("a", "b"), Network.random((VECTOR_SIZE, 8, 2), 0), NetworkSettings()
    )
    matrix = np.random.default_rng(0).random((9_500, VECTOR_SIZE))
    vectors = from_matrix(matrix)
    assert (
        measure_peak_bytes(lambda: (model.top(vectors), model.top(vectors[:0])))
        < matrix.nbytes / 2
    )
    expected = model.network.probabilities(normalize_rows(matrix)).max(axis=1)
    assert np.array_equal(model.top(vectors).field("prob").to_numpy(), expected)
