"""Test the neural network's numerical correctness and distributed training across shards."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerspark.learning import network as arithmetic
from ledgerspark.learning import training
from ledgerspark.learning.classifier import NetworkSettings
from ledgerspark.learning.examples import build_vector_examples
from ledgerspark.learning.network import Network
from ledgerspark.learning.shards import Shards, sharded
from ledgerspark.operators.training_sets import get_trainable_rows
from ledgerspark.schemas import ANALYTICS, VECTOR
from tests.support.rows import axis_vector, evaluate, frame, make_stored_row
from tests.support.sessions import drop_cached_blocks


def examples(spark, label_axis_pairs, num_partitions=3):
    rows = [
        make_stored_row(
            f"T{n}", user_feedback_cat=label, text_embedding=axis_vector(axis)
        )
        for n, (label, axis) in enumerate(label_axis_pairs)
    ]
    return build_vector_examples(
        get_trainable_rows(frame(spark, ANALYTICS, rows).repartition(num_partitions))
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layer_sizes, epsilon = (4, 5, 3, 3), 1e-3
    parameters = rng.normal(0.2, 0.5, len(Network.random(layer_sizes, 0).parameters))
    inputs = rng.normal(size=(6, 4))
    targets = np.arange(6) % 3
    weights = rng.uniform(0.5, 2, 6)

    def compute_loss(params):
        return -np.mean(
            weights
            * np.log(
                Network(layer_sizes, params).probabilities(inputs)[
                    np.arange(6), targets
                ]
            )
        )

    deltas = epsilon * np.eye(len(parameters))
    numerical_grad = [
        (compute_loss(parameters + delta) - compute_loss(parameters - delta))
        / (2 * epsilon)
        for delta in deltas
    ]
    network = Network(layer_sizes, parameters)
    assert network.gradient(inputs, targets, weights, 0.0, rng) == pytest.approx(
        numerical_grad, abs=5e-3
    )
    assert network.gradient(inputs, targets, weights, 0.2, rng) != pytest.approx(
        numerical_grad, abs=5e-3
    )


def test_probabilities_are_independent_of_batch_size():
    network = Network.random((768, 128, 64, 32, 5), 0)
    inputs = np.random.default_rng(0).normal(0, 0.04, (37, 768))
    batch_probs = network.probabilities(inputs)
    assert batch_probs.sum(axis=1) == pytest.approx(1)
    assert np.array_equal(
        batch_probs,
        np.concatenate([network.probabilities(row[None]) for row in inputs]),
    )


def test_tree_aggregation_sums_across_many_shards(spark):
    with sharded(spark.range(30), 40) as shards:
        assert shards.total(
            lambda shard: np.array([len(shard), sum(shard["id"].to_pylist())])
        ).tolist() == [30, 435]


def test_class_weights_favour_minority_class_where_classes_overlap(spark):
    dataset = examples(
        spark, [("Common", 0)] * 400 + [("Common", 1)] * 60 + [("Rare", 1)] * 20
    )
    for balance_classes, expected_label in ((True, "Rare"), (False, "Common")):
        model = training.train(
            dataset, NetworkSettings(balance_classes=balance_classes, max_epochs=3)
        ).model
        predictions = evaluate(
            spark, VECTOR, [axis_vector(0), None, axis_vector(1)], model.top
        )
        assert [prediction and prediction.label for prediction in predictions] == [
            "Common",
            None,
            expected_label,
        ]


def test_model_is_unchanged_by_repartitioning_and_save_load_round_trip(spark, store):
    rows = [(f"C{n % 3}", n % 90) for n in range(300)]
    settings = NetworkSettings(max_epochs=2)
    first, second = (
        training.train(examples(spark, rows, num_partitions), settings).model
        for num_partitions in (1, 7)
    )
    assert [store.models.save(model) for model in (first, second)] == [1, 2]
    loaded = store.models.load()
    assert (loaded.labels, loaded.settings) == (("C0", "C1", "C2"), settings)
    assert loaded.network.sizes == (768, 128, 64, 32, 3)
    assert np.array_equal(loaded.network.parameters, first.network.parameters)


def test_shard_cache_eviction_between_epochs_does_not_change_model(spark, monkeypatch):
    def evict_cache_and_total(shards, measure):
        evictions.append(drop_cached_blocks(spark))
        return original_total(shards, measure)

    dataset = examples(spark, [(f"C{n % 3}", n % 90) for n in range(300)])
    settings = NetworkSettings(max_epochs=2)
    baseline = training.train(dataset, settings).model
    original_total = Shards.total
    evictions = []
    monkeypatch.setattr(Shards, "total", evict_cache_and_total)
    assert np.array_equal(
        training.train(dataset, settings).model.network.parameters,
        baseline.network.parameters,
    )
    assert evictions[-1]


def test_blockwise_scoring_matches_full_batch_probabilities(monkeypatch):
    network = Network.random((8, 4, 50), 0)
    inputs = np.random.default_rng(0).normal(size=(11, 8))
    monkeypatch.setattr(arithmetic, "_SCORES_AT_ONCE", 200)
    blocks = [probs for _, probs in network.probability_blocks(inputs)]
    assert list(map(len, blocks)) == [4, 4, 3]
    assert np.array_equal(np.concatenate(blocks), network.probabilities(inputs))


def test_max_rows_downsamples_only_large_classes_and_reports_full_counts(spark):
    dataset = examples(
        spark,
        [("Common", n % 40) for n in range(3_000)]
        + [("Rare", 40 + n % 2) for n in range(30)],
    )
    sample_by_label = dataset.sample(dataset.census(parts=2), max_rows=330).groupBy(
        "label"
    )
    sample_counts = {
        label: counts
        for label, *counts in sample_by_label.agg(
            F.sum("count"), expr("sum(count * scale)")
        ).collect()
    }
    assert sample_counts == {
        "Common": pytest.approx([300, 3_000], rel=0.2),
        "Rare": [30, 30],
    }
    fit = training.train(dataset, NetworkSettings(max_rows=330, max_epochs=3))
    assert fit.class_rows == {"Common": 3_000, "Rare": 30}
    assert [
        prediction.label
        for prediction in evaluate(
            spark, VECTOR, [axis_vector(0), axis_vector(40)], fit.model.top
        )
    ] == ["Common", "Rare"]
