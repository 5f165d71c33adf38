"""NumPy implementation of a feed-forward classifier that operates on one batch or shard of rows.

MLlib's perceptron supports neither dropout nor sample weights, and the category classifier needs both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_LEAST_STEPS = 60
_SMALLEST_BATCH = 64
_LARGEST_BATCH = 256
_SCORES_AT_ONCE = 2**22
_ROWS_AT_ONCE = 1_000
_ADAM_DECAYS = (0.9, 0.99)

# Quantization step. Dot products of quantized values are exact in double precision, in any summation order.
_GRID = 2.0**-20


@dataclass(frozen=True)
class Network:
    """A ReLU network with the given layer `sizes` and a softmax output. Weights and biases share one flat array."""

    sizes: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def random(cls, sizes: tuple[int, ...], seed: int) -> Network:
        network = cls(
            sizes,
            np.zeros(
                sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(sizes)),
                np.float32,
            ),
        )
        rng = np.random.default_rng(seed)
        for weights, _ in network.layers():
            weights[:] = rng.normal(0, math.sqrt(2 / len(weights)), weights.shape)
        return network

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's (weights, biases) as views of `parameters`."""
        end_offsets = np.cumsum(
            [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(self.sizes)]
        )
        blocks = (
            chunk.reshape(-1, width)
            for chunk, width in zip(
                np.split(self.parameters, end_offsets), self.sizes[1:]
            )
        )
        return [(block[:-1], block[-1]) for block in blocks]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each row, without dropout.

        Values are quantized so that a row's result does not depend on how the input is batched.
        """
        activations = inputs
        for weights, biases in self.layers():
            scores = _quantize(activations) @ _quantize(weights) + _quantize(biases)
            activations = np.maximum(scores, 0)
        return _softmax(scores)

    def probability_blocks(
        self, inputs: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (row slice, probabilities) in batches, bounding memory regardless of the row or class count."""
        batch_size = min(max(_SCORES_AT_ONCE // self.sizes[-1], 1), _ROWS_AT_ONCE)
        for start in range(0, max(len(inputs), 1), batch_size):
            yield slice(start, start + batch_size), self.probabilities(
                inputs[start : start + batch_size]
            )

    def gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        sample_weights: np.ndarray,
        dropout: float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Compute the gradient of the weighted mean log loss, dropping hidden units at the `dropout` rate."""
        layers = self.layers()
        activations = [inputs]
        for weights, biases in layers[:-1]:
            hidden = np.maximum(activations[-1] @ weights + biases, 0)
            activations.append(
                hidden
                * (rng.random(hidden.shape, np.float32) >= dropout)
                / (1 - dropout)
            )
        error = _softmax(activations[-1] @ layers[-1][0] + layers[-1][1])
        error[np.arange(len(targets)), targets] -= 1
        error *= sample_weights[:, None] / len(targets)
        grads = []
        for layer_idx in reversed(range(len(layers))):
            grads += [error.sum(axis=0), (activations[layer_idx].T @ error).ravel()]
            if layer_idx:
                error = (
                    error
                    @ layers[layer_idx][0].T
                    * (activations[layer_idx] > 0)
                    / (1 - dropout)
                )
        return np.concatenate(grads[::-1])

    def trained(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        sample_weights: np.ndarray,
        dropout: float,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> Network:
        """Return a copy of the network trained with Adam for at least one pass over the rows with positive weight.

        High-weight rows are repeated with their weight split across the copies, so that none dominates a single step.
        """
        active_indices = np.flatnonzero(sample_weights > 0)
        targets = targets[active_indices]
        sample_weights = sample_weights[active_indices]
        repeats = np.ceil(sample_weights / sample_weights.mean()).astype(int)
        scaled_weights = (
            sample_weights / repeats * (repeats.sum() / sample_weights.sum())
        )
        network = Network(self.sizes, self.parameters.copy())
        first_moment = np.zeros_like(self.parameters)
        second_moment = np.zeros_like(self.parameters)
        beta1, beta2 = _ADAM_DECAYS
        for step, batch in enumerate(
            _iter_minibatches(np.repeat(np.arange(len(active_indices)), repeats), rng),
            1,
        ):
            grad = network.gradient(
                inputs[active_indices[batch]],
                targets[batch],
                scaled_weights[batch],
                dropout,
                rng,
            )
            first_moment += (1 - beta1) * (grad - first_moment)
            second_moment += (1 - beta2) * (grad * grad - second_moment)
            step_size = learning_rate * math.sqrt(1 - beta2**step) / (1 - beta1**step)
            network.parameters[:] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
            )
        return network


def _iter_minibatches(
    rows: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    num_passes = math.ceil(_LEAST_STEPS * min(_SMALLEST_BATCH, len(rows)) / len(rows))
    shuffled_rows = np.concatenate([rng.permutation(rows) for _ in range(num_passes)])
    yield from np.array_split(
        shuffled_rows, max(_LEAST_STEPS, math.ceil(len(shuffled_rows) / _LARGEST_BATCH))
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.multiply(np.rint(values / _GRID), _GRID, dtype=np.float64)
