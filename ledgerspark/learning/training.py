"""Data-parallel training by iterative parameter mixing (McDonald, Hall and Mann, 2010).

The examples are partitioned into cached shards. Each epoch is one Spark job: every shard trains the
current network on its own rows, and the results are averaged. Only parameters are transferred, and
several networks can be trained in the same pass.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.scores import MIN_PROBABILITY
from ledgerspark.learning.classifier import Classifier, NetworkSettings
from ledgerspark.learning.examples import (
    LabelCounts,
    TrainingExamples,
    ShardExamples,
    pieces,
    prepare_for_sharding,
)
from ledgerspark.learning.network import Network
from ledgerspark.learning.shards import Shards, shard_count, sharded
from ledgerspark.runtime import temporary_table, use_tuned_settings
from ledgerspark.schemas import VECTOR_SIZE

# For checks that need unweighted likelihoods rather than class-balanced ones.
BASELINE_NETWORK = NetworkSettings(hidden_layers=(64,), balance_classes=False)


@dataclass(frozen=True)
class Trial:
    """Configuration for one network, trained on the `fit_parts` splits with early stopping on `stop_parts`.

    A class found only in the validation splits is trained on those rows, unless `true_holdout` is set.
    With `true_holdout`, losses are averaged over all rows; otherwise they are estimated from the sample.
    """

    settings: NetworkSettings = NetworkSettings()
    fit_parts: Collection[int] = (0,)
    stop_parts: Collection[int] = (1,)
    true_holdout: bool = False


@dataclass
class FitResult:
    """A trial's best model, its row count per class, and the (training, validation) loss after each epoch."""

    class_rows: dict[str, int]
    model: Classifier | None = None
    kept_epoch: int = 0
    losses: list[tuple[float, float | None]] = field(default_factory=list)


def train(
    examples: TrainingExamples, settings: NetworkSettings = NetworkSettings()
) -> FitResult:
    """Train one network. The result's `model` is None if there are no examples."""
    return train_trials(examples, [Trial(settings)])[0]


def train_trials(
    examples: TrainingExamples, trials: Sequence[Trial]
) -> list[FitResult]:
    """Train one network per trial, sharing each pass over the examples."""
    num_splits = 1 + max(
        split for trial in trials for split in (*trial.fit_parts, *trial.stop_parts)
    )
    with use_tuned_settings(examples.rows.sparkSession):
        label_counts = examples.census(num_splits)
        trainers = [_TrialTrainer(trial, label_counts) for trial in trials]
        with temporary_table(
            examples.sample(
                label_counts, max(trial.settings.max_rows for trial in trials)
            )
        ) as sample_df:
            num_rows = sample_df.agg(F.sum(pieces())).first()[0] or 0
            needs_full_eval = any(trial.true_holdout for trial in trials)
            with (
                sharded(
                    prepare_for_sharding(sample_df), shard_count(num_rows), "order"
                ) as shards,
                (
                    temporary_table(examples.whole())
                    if needs_full_eval
                    else nullcontext()
                ) as full_df,
            ):
                while active_trainers := [
                    trainer for trainer in trainers if trainer.epoch
                ]:
                    _run_epoch(shards, full_df, label_counts.labels, active_trainers)
    return [trainer.fit for trainer in trainers]


class _ShardMetrics(NamedTuple):
    """The metrics that precede the parameters in a shard's report. Every field is additive across shards."""

    fit_loss: float
    fit_rows: float
    stop_loss: float
    stop_rows: float
    weight: float


@dataclass(frozen=True)
class _EpochState:
    """The state sent to each shard to train one network for one epoch.

    `classes` maps a label to its output index, or to -1 if it is excluded from training. `fit_weights` and
    `stops_on` are indexed by (part, label).
    """

    number: int
    network: Network
    settings: NetworkSettings
    classes: np.ndarray
    fit_weights: np.ndarray
    stops_on: np.ndarray

    def report_size(self) -> int:
        return len(_ShardMetrics._fields) + len(self.network.parameters)

    def report(self, shard: ShardExamples) -> np.ndarray:
        """Return the pre-update `_ShardMetrics`, followed by the updated parameters scaled by the shard's weight."""
        metrics = self.sums(shard)
        updated_network = self._improved(
            shard, self.classes[shard.labels], self._weights(shard)
        )
        return np.concatenate([metrics, metrics.weight * updated_network.parameters])

    def sums(self, shard: ShardExamples) -> _ShardMetrics:
        targets = self.classes[shard.labels]
        weights = self._weights(shard)
        train_counts = shard.counts * (weights > 0)
        val_counts = shard.counts * self.stops_on[shard.parts, shard.labels]
        losses = (
            self._losses(shard.inputs, targets)
            if self.number
            else np.zeros(len(targets))
        )
        return _ShardMetrics(
            train_counts @ losses,
            train_counts.sum(),
            val_counts @ losses,
            val_counts.sum(),
            weights.sum(),
        )

    def _weights(self, shard: ShardExamples) -> np.ndarray:
        return shard.counts * self.fit_weights[shard.parts, shard.labels]

    def _losses(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        blocks = self.network.probability_blocks(inputs)
        target_probs = np.concatenate(
            [probs[np.arange(len(probs)), targets[rows]] for rows, probs in blocks]
        ) * (targets >= 0)
        return -np.log(np.maximum(target_probs, MIN_PROBABILITY))

    def _improved(
        self, shard: ShardExamples, targets: np.ndarray, weights: np.ndarray
    ) -> Network:
        settings = self.settings
        if not (weights > 0).any() or self.number >= settings.max_epochs:
            return self.network
        learning_rate = (
            settings.learning_rate * settings.learning_rate_decay**self.number
        )
        rng = np.random.default_rng([settings.seed, self.number, shard.seed])
        return self.network.trained(
            shard.inputs, targets, weights, settings.dropout, learning_rate, rng
        )


class _TrialTrainer:
    """Training state for one trial. `epoch` is the next epoch to run, or None once training has finished.

    Each epoch evaluates the network from the previous one, which avoids a separate evaluation pass.
    """

    def __init__(self, trial: Trial, label_counts: LabelCounts):
        def build_split_mask(splits: Collection[int]) -> np.ndarray:
            return np.isin(np.arange(len(label_counts.rows)), list(splits))[:, None] & (
                label_counts.rows > 0
            )

        train_mask = build_split_mask(trial.fit_parts)
        val_mask = build_split_mask(trial.stop_parts)
        if not trial.true_holdout:
            train_mask |= val_mask & ~train_mask.any(axis=0)
        class_sizes = (
            label_counts.rows
            * (train_mask if trial.true_holdout else train_mask | val_mask)
        ).sum(axis=0)
        self.fit = FitResult(
            {
                label: int(size)
                for label, size in zip(label_counts.labels, class_sizes)
                if size
            }
        )
        self.epoch = (
            _init_epoch(trial.settings, class_sizes, train_mask, val_mask & ~train_mask)
            if train_mask.any()
            else None
        )
        self.true_holdout = trial.true_holdout
        self._lowest_loss = math.inf

    def absorb(
        self, report: np.ndarray, full_metrics: _ShardMetrics | None = None
    ) -> None:
        """Update the trial from the summed shard reports. If given, `full_metrics` overrides the sample's losses."""
        metric_values, parameters = np.split(report, [len(_ShardMetrics._fields)])
        metrics = _ShardMetrics(*metric_values.tolist())
        epoch = self.epoch
        if epoch.number and not self._keep_going(full_metrics or metrics):
            self.epoch = None
            return
        averaged_network = Network(
            epoch.network.sizes, (parameters / metrics.weight).astype(np.float32)
        )
        self.epoch = replace(epoch, number=epoch.number + 1, network=averaged_network)

    def _keep_going(self, metrics: _ShardMetrics) -> bool:
        """Record the losses and best model, and return whether to continue. Uses training loss without validation rows."""
        epoch = self.epoch
        train_loss = metrics.fit_loss / metrics.fit_rows
        loss = (
            metrics.stop_loss / metrics.stop_rows if metrics.stop_rows else train_loss
        )
        self.fit.losses.append((train_loss, loss if metrics.stop_rows else None))
        has_improved = loss < self._lowest_loss * (1 - epoch.settings.min_gain)
        if loss < self._lowest_loss:
            self._lowest_loss = loss
            self.fit.model = Classifier(
                tuple(self.fit.class_rows), epoch.network, epoch.settings
            )
            self.fit.kept_epoch = epoch.number
        return has_improved and epoch.number < epoch.settings.max_epochs


def _init_epoch(
    settings: NetworkSettings,
    class_sizes: np.ndarray,
    train_mask: np.ndarray,
    val_mask: np.ndarray,
) -> _EpochState:
    has_rows = class_sizes > 0
    class_weights = (
        class_sizes[has_rows].mean() / np.maximum(class_sizes, 1)
        if settings.balance_classes
        else 1.0
    )
    network = Network.random(
        (VECTOR_SIZE, *settings.hidden_layers, int(has_rows.sum())), settings.seed
    )
    return _EpochState(
        0,
        network,
        settings,
        np.where(has_rows, np.cumsum(has_rows) - 1, -1),
        train_mask * class_weights,
        val_mask,
    )


def _run_epoch(
    shards: Shards,
    full_df: DataFrame | None,
    labels: list[str],
    trainers: Sequence[_TrialTrainer],
) -> None:
    epochs = [trainer.epoch for trainer in trainers]

    def train_shard(shard: pa.Table) -> np.ndarray:
        examples = ShardExamples.of(shard, labels)
        return np.concatenate([epoch.report(examples) for epoch in epochs])

    end_offsets = np.cumsum([epoch.report_size() for epoch in epochs])
    for trainer, report in zip(
        trainers, np.split(shards.total(train_shard), end_offsets)
    ):
        needs_full_eval = trainer.true_holdout and trainer.epoch.number
        trainer.absorb(
            report,
            (
                _evaluate_epoch(full_df, labels, trainer.epoch)
                if needs_full_eval
                else None
            ),
        )


def _evaluate_epoch(
    full_df: DataFrame, labels: list[str], epoch: _EpochState
) -> _ShardMetrics:
    """Compute `_ShardMetrics` for the epoch's network over all examples, one batch at a time."""

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            metrics = epoch.sums(
                ShardExamples.of(pa.Table.from_batches([batch]), labels)
            )
            yield pa.record_batch(
                {name: [float(value)] for name, value in metrics._asdict().items()}
            )

    schema = ", ".join(f"{name} double" for name in _ShardMetrics._fields)
    return _ShardMetrics(
        *full_df.mapInArrow(evaluate_batches, schema).groupBy().sum().first()
    )
