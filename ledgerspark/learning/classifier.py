"""The trained category classifier, with column expressions for scoring and a registry for persistence."""

from __future__ import annotations

import io
import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrays_zip, arrow_udf, lit

from ledgerspark.functions.arrays import (
    from_matrix,
    in_slices,
    to_matrix,
    normalize_rows,
    restore_nulls,
)
from ledgerspark.functions.pointers import IMPORTED
from ledgerspark.learning.network import Network
from ledgerspark.sources.files import Folder


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    Training stops early at the first epoch that fails to reduce validation loss by the fraction `min_gain`.
    The training set is capped at roughly `max_rows` labelled rows by downsampling only the largest classes.
    """

    hidden_layers: tuple[int, ...] = (128, 64, 32)
    dropout: float = 0.2
    balance_classes: bool = True
    max_rows: int = 200_000
    max_epochs: int = 20
    min_gain: float = 0.01
    learning_rate: float = 0.008
    learning_rate_decay: float = 0.85
    seed: int = 0


@dataclass(frozen=True)
class Classifier:
    """A network that maps normalized vectors to `labels`, which are sorted so that ties resolve to the smallest.

    `embedders` lists the embedders it is compatible with. `training_digest` is a fingerprint of its training data.
    """

    labels: tuple[str, ...]
    network: Network
    settings: NetworkSettings
    embedders: tuple[str, ...] = (IMPORTED,)
    training_digest: str | None = None

    def top(self, vector: Column) -> Column:
        """Return (label, prob) of the most likely class for a full-size, finite vector, or null for null input."""
        labels, network = self.labels, self.network

        @arrow_udf("struct<label: string, prob: double>")
        @in_slices
        def classify(vectors: pa.Array) -> pa.Array:
            blocks = network.probability_blocks(normalize_rows(to_matrix(vectors)))
            top_indices, probs = map(
                np.concatenate,
                zip(
                    *((block.argmax(axis=1), block.max(axis=1)) for _, block in blocks)
                ),
            )
            fields = [pa.array(labels).take(top_indices), probs]
            return restore_nulls(
                vectors, pa.StructArray.from_arrays(fields, ["label", "prob"])
            )

        return classify(vector)

    def distribution(self, vector: Column) -> Column:
        """Return an array of (label, prob) for all classes, or null for null input."""
        network = self.network

        @arrow_udf("array<double>")
        @in_slices
        def probabilities(vectors: pa.Array) -> pa.Array:
            return restore_nulls(
                vectors,
                from_matrix(network.probabilities(normalize_rows(to_matrix(vectors)))),
            )

        return arrays_zip(
            lit(list(self.labels)).alias("label"), probabilities(vector).alias("prob")
        )


class ModelRegistry:
    """A folder of versioned classifiers. A saved model becomes active immediately; older ones are retained for auditing."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def save(self, model: Classifier) -> int:
        """Save the model with its labels, settings and lineage, and return its id."""
        metadata = vars(model) | {
            "network": model.network.sizes,
            "settings": asdict(model.settings),
        }
        buffer = io.BytesIO()
        np.savez(
            buffer, about=json.dumps(metadata), parameters=model.network.parameters
        )
        model_id = self.model_id() + 1
        self._folder.publish(_file_name(model_id), buffer.getvalue())
        return model_id

    def model_id(self) -> int:
        """Return the id of the active model, or 0 if there is none."""
        return max(
            (int(name.partition(".")[0]) for name in self._folder.names()), default=0
        )

    def load(self, model_id: int | None = None) -> Classifier | None:
        """Load the given model, defaulting to the active one. Return None if no model has been saved."""
        model_id = model_id or self.model_id()
        if not model_id:
            return None
        archive = np.load(io.BytesIO(self._folder.read(_file_name(model_id))))
        metadata = json.loads(archive["about"].item(), object_hook=_lists_to_tuples)
        network = Network(metadata["network"], archive["parameters"])
        return Classifier(
            **metadata
            | {"network": network, "settings": NetworkSettings(**metadata["settings"])}
        )


def _file_name(model_id: int) -> str:
    return f"{model_id:010d}.npz"


def _lists_to_tuples(fields: dict) -> dict:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in fields.items()
    }
