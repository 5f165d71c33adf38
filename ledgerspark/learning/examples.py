"""Training examples (features, label, part, count) for the neural network.

All labelled rows are counted, but training uses a bounded stratified sample in which small classes keep
every row. Duplicate rows are aggregated into a count, so a merchant with a billion rows costs little more
than any other. `part` is a small split index used to select the training and validation rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from ledgerspark.embedding.embedder import Embedder, embed_column
from ledgerspark.embedding.trigrams import trigram_vectors
from ledgerspark.functions.arrays import pack_unit_vector, unpack_vectors
from ledgerspark.runtime import create_small_df, spread
from ledgerspark.schemas import DOUBLE, ID, TEXT, VECTOR_SIZE, columns

_VALIDATION_MODULUS = 10
_UNPACK_BATCH_SIZE = 1_000


def validation_split() -> Column:
    """Return the default split: 1 for the 10% of ids used for early stopping, else 0. Not the holdout split."""
    return (pmod(xxhash64(ID), lit(_VALIDATION_MODULUS)) == 0).cast("int")


@dataclass(frozen=True)
class LabelCounts:
    """The sorted `labels` and their total row counts, with `rows` indexed by (part, label)."""

    labels: list[str]
    rows: np.ndarray

    def sampling_rates(self, max_rows: int) -> np.ndarray:
        """Return per-class rates for a sample of `max_rows`, downsampling the largest classes to a common size."""
        class_sizes = self.rows.sum(axis=0)
        sorted_sizes = np.sort(class_sizes)
        quotas = (max_rows - (np.cumsum(sorted_sizes) - sorted_sizes)) / np.arange(
            len(class_sizes), 0, -1
        )
        return np.minimum(quotas.max(initial=0) / class_sizes, 1.0)


@dataclass(frozen=True)
class TrainingExamples:
    """A dataset of `rows` with `label` and `part` columns, whose features derive from the `source` columns.

    `featured` converts sampled rows into examples with `features`, aggregated by `count_examples`.
    """

    rows: DataFrame
    source: Sequence[str]
    featured: Callable[[DataFrame], DataFrame]

    def census(self, parts: int) -> LabelCounts:
        split_counts = array(
            *[count_if(col("part") == split) for split in range(parts)]
        )
        classes = sorted(self.rows.groupBy("label").agg(split_counts).collect())
        return LabelCounts(
            [label for label, _ in classes],
            np.array([counts for _, counts in classes]).reshape(-1, parts).T,
        )

    def sample(self, label_counts: LabelCounts, max_rows: int) -> DataFrame:
        """Return examples from a hash-based sample of up to about `max_rows` rows. `scale` is the inverse sampling rate."""
        spark = self.rows.sparkSession
        downsampled = [
            pair
            for pair in zip(
                label_counts.labels, label_counts.sampling_rates(max_rows).tolist()
            )
            if pair[1] < 1
        ]
        rates_df = broadcast(
            create_small_df(spark, downsampled, columns(label=TEXT, rate=DOUBLE))
        )
        hash_fraction = (
            pmod(xxhash64(lit("sample"), ID, *self.source), lit(2**32)) / 2**32
        )
        sampled_df = (
            self.rows.join(rates_df, "label", "left")
            .fillna(1.0, "rate")
            .where(hash_fraction < col("rate"))
        )
        return self.featured(sampled_df).select(
            "features", "label", "part", "count", (1 / col("rate")).alias("scale")
        )

    def whole(self) -> DataFrame:
        """Return unsampled examples for evaluation. `order` is constant because it does not affect the metrics."""
        examples_df = self.featured(self.rows.withColumn("rate", lit(1.0)))
        return examples_df.select(
            "features", "label", "part", "count", lit(0).alias("order")
        )


def count_examples(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys, "label", "part", "rate").count()


def build_vector_examples(
    df: DataFrame, split: Column | None = None
) -> TrainingExamples:
    """Build examples from rows with `label` and `text_embedding` columns."""

    def featurize(sampled_df: DataFrame) -> DataFrame:
        return count_examples(
            sampled_df.withColumn("features", pack_unit_vector(col("text_embedding"))),
            "features",
        )

    return TrainingExamples(
        df.withColumn("part", validation_split() if split is None else split),
        ["text_embedding"],
        featurize,
    )


def build_text_examples(
    df: DataFrame, embedder: Embedder = trigram_vectors
) -> TrainingExamples:
    """Build examples from rows with `label` and `normalized_desc` columns, aggregating duplicates before embedding."""

    def featurize(sampled_df: DataFrame) -> DataFrame:
        texts_df = spread(count_examples(sampled_df, "normalized_desc"))
        return texts_df.withColumn(
            "features", pack_unit_vector(embed_column(col("normalized_desc"), embedder))
        )

    return TrainingExamples(
        df.withColumn("part", validation_split()), ["normalized_desc"], featurize
    )


def prepare_for_sharding(sample_df: DataFrame) -> DataFrame:
    """Add a deterministic pseudo-random `order` column to use as the shard key.

    High-count examples are salted into `pieces`, since parameter averaging would underweight them in a single shard.
    """
    return sample_df.withColumn("piece", explode(sequence(lit(1), pieces()))).select(
        "features",
        "label",
        "part",
        (col("count") * col("scale") / pieces()).alias("count"),
        xxhash64("features", "label", "part", "count", "piece").alias("order"),
    )


def pieces() -> Column:
    return ceil(sqrt("count") / 2)


@dataclass(frozen=True)
class ShardExamples:
    """One shard of `prepare_for_sharding` output as arrays, with labels encoded as indices into `LabelCounts.labels`."""

    inputs: np.ndarray
    labels: np.ndarray
    parts: np.ndarray
    counts: np.ndarray
    seed: int

    @classmethod
    def of(cls, shard: pa.Table, labels: list[str]) -> ShardExamples:
        # Row order after a shuffle is nondeterministic; sort so that a retried task gives the same result.
        order = pc.sort_indices(shard["order"]).to_numpy()
        sorted_positions = np.argsort(order)
        inputs = np.empty((len(shard), VECTOR_SIZE), np.float32)
        for start in range(0, len(shard), _UNPACK_BATCH_SIZE):
            batch_slice = slice(start, start + _UNPACK_BATCH_SIZE)
            inputs[sorted_positions[batch_slice]] = unpack_vectors(
                shard["features"][batch_slice]
            )
        shard = shard.drop_columns("features").take(order)
        return cls(
            inputs=inputs,
            labels=pc.index_in(shard["label"], pa.array(labels)).to_numpy(),
            parts=shard["part"].to_numpy(),
            counts=shard["count"].to_numpy(),
            seed=abs(shard["order"][0].as_py()),
        )
