"""Training data selection, holdout splitting and class balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from ledgerspark.functions.rows import is_labelled, is_trainable
from ledgerspark.functions.text import stable_bucket
from ledgerspark.operators.joins import broadcast_if_small, lookup
from ledgerspark.runtime import spread
from ledgerspark.schemas import ID

HOLDOUT_PERCENT = 20
_COPIES_PER_ROW = 256


def get_trainable_rows(analytics: DataFrame) -> DataFrame:
    """Return (transaction_id, label, text_embedding) for labelled rows whose vector is valid model input."""
    return analytics.where(is_trainable()).select(
        ID, col("user_feedback_cat").alias("label"), "text_embedding"
    )


def get_labelled_texts(analytics: DataFrame) -> DataFrame:
    """Return the rows with a description and a human `label`."""
    labelled = analytics.where(col("normalized_desc").isNotNull() & is_labelled())
    return labelled.select(
        ID,
        "normalized_desc",
        col("user_feedback_cat").alias("label"),
        "ingestion_timestamp",
    )


def is_held_out() -> Column:
    """Check holdout membership using only the id, so the split stays stable as the table grows."""
    return stable_bucket(col(ID), 100) < HOLDOUT_PERCENT


def assign_holdout_split(analytics: DataFrame) -> DataFrame:
    """Assign each labelled id a hash bucket and a split, 'train' or 'holdout'."""
    return (
        analytics.where(is_labelled())
        .groupBy(ID)
        .count()
        .select(
            ID,
            stable_bucket(col(ID), 100).alias("bucket"),
            when(is_held_out(), "holdout").otherwise("train").alias("split"),
            col("count").alias("labelled_rows"),
        )
    )


def count_rows_per_class(df: DataFrame) -> DataFrame:
    """Count the rows for each label as `training_rows`."""
    return df.groupBy("label").agg(count("*").alias("training_rows"))


def with_class_weights(counts: DataFrame) -> DataFrame:
    """Add a `class_weight` that gives every class the same total weight."""
    return counts.withColumn(
        "class_weight", counts.agg(avg("training_rows")).scalar() / col("training_rows")
    )


def with_oversampling_factors(counts: DataFrame) -> DataFrame:
    """Add the oversampling `factor` that scales each class to the size of the majority class."""
    return counts.withColumn(
        "factor", counts.agg(F.max("training_rows")).scalar() / col("training_rows")
    )


def oversample(df: DataFrame, factors: DataFrame) -> DataFrame:
    """Replicate each row by its label's `factor`, using hash-based stochastic rounding to keep totals unbiased.

    Duplicate rows are rounded as a group, since they share a hash and would otherwise all round the same
    way. Large counts are split into chunks and repartitioned before they are exploded.
    """
    jitter = pmod(xxhash64(*df.columns), lit(2**30)) / 2**30
    row_counts = lookup(
        df.groupBy(*df.columns).count(), broadcast_if_small(factors), ["label"], "inner"
    )
    target_counts = row_counts.select(
        *df.columns, floor(col("count") * col("factor") + jitter).alias("copies")
    )
    chunk_size = greatest(lit(_COPIES_PER_ROW), ceil(sqrt("copies")))
    chunks = target_counts.withColumn(
        "start", explode(sequence(lit(1), col("copies"), chunk_size))
    )
    copy_index = explode(
        sequence("start", least(col("start") + chunk_size - 1, col("copies")))
    )
    return (
        spread(chunks, *df.columns, "start")
        .withColumn("copy", copy_index)
        .select(*df.columns)
    )
