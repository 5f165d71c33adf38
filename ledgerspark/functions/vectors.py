"""Predicates and metrics for embedding vectors. The predicates never return null."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    array_size,
    coalesce,
    concat_ws,
    isnan,
    lit,
    md5,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from ledgerspark.schemas import VECTOR_SIZE


def dimensions(vector: Column) -> Column:
    """Return the number of elements, or 0 for a null vector."""
    return coalesce(array_size(vector), lit(0))


def has_values(vector: Column) -> Column:
    return dimensions(vector) > 0


def is_finite(vector: Column) -> Column:
    """Check whether the vector is non-empty and has no null, NaN or infinite elements.

    Null elements make array_contains return null, and NaN sorts above infinity. Both array functions
    support codegen, unlike a higher-order function over the elements.
    """
    return coalesce(
        ~array_contains(vector, -math.inf) & (array_max(vector) < math.inf), lit(False)
    )


def is_zero(vector: Column) -> Column:
    return coalesce((array_max(vector) == 0) & (array_min(vector) == 0), lit(False))


def is_model_input(vector: Column) -> Column:
    """Check whether the vector is valid classifier input: full size and finite."""
    return (dimensions(vector) == VECTOR_SIZE) & is_finite(vector)


def is_nonzero_model_input(vector: Column) -> Column:
    """Check whether the vector supports cosine similarity: valid classifier input and not the all-zero fallback."""
    return is_model_input(vector) & ~is_zero(vector)


def health(vector: Column) -> Column:
    """Return the vector's first validation failure, or 'ok'."""
    return (
        when(vector.isNull(), "null")
        .when(~has_values(vector), "empty")
        .when(dimensions(vector) != VECTOR_SIZE, "wrong_size")
        .when(~is_finite(vector), "not_finite")
        .when(is_zero(vector), "zero")
        .otherwise("ok")
    )


def content_hash(vector: Column) -> Column:
    """Return a 128-bit hash. Spark's hash skips null elements, so vectors with nulls are also hashed as strings."""
    as_string = when(
        array_contains(vector, math.nan).isNull() | isnan(array_max(vector)),
        vector.cast("string"),
    )
    return md5(concat_ws(" ", xxhash64(vector), xxhash64(lit(1), vector), as_string))


def zero_vector() -> Column:
    """Return the all-zero fallback used when the embedder returns a null or empty embedding."""
    return array_repeat(lit(0.0), VECTOR_SIZE)


def l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def checksum(vector: Column) -> Column:
    """Return the sum of each element times its 1-based position, for comparing vectors; 0 if null or empty."""
    positions = sequence(lit(1), array_size(vector))
    total = aggregate(
        positions, lit(0.0), lambda acc, pos: coalesce(acc + vector[pos - 1] * pos, acc)
    )
    return when(has_values(vector), total).otherwise(0.0)
