"""Expressions for a stored transaction's `vector` pointer: the vector's location, health status and embedder.

This metadata is enough to find a row's pending work, so the predicates never read a vector. They never return null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, struct

from ledgerspark.schemas import VECTOR_POINTER

POINTER_KEY = ("batch_no", "vector_key")
MODEL_INPUT_STATES = ("zero", "ok")

# Embedder name recorded for vectors imported from outside the store.
IMPORTED = "imported"


def vector_pointer() -> Column:
    """Build the pointer struct that references a row of the vectors table."""
    return struct(*VECTOR_POINTER.names)


def pointer_key_columns() -> list[Column]:
    return [col("vector")[name].alias(name) for name in POINTER_KEY]


def has_vector() -> Column:
    return _has_health("wrong_size", "not_finite", *MODEL_INPUT_STATES)


def has_model_input() -> Column:
    """Check whether the vector is valid classifier input: full size and finite."""
    return _has_health(*MODEL_INPUT_STATES)


def has_healthy_vector() -> Column:
    """Check whether the vector is valid classifier input and not the all-zero fallback."""
    return _has_health("ok")


def is_pending_embedding() -> Column:
    return col("normalized_desc").isNotNull() & ~has_vector()


def _has_health(*states: str) -> Column:
    return coalesce(col("vector.health").isin(*states), lit(False))
