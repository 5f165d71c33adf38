"""Column expressions for vectors in the store's `COMPACT_VECTOR` format.

Parquet and Arrow process every array element, including zeros, so vectors that are mostly zeros use a
lossless sparse encoding. All other vectors are stored dense.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, struct, when

from ledgerspark.functions.vectors import has_values, health, is_zero
from ledgerspark.schemas import COMPACT_VECTOR, VECTOR_SIZE

# Written as SQL so the analytics view definition can reuse it.
FULL_VECTOR_SQL = f"""coalesce(text_embedding, concat(
    flatten(transform(cell_values, (cell, nth) -> array_append(
        array_repeat(0D, cell_places[nth] - nvl(get(cell_places, nth - 1), -1) - 1), cell))),
    array_repeat(0D, {VECTOR_SIZE} - nvl(array_max(cell_places), -1) - 1)))"""


def full_vector() -> Column:
    """Return the vector as a dense array."""
    return expr(FULL_VECTOR_SQL)


def compact_vector() -> Column:
    """Return the vector in its storage format. Python tasks can decode it with `to_matrix`."""
    return struct(*COMPACT_VECTOR.names)


def compact_health() -> Column:
    """Return the `health` of the equivalent dense vector. Only finite, full-size vectors are ever stored sparse."""
    sparse_values = col("cell_values")
    return (
        when(sparse_values.isNull(), health(col("text_embedding")))
        .when(~has_values(sparse_values) | is_zero(sparse_values), "zero")
        .otherwise("ok")
    )
