"""Vectorized helpers for Python tasks, including conversion between Arrow batches and numpy matrices."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ledgerspark.schemas import COMPACT_VECTOR, VECTOR_SIZE

# About 6 MB per batch.
VECTOR_BATCH_SIZE = 1_000

# Each sparse entry needs an index and a value. Above this limit the savings are too small, so vectors stay dense.
_MAX_SPARSE_ENTRIES = VECTOR_SIZE // 4


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert full-size vectors (lists or `compacted` structs) to matrix rows, dropping null vectors."""
    if pa.types.is_struct(vectors.type):
        return _to_dense_matrix(*vectors.drop_null().flatten())
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, VECTOR_SIZE)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def compacted(matrix: np.ndarray) -> pa.StructArray:
    """Encode rows as `COMPACT_VECTOR` structs. Negative zeros are stored explicitly, so round trips are bit-exact."""
    entry_mask = (matrix != 0) | np.signbit(matrix)
    is_dense = np.count_nonzero(entry_mask, axis=1) > _MAX_SPARSE_ENTRIES
    entry_mask[is_dense] = False
    row_indices, col_indices = np.divmod(np.flatnonzero(entry_mask), matrix.shape[1])
    entry_counts = np.bincount(row_indices, minlength=len(matrix))
    fields = [
        _build_list_array(
            matrix[is_dense].ravel(), is_dense * VECTOR_SIZE, absent=~is_dense
        ),
        _build_list_array(col_indices.astype(np.int32), entry_counts, absent=is_dense),
        _build_list_array(
            matrix[row_indices, col_indices], entry_counts, absent=is_dense
        ),
    ]
    return pa.StructArray.from_arrays(fields, COMPACT_VECTOR.names)


def restore_nulls(source: pa.Array, results: pa.Array) -> pa.Array:
    """Reinsert the nulls of `source` into `results`, which has one entry per non-null source entry."""
    if not source.null_count:
        return results
    is_valid = source.is_valid().to_numpy(zero_copy_only=False)
    return results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))


def in_slices(
    compute: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Wrap `compute` to process vectors in slices, bounding its working memory regardless of batch size."""

    @wraps(compute)
    def wrapper(vectors: pa.Array) -> pa.Array:
        starts = range(0, max(len(vectors), 1), VECTOR_BATCH_SIZE)
        return pa.concat_arrays(
            [compute(vectors.slice(start, VECTOR_BATCH_SIZE)) for start in starts]
        )

    return wrapper


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row; zero rows stay zero. Dividing by the max absolute value first avoids overflow."""
    max_abs = np.maximum(matrix.max(axis=1), -matrix.min(axis=1))
    scaled = matrix / np.where(max_abs > 0, max_abs, 1.0)[:, None]
    scaled /= np.maximum(np.sqrt(np.einsum("ij,ij->i", scaled, scaled)), 1.0)[:, None]
    return scaled


def stable_argmax(scores: np.ndarray) -> np.ndarray:
    """Return the index of the first score within floating-point tolerance of each row's maximum."""
    return (scores >= scores.max(axis=1, keepdims=True) - 1e-12).argmax(axis=1)


def pack_unit_vector(vector: Column) -> Column:
    """L2-normalize a full-size vector and pack it as float32 bytes.

    This halves shuffle and cache size. Spark also groups binary values and transfers them to Python as
    single blocks, whereas arrays are processed element by element.
    """

    @arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        values = normalize_rows(to_matrix(vectors)).astype(np.float32)
        row_type = pa.binary(VECTOR_SIZE * values.itemsize)
        packed = pa.Array.from_buffers(
            row_type, len(values), [None, pa.py_buffer(values.ravel())]
        )
        return restore_nulls(vectors, packed.cast(pa.binary()))

    return pack(vector)


def unpack_vectors(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a column of `pack_unit_vector` values into a matrix."""
    return np.frombuffer(b"".join(packed.to_pylist()), np.float32).reshape(
        -1, VECTOR_SIZE
    )


def _build_list_array(
    values: np.ndarray, sizes: np.ndarray, absent: np.ndarray
) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(absent))


def _to_dense_matrix(
    dense: pa.Array, indices: pa.Array, values: pa.Array
) -> np.ndarray:
    if not dense.null_count:
        return to_matrix(dense)
    matrix = np.zeros((len(dense), VECTOR_SIZE))
    matrix[dense.is_valid().to_numpy(zero_copy_only=False)] = to_matrix(dense)
    row_indices = np.repeat(
        np.arange(len(indices)), indices.value_lengths().fill_null(0).to_numpy()
    )
    matrix[row_indices, indices.flatten().to_numpy()] = values.flatten().to_numpy()
    return matrix
