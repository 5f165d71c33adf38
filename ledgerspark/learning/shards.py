"""Iterative aggregation over cached shards, where each pass sums one fixed-size array from every shard."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerspark.functions.arrays import VECTOR_BATCH_SIZE
from ledgerspark.runtime import cached, configured

ROWS_PER_SHARD = 25_000
_DEFAULT_SHARDS = 8
_MIN_ROWS = 32
_FAN_IN = 16


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging."""


def shard_count(rows: int, min_rows_per_shard: int = _MIN_ROWS) -> int:
    """Return the shard count needed for each shard to fit in task memory. Ignores cluster size for reproducibility."""
    rounded_count = _DEFAULT_SHARDS * math.ceil(
        rows / (_DEFAULT_SHARDS * ROWS_PER_SHARD)
    )
    return max(min(rounded_count, rows // min_rows_per_shard), 1)


@dataclass(frozen=True)
class Shards:
    """A cached DataFrame with `count` partitions of bounded size."""

    rows: DataFrame
    count: int

    def total(self, agg_func: Callable[[pa.Table], np.ndarray]) -> np.ndarray:
        """Sum `agg_func` over the non-empty shards into a flat array. Tree aggregation limits what the driver collects."""

        def aggregate_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if all_batches := list(batches):
                yield _to_record_batch(agg_func(pa.Table.from_batches(all_batches)))

        return self._added_up(aggregate_shard)

    def streamed_total(
        self, agg_func: Callable[[pa.RecordBatch], np.ndarray]
    ) -> np.ndarray:
        """Compute `total` batch by batch, without loading a whole shard. `agg_func` must be additive over rows."""

        def aggregate_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sums = map(agg_func, batches)
            if (first := next(partial_sums, None)) is not None:
                yield _to_record_batch(sum(partial_sums, first))

        with configured(
            self.rows.sparkSession,
            {"spark.sql.execution.arrow.maxRecordsPerBatch": str(VECTOR_BATCH_SIZE)},
        ):
            return self._added_up(aggregate_shard)

    def _added_up(
        self,
        aggregate_shard: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    ) -> np.ndarray:
        sums_df, num_partitions = (
            self.rows.mapInArrow(aggregate_shard, "total binary"),
            self.count,
        )
        while num_partitions > _FAN_IN:
            num_partitions = math.ceil(num_partitions / _FAN_IN)
            sums_df = sums_df.repartition(num_partitions).mapInArrow(
                _sum_batches, "total binary"
            )
        return _sum_buffers(row.total for row in sums_df.collect())


@contextmanager
def sharded(rows: DataFrame, count: int, *keys: str) -> Iterator[Shards]:
    """Repartition `rows` into `count` cached shards, either round-robin or by `keys` that are unique per row."""
    with cached(rows.repartition(count, *keys)) as cached_df:
        yield Shards(cached_df, count)


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffers := [
        buffer for batch in batches for buffer in batch["total"].to_pylist()
    ]:
        yield _to_record_batch(_sum_buffers(buffers))


def _sum_buffers(buffers: Iterable[bytes]) -> np.ndarray:
    return sum(np.frombuffer(buffer, np.float64) for buffer in buffers)


def _to_record_batch(total: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"total": [total.astype(np.float64).tobytes()]})
