"""Generate embeddings through a rate-limited service that accepts small batches."""

from __future__ import annotations

import random
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from ledgerspark.embedding.embedder import Embedder, validate_embeddings
from ledgerspark.functions.arrays import VECTOR_BATCH_SIZE, compacted, from_matrix
from ledgerspark.operators.ordered import RangePartitionedRows, sum_before
from ledgerspark.runtime import materialize
from ledgerspark.schemas import (
    COMPACT_VECTOR,
    DOUBLE,
    BOOLEAN,
    TIMESTAMP,
    INT,
    LONG,
    TEXT,
    VECTOR,
    VECTOR_SIZE,
    columns,
)

# Error message substrings that identify a rate-limit error.
QUOTA_MARKERS = ("429", "RESOURCE_EXHAUSTED", "Quota exceeded")

_CALL_SCHEMA = columns(
    call_no=INT,
    called_at=TIMESTAMP,
    vectors_returned=INT,
    error_text=TEXT,
    outcome=TEXT,
    waited_seconds=DOUBLE,
)
RESPONSE_SCHEMA = columns(
    normalized_desc=TEXT,
    rows=LONG,
    text_embedding=VECTOR,
    is_fallback=BOOLEAN,
    batch_no=LONG,
    batch_size=INT,
    calls=ArrayType(_CALL_SCHEMA),
)
COMPACT_RESPONSE_SCHEMA = columns(
    RESPONSE_SCHEMA[:2], COMPACT_VECTOR, RESPONSE_SCHEMA[3:]
)


class RequestBatch(list):
    """The texts in one request. Clients can build a request id from `batch_no` and `try_no`."""

    def __init__(self, texts: Iterable[str], batch_no: int = 1, try_no: int = 1):
        super().__init__(texts)
        self.batch_no = batch_no
        self.try_no = try_no


class ServiceCall(NamedTuple):
    """One API call for a batch, with its outcome ('answered', 'retried' or 'failed') and the delay after it."""

    call_no: int
    called_at: datetime
    vectors_returned: int | None
    error_text: str | None
    outcome: str
    waited_seconds: float


class BatchResponse(NamedTuple):
    """A batch's call history and, unless the last call failed, the output of `validate_embeddings`."""

    calls: list[ServiceCall]
    vectors: np.ndarray | None = None
    is_fallback: np.ndarray | None = None


@dataclass(frozen=True)
class RetryPolicy:
    """Request settings for a service: batch size, delays in seconds, and maximum retries on rate-limit errors."""

    batch_size: int = 15
    pause: float = 2.0
    wait_per_refusal: float = 3.0
    jitter: float = 3.0
    max_retries: int = 8

    def least_wait(self, error_count):
        """Return the minimum backoff in seconds after `error_count` (number or Column) consecutive rate-limit errors."""
        return self.pause + self.wait_per_refusal * error_count


@dataclass(frozen=True)
class EmbeddingService:
    """An embedder backed by a paid or rate-limited API, so each text is sent only once.

    At most `lanes` tasks call concurrently, and `calls_per_minute` is divided among them. This keeps the
    whole cluster within the rate limit without coordination, provided speculative execution is disabled.
    `name` identifies this model's vectors in the store.
    """

    name: str
    call: Embedder
    lanes: int = 8
    calls_per_minute: int | None = None
    rules: RetryPolicy = RetryPolicy()
    sleep: Callable[[float], None] = time.sleep

    @property
    def open_lanes(self) -> int:
        return min(self.lanes, self.calls_per_minute or self.lanes)

    @property
    def seconds_between_calls(self) -> float:
        """Minimum delay per task after each call, including rate-limited calls."""
        return (
            60 / (self.calls_per_minute // self.open_lanes)
            if self.calls_per_minute
            else 0.0
        )

    def embed(
        self,
        batched_df: DataFrame,
        try_no: int = 1,
        fail_fast: bool = False,
        compact: bool = False,
    ) -> DataFrame:
        """Embed the output of `assign_batches`, returning `RESPONSE_SCHEMA` or `COMPACT_RESPONSE_SCHEMA` rows.

        Unless `fail_fast` is set, a failed batch yields null vectors and the remaining batches continue.
        """
        spark_schema = COMPACT_RESPONSE_SCHEMA if compact else RESPONSE_SCHEMA
        arrow_schema = to_arrow_schema(spark_schema)
        step = max(VECTOR_BATCH_SIZE // self.rules.batch_size, 1)

        def embed_batch(batch: dict) -> BatchResponse:
            response = self.request(
                RequestBatch(batch["normalized_desc"], batch["batch_no"], try_no)
            )
            if response.vectors is None and fail_fast:
                raise RuntimeError(response.calls[-1].error_text)
            return response

        def embed_partition(
            chunks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for requests in (
                chunk.slice(start, step)
                for chunk in chunks
                for start in range(0, len(chunk), step)
            ):
                responses = list(map(embed_batch, requests.to_pylist()))
                yield pa.record_batch(
                    _responses_to_arrays(requests, responses, arrow_schema, compact),
                    schema=arrow_schema,
                )

        members = sort_array(collect_list(struct("normalized_desc", "rows"))).alias(
            "members"
        )
        requests_df = (
            batched_df.groupBy("batch_no")
            .agg(members)
            .select("batch_no", "members.normalized_desc", "members.rows")
        )
        return requests_df.repartition(self.open_lanes).mapInArrow(
            embed_partition, spark_schema
        )

    def request(self, texts: list[str]) -> BatchResponse:
        """Request embeddings for one batch. Only rate-limit errors are retried, with linear backoff and jitter."""
        calls = []
        for call_no in count(1):
            called_at = datetime.now(timezone.utc)
            try:
                result = validate_embeddings(self.call(texts), len(texts))
            except Exception as error:
                if call_no > self.rules.max_retries or not any(
                    marker in str(error) for marker in QUOTA_MARKERS
                ):
                    return BatchResponse(
                        [
                            *calls,
                            ServiceCall(
                                call_no,
                                called_at,
                                None,
                                str(error),
                                "failed",
                                self._wait(0.0),
                            ),
                        ]
                    )
                backoff = self.rules.least_wait(call_no) + random.uniform(
                    0, self.rules.jitter
                )
                calls.append(
                    ServiceCall(
                        call_no,
                        called_at,
                        None,
                        str(error),
                        "retried",
                        self._wait(backoff),
                    )
                )
            else:
                calls.append(
                    ServiceCall(
                        call_no,
                        called_at,
                        len(texts),
                        None,
                        "answered",
                        self._wait(self.rules.pause),
                    )
                )
                return BatchResponse(calls, *result)

    def _wait(self, seconds: float) -> float:
        seconds = max(seconds, self.seconds_between_calls)
        if seconds:
            self.sleep(seconds)
        return seconds


def assign_batches(texts_df: DataFrame, batch_size: int) -> DataFrame:
    """Assign a 1-based `batch_no` to distinct texts (normalized_desc, rows). Only the last batch can be partial."""
    indexed_df = (
        RangePartitionedRows.of(texts_df, [], ["normalized_desc"])
        .running(place=sum_before(lit(1)))
        .frame()
    )
    batch_no = floor(col("place") / batch_size) + 1
    return materialize(
        indexed_df.select("normalized_desc", "rows", batch_no.alias("batch_no"))
    )


def build_call_log(responses_df: DataFrame) -> DataFrame:
    """Return one row per API call in `responses_df`, with its `texts_sent` and `rows_filled` counts."""
    batches_df = responses_df.groupBy("batch_no").agg(
        F.count("*").alias("texts_sent"),
        F.sum("rows").alias("rows"),
        first("calls").alias("calls"),
    )
    calls_df = batches_df.select("batch_no", "texts_sent", "rows", inline("calls"))
    return calls_df.withColumn(
        "rows_filled", when(col("outcome") == "answered", col("rows")).otherwise(0)
    )


def _responses_to_arrays(
    batches: pa.RecordBatch,
    responses: list[BatchResponse],
    schema: pa.Schema,
    compact: bool,
) -> list[pa.Array]:
    """Flatten batch responses to one row per text. Combining small batches amortizes Spark's per-batch overhead."""
    sizes = batches["rows"].value_lengths()
    batch_indices = np.repeat(np.arange(len(batches)), sizes.to_numpy())
    failed = np.array([response.vectors is None for response in responses])[
        batch_indices
    ]
    vector_indices = pa.array(np.cumsum(~failed) - 1, mask=failed)

    successful = [response for response in responses if response.vectors is not None]
    matrix = np.concatenate(
        [np.empty((0, VECTOR_SIZE)), *(response.vectors for response in successful)]
    )
    vectors = compacted(matrix).flatten() if compact else [from_matrix(matrix)]
    is_fallback = pa.array(
        np.concatenate(
            [np.empty(0, bool), *(response.is_fallback for response in successful)]
        )
    )
    calls = pa.array(
        [list(map(tuple, response.calls)) for response in responses],
        schema.field("calls").type,
    )
    return [
        batches["normalized_desc"].flatten(),
        batches["rows"].flatten(),
        *(column.take(vector_indices) for column in (*vectors, is_fallback)),
        *(column.take(batch_indices) for column in (batches["batch_no"], sizes, calls)),
    ]
