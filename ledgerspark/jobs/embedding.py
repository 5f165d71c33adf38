"""Generate embeddings for transactions that have a description but no vector.

Each distinct text is embedded once, and the vectors are appended in chunks as they are produced. The
pending rows get their vector pointers only afterwards, so an interruption loses at most one chunk of work.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, md5, pmod, xxhash64

from ledgerspark.embedding.embedder import Embedder, embed_column, get_embedder_name
from ledgerspark.embedding.service import (
    EmbeddingService,
    assign_batches,
    build_call_log,
)
from ledgerspark.embedding.trigrams import trigram_vectors
from ledgerspark.functions.compact import compact_health
from ledgerspark.functions.pointers import (
    IMPORTED,
    is_pending_embedding,
    vector_pointer,
)
from ledgerspark.jobs.merging import merge
from ledgerspark.operators.joins import anti_join, prefilter_by_keys
from ledgerspark.operators.updates import (
    get_embedder_names,
    with_text_vectors,
    clear_invalid_vectors,
)
from ledgerspark.runtime import (
    materialize,
    compute_task_count,
    temporary_table,
    use_tuned_settings,
)
from ledgerspark.sources.store import Store
from ledgerspark.sources.table import UpdateResult

# 300 MB of vectors per task.
TEXTS_PER_TASK = 50_000
TEXTS_PER_WRITE = 100_000_000
BATCHES_PER_WRITE = 10_000


class EmbeddingError(RuntimeError):
    """Raised when a service fails to embed some texts. The vectors it did return are stored."""


class EmbedderMismatch(RuntimeError):
    """Raised when embedders would be mixed: their vectors are neither comparable nor interchangeable as model input."""


@dataclass(frozen=True)
class EmbeddingAttempt:
    """Settings for one embedding attempt: its identifiers in the service call log and when it can stop.

    Vectors are appended in at least `least_writes` chunks, and `should_stop` is checked between chunks.
    """

    run_id: int = 0
    try_no: int = 1
    least_writes: int = 1
    should_stop: Callable[[], bool] = lambda: False


@dataclass(frozen=True)
class EmbeddingResult:
    """The `vector` pointer for each embedded `normalized_desc`, and an error message if any failed."""

    pointers: DataFrame
    failure: str | None

    def check(self) -> None:
        if self.failure:
            raise EmbeddingError(self.failure)


def embed_pending(
    store: Store,
    embedder: Embedder | EmbeddingService = trigram_vectors,
    attempt: EmbeddingAttempt = EmbeddingAttempt(),
) -> UpdateResult:
    """Embed the pending rows and flag them with `embedded_now`. Existing vectors are unchanged.

    If a service fails on some batches, the remaining rows are updated before the error is raised.
    """
    check_embedder_matches(store, embedder)
    with use_tuned_settings(store.spark):
        embeddings = embed_texts(
            store,
            store.transactions.read().where(is_pending_embedding()),
            embedder,
            attempt,
        )
        update = merge(
            store,
            embeddings.pointers,
            with_text_vectors,
            col("embedded_now"),
            is_pending_embedding(),
        )
    embeddings.check()
    return update


def check_embedder_matches(store: Store, embedder: Embedder | EmbeddingService) -> None:
    """Raise if the transactions use another embedder. Imported vectors are ignored because their embedder is unknown."""
    with use_tuned_settings(store.spark):
        if others := get_embedder_names(store.transactions.read()) - {
            IMPORTED,
            get_embedder_name(embedder),
        }:
            raise EmbedderMismatch(
                f"The store has vectors of {min(others)}; switch it to {get_embedder_name(embedder)} first."
            )


def requeue_vectors(store: Store) -> UpdateResult:
    """Clear all-zero, wrongly sized or non-finite vectors so that the next run re-embeds and rescores their rows.

    These vectors would otherwise never be replaced.
    """
    return store.transactions.update(
        clear_invalid_vectors(store.transactions.read()), col("requeued")
    )


def embed_texts(
    store: Store,
    df: DataFrame,
    embedder: Embedder | EmbeddingService,
    attempt: EmbeddingAttempt = EmbeddingAttempt(),
    reuse: bool = True,
) -> EmbeddingResult:
    """Ensure the vectors table has an embedding for each description in `df`.

    With `reuse`, texts that already have a valid vector from this embedder are not embedded again.
    """
    first_batch = store.vectors.last_batch() + 1

    def read_stored_vectors(texts: DataFrame) -> DataFrame:
        vectors = store.vectors.read_from(1 if reuse else first_batch).where(
            col("embedder") == get_embedder_name(embedder)
        )
        usable_vectors = vectors.where(
            (col("health") == "ok") | (col("batch_no") >= first_batch)
        )
        return prefilter_by_keys(usable_vectors, texts, ["normalized_desc"])

    with temporary_table(
        df.groupBy("normalized_desc").agg(count("*").alias("rows"))
    ) as texts:
        missing_texts = anti_join(
            texts, read_stored_vectors(texts), ["normalized_desc"]
        )
        embed_fn = (
            _fetch_embeddings
            if isinstance(embedder, EmbeddingService)
            else _compute_embeddings
        )
        failure = embed_fn(store, missing_texts, embedder, attempt)
        pointers = (
            read_stored_vectors(texts)
            .groupBy("normalized_desc")
            .agg(F.max(vector_pointer()).alias("vector"))
        )
        return EmbeddingResult(materialize(pointers), failure)


def _compute_embeddings(
    store: Store, texts: DataFrame, embedder: Embedder, attempt: EmbeddingAttempt
) -> None:
    # Sort by hash so that each chunk's range filter can use file statistics for data skipping.
    hashed = texts.withColumn(
        "share", pmod(xxhash64("normalized_desc"), lit(2**32)) / 2**32
    )
    with temporary_table(hashed.sortWithinPartitions("share")) as pending:
        num_texts = pending.count()
        num_chunks = min(
            max(math.ceil(num_texts / TEXTS_PER_WRITE), attempt.least_writes), num_texts
        )
        for index in range(num_chunks):
            if index and attempt.should_stop():
                break
            chunk = pending.where(
                (col("share") >= index / num_chunks)
                & (col("share") < (index + 1) / num_chunks)
            )
            repartitioned = chunk.repartition(
                compute_task_count(store.spark, num_texts // num_chunks, TEXTS_PER_TASK)
            )
            embedded = repartitioned.withColumn(
                "answer", embed_column(col("normalized_desc"), embedder, compact=True)
            )
            _append_vectors(
                store, embedded.select("normalized_desc", "answer.*"), embedder
            )


def _fetch_embeddings(
    store: Store, texts: DataFrame, service: EmbeddingService, attempt: EmbeddingAttempt
) -> str | None:
    """Fetch and store embeddings from the service, logging every call. Return an error message if any batch failed."""
    batched = assign_batches(texts, service.rules.batch_size)
    num_batches = math.ceil(batched.count() / service.rules.batch_size)
    step = max(min(BATCHES_PER_WRITE, num_batches // attempt.least_writes), 1)
    failure = None
    for first_batch in range(1, num_batches + 1, step):
        if first_batch > 1 and attempt.should_stop():
            break
        chunk = batched.where(
            col("batch_no").between(first_batch, first_batch + step - 1)
        )
        with temporary_table(
            service.embed(chunk, attempt.try_no, compact=True)
        ) as responses:
            # `is_fallback` is null exactly when the vector is null, and is much cheaper to read.
            has_vector = isnotnull("is_fallback")
            _append_vectors(store, responses.where(has_vector), service)
            audit_columns = {
                "run_id": lit(attempt.run_id),
                "try_no": lit(attempt.try_no),
            }
            store.embedding_calls.append(
                build_call_log(responses).withColumns(audit_columns)
            )
            if (
                failed_row := responses.where(~has_vector)
                .select("calls.error_text")
                .first()
            ):
                failure = f"{service.name} failed on some batches, among others with: {failed_row.error_text[-1]}"
    return failure


def _append_vectors(
    store: Store, vectors: DataFrame, embedder: Embedder | EmbeddingService
) -> None:
    metadata = {"vector_key": md5("normalized_desc"), "health": compact_health()}
    store.vectors.append(
        vectors.withColumns(metadata | {"embedder": lit(get_embedder_name(embedder))})
    )
