"""Streaming versions of the batch job's stages: load, insert and categorize on arrival.

Rows are deduplicated against the tables rather than streaming state, so a redelivery is detected
no matter how late it arrives and the state never grows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.embedding.embedder import Embedder, embed_column, get_embedder_name
from ledgerspark.embedding.service import EmbeddingService
from ledgerspark.embedding.trigrams import trigram_vectors
from ledgerspark.functions.pointers import is_pending_embedding
from ledgerspark.functions.rows import REVIEW_THRESHOLD
from ledgerspark.functions.text import normalized_description
from ledgerspark.jobs.embedding import (
    EmbedderMismatch,
    embed_texts,
    check_embedder_matches,
)
from ledgerspark.jobs.inserting import insert_new, quarantine, process_staged_batches
from ledgerspark.jobs.loading import load_lines
from ledgerspark.jobs.modelling import with_scores
from ledgerspark.learning.classifier import Classifier
from ledgerspark.learning.evaluation import prediction_columns
from ledgerspark.operators.cleaning import get_new_transactions
from ledgerspark.operators.joins import lookup, choose_lookup_join
from ledgerspark.operators.updates import with_text_vectors
from ledgerspark.runtime import compute_task_count, temporary_table
from ledgerspark.schemas import DOUBLE, BOOLEAN, INT, LINE_KEY, LONG, TEXT, columns
from ledgerspark.sources.deliveries import (
    create_empty_file_lines,
    list_files,
    stream_lines,
)
from ledgerspark.sources.stage_log import RowCounts
from ledgerspark.sources.store import Store
from ledgerspark.sources.table import KeyedTable
from ledgerspark.streaming.sink import start_stream

SCORED_LINES = columns(
    load_id=LONG,
    line_no=INT,
    normalized_desc=TEXT,
    category_label=TEXT,
    predicted_category=TEXT,
    confidence_score=DOUBLE,
    needs_review=BOOLEAN,
)

_LINES_PER_TASK = 500_000


def load_on_arrival(
    store: Store, folder: str, every: str | None = None
) -> StreamingQuery:
    """Stage each CSV file that appears in `folder` exactly once."""
    lines_df = stream_lines(store.spark, folder)
    return start_stream(
        lines_df, store, "load", _make_batch_loader(store, folder, every), every
    )


def insert_on_arrival(
    store: Store,
    staged: DataFrame,
    run_time: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Insert each new transaction in the staged stream once, stamped with `run_time` or the batch's processing time."""
    return start_stream(
        staged,
        store,
        "insert",
        lambda batch_df: insert_new(store, batch_df, _resolve_run_time(run_time)),
        every,
    )


def categorize_on_arrival(
    store: Store,
    folder: str,
    embedder: Embedder | EmbeddingService = trigram_vectors,
    run_time: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load incoming CSV files, then embed, score and insert their new transactions.

    Each batch is append-only and uses the model that is active when it runs. The embedder must
    match the one used for the store's vectors and model.
    """
    check_embedder_matches(store, embedder)
    _check_embedder_compatibility(store.models.load(), embedder)
    load_batch = _make_batch_loader(store, folder, every, run_time)

    def insert_batch(staged_df: DataFrame) -> RowCounts:
        quarantine(store, staged_df)
        new_df = get_new_transactions(
            staged_df, store.transactions.read(), _resolve_run_time(run_time)
        )
        with temporary_table(store.transactions.conformed(new_df)) as transactions_df:
            # With an embedding function, recomputing a batch's vectors is faster than looking up stored ones.
            reuse_vectors = isinstance(embedder, EmbeddingService)
            embedding_result = embed_texts(
                store,
                transactions_df.where(is_pending_embedding()),
                embedder,
                reuse=reuse_vectors,
            )
            embedding_result.check()
            embedded_df = with_text_vectors(
                transactions_df,
                embedding_result.pointers,
                choose_lookup_join(embedding_result.pointers),
            )
            return RowCounts(
                rows_out=store.transactions.append(with_scores(store, embedded_df))
            )

    def categorize_batch(batch_df: DataFrame) -> None:
        load_batch(batch_df)
        process_staged_batches(store, insert_batch)

    return start_stream(
        stream_lines(store.spark, folder), store, "categorize", categorize_batch, every
    )


def scored_lines(store: Store) -> KeyedTable:
    return store.keyed_table("scored_lines", SCORED_LINES, LINE_KEY)


def score_on_arrival(
    store: Store,
    staged: DataFrame,
    embedder: Embedder = trigram_vectors,
    threshold: float = REVIEW_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Score staged lines that have a description with the saved model and append them to `scored_lines`.

    Each distinct text in a batch is embedded and scored only once.
    """
    model = store.models.load()
    if model is None:
        raise FileNotFoundError(f"No model has been saved in {store.root}.")
    _check_embedder_compatibility(model, embedder)

    def score_batch(batch_df: DataFrame) -> None:
        num_tasks = compute_task_count(store.spark, batch_df.count(), _LINES_PER_TASK)
        texts_df = batch_df.select("normalized_desc").distinct().repartition(num_tasks)
        predictions_df = texts_df.withColumn(
            "top", model.top(embed_column(col("normalized_desc"), embedder))
        )
        scored_df = lookup(batch_df.distinct(), predictions_df, ["normalized_desc"])
        result_df = scored_df.select(
            "*",
            *prediction_columns(),
            (col("top.prob") < threshold).alias("needs_review"),
        )
        scored_lines(store).append_missing(result_df.drop("top"))

    description = col("txn_description")
    descriptions_df = staged.where(description.isNotNull()).select(
        *LINE_KEY,
        normalized_description(description).alias("normalized_desc"),
        "category_label",
    )
    return start_stream(descriptions_df, store, "score", score_batch, every)


def _make_batch_loader(
    store: Store, folder: str, every: str | None, loaded_at: datetime | None = None
) -> Callable[[DataFrame], None]:
    """Return a micro-batch loader for one stream that also loads zero-byte files.

    Those files only appear in a directory listing. An `availableNow` stream needs that listing only once.
    """
    batch_counter = count()

    def load_batch(lines_df: DataFrame) -> None:
        if every or not next(batch_counter):
            lines_df = lines_df.unionByName(
                create_empty_file_lines(list_files(lines_df.sparkSession, folder))
            )
        load_lines(store, lines_df, loaded_at)

    return load_batch


def _check_embedder_compatibility(
    model: Classifier | None, embedder: Embedder | EmbeddingService
) -> None:
    if model and get_embedder_name(embedder) not in model.embedders:
        raise EmbedderMismatch(
            f"The saved model has not learned from vectors of {get_embedder_name(embedder)}."
        )


def _resolve_run_time(run_time: datetime | None) -> datetime:
    return run_time or datetime.now(timezone.utc)
