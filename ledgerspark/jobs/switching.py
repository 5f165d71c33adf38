"""Migrate an entire store to another embedder, so that its vectors and model never mix embedders."""

from __future__ import annotations

from pyspark.sql.functions import col, expr, isnotnull, lit

from ledgerspark.embedding.embedder import Embedder, get_embedder_name
from ledgerspark.embedding.service import EmbeddingService
from ledgerspark.functions.pointers import is_pending_embedding
from ledgerspark.jobs.embedding import EmbeddingAttempt, embed_texts
from ledgerspark.jobs.modelling import Gate, check_gate, train_model, with_scores
from ledgerspark.learning.classifier import NetworkSettings
from ledgerspark.operators.backlog import MIN_TRAINING_ROWS
from ledgerspark.operators.joins import choose_lookup_join, update_where
from ledgerspark.operators.updates import with_text_vectors
from ledgerspark.runtime import materialize
from ledgerspark.sources.stage_log import RowCounts
from ledgerspark.sources.store import Store
from ledgerspark.sources.table import UpdateResult


def switch_store_embedder(
    store: Store,
    embedder: Embedder | EmbeddingService,
    settings: NetworkSettings = NetworkSettings(),
    min_rows: int = MIN_TRAINING_ROWS,
) -> tuple[Gate, UpdateResult]:
    """Re-embed every row that has a description, retrain, and score the rows without a prediction.

    Rows without a description have their vector cleared. If the new vectors would fail the training data
    check, nothing is embedded or changed. Readers see the old table until a single final update, and the
    operation is idempotent. The steps are logged in `switch_log`.
    """
    log = store.switch_log
    df = store.transactions.read()
    run_id = log.next_run_id()
    with log.attempt(run_id, 1, "gate") as entry:
        gate = check_gate(df, min_rows, usable=isnotnull("normalized_desc"))
        entry.note(RowCounts(gate.rows, gate.rows if gate.passed else 0))
        if not gate.passed:
            entry.outcome, entry.error_text = "closed", str(gate)
            return gate, store.transactions.update(
                df.withColumn("scored_now", lit(False)), lit(False)
            )

    with log.attempt(run_id, 2, "embed"):
        cleared = update_where(
            df,
            "dropped",
            col("vector.embedder") != get_embedder_name(embedder),
            {"vector": lit(None)},
        )
        embeddings = embed_texts(
            store,
            cleared.where(is_pending_embedding()),
            embedder,
            EmbeddingAttempt(run_id),
        )
        embeddings.check()
        reembedded = materialize(
            with_text_vectors(
                cleared, embeddings.pointers, choose_lookup_join(embeddings.pointers)
            )
        )
    with log.attempt(run_id, 3, "train"):
        train_model(store, settings, reembedded)
    with log.attempt(run_id, 4, "score_merge") as entry:
        is_changed = expr("dropped OR embedded_now OR scored_now")
        update = store.transactions.update(with_scores(store, reembedded), is_changed)
        entry.note(RowCounts(update.changed_rows, update.changed_rows))
    return gate, update
