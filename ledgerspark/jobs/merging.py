"""Merge labels, predictions, vectors and taxonomy changes into the analytics table.

Each source is reduced to one narrow row per key and joined to the narrow transactions table, using a
broadcast join if its measured size allows and salting hot keys otherwise. Every merge is atomic, and
none rewrites a stored vector or inserts or deletes transactions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from ledgerspark.functions.vectors import checksum
from ledgerspark.operators import taxonomy, updates
from ledgerspark.operators.feedback import get_latest_decisions
from ledgerspark.operators.joins import (
    JoinStrategy,
    broadcast_if_small,
    lookup,
    choose_lookup_join,
    prefilter_by_keys,
    split_lookup,
)
from ledgerspark.operators.scores import get_latest_predictions
from ledgerspark.runtime import cached, use_sort_settings
from ledgerspark.schemas import ID
from ledgerspark.sources.store import Store
from ledgerspark.sources.table import UpdateResult, has_large_files
from ledgerspark.sources.taxonomy import current_terms, filter_valid_versions


def backfill_labels(store: Store, staged: DataFrame) -> UpdateResult:
    """Backfill missing labels from later deliveries of the same id."""
    return merge(
        store, updates.late_labels(staged), updates.with_late_labels, col("backfilled")
    )


def merge_feedback(store: Store, feedback: DataFrame) -> UpdateResult:
    """Apply the latest decision for each id, unless a more recent one has already been merged.

    Events with no matching transaction are written to `unmatched_feedback`.
    """
    stored_ids = prefilter_by_keys(
        store.transactions.read().select(ID), feedback, [ID]
    ).distinct()
    store.unmatched_feedback.append_missing(
        lookup(feedback, stored_ids, [ID], "left_anti").distinct()
    )
    return merge(
        store,
        get_latest_decisions(feedback),
        updates.with_decisions,
        col("decided_now"),
    )


def merge_scores(store: Store, scores: DataFrame) -> UpdateResult:
    """Fill in missing predictions from raw classifier output, leaving existing ones unchanged."""
    return merge(
        store, get_latest_predictions(scores), updates.with_predictions, col("merged")
    )


def rescore_from_newest(store: Store, scores: DataFrame) -> UpdateResult:
    """Overwrite the predictions for all ids scored by the latest model in `scores`."""
    latest_scores = scores.where(
        col("model_id") == lit(scores.agg(F.max("model_id")).first()[0])
    )
    return merge(
        store,
        get_latest_predictions(latest_scores),
        partial(updates.with_predictions, replace=True),
        col("merged"),
    )


def apply_vector_batch(store: Store, batch: DataFrame) -> UpdateResult:
    """Update vectors by id. Rows with duplicate ids in the batch are skipped and written to `conflicting_vectors`.

    The vectors are stored first, so that only their pointers are grouped by id, cached and joined.
    """
    with cached(
        updates.resolve_vector_updates(
            store.analytics.with_pointers(updates.with_fallback_vectors(batch))
        )
    ) as resolved:
        conflicting_ids = broadcast_if_small(
            resolved.where(col("outcome") == "conflict").select(ID)
        )
        rejected_groups = lookup(batch, conflicting_ids, [ID], "left_semi").groupBy(
            ID, "text_embedding"
        )
        rejected_counts = rejected_groups.agg(count("*").alias("copies"))
        store.conflicting_vectors.append(
            rejected_counts.subtract(store.conflicting_vectors.read())
        )
        return merge(
            store, resolved, updates.with_offered_vectors, isnotnull("outcome")
        )


def reuse_vectors(store: Store) -> UpdateResult:
    """Fill pending rows with an existing vector for the same description."""
    candidates = updates.find_reusable_vectors(store.transactions.read())
    latest = updates.get_latest_reusable_vectors(
        store.analytics.measured(candidates, checksum=checksum(col("text_embedding")))
    )
    return merge(store, latest, updates.with_text_vectors, col("embedded_now"))


def migrate_to_taxonomy(store: Store, versions: DataFrame) -> UpdateResult:
    """Map labels and predictions to the current taxonomy. This is a no-op if there is no valid version."""
    if filter_valid_versions(versions).isEmpty():
        unchanged = store.transactions.read().withColumn(
            "prediction_cleared", lit(False)
        )
        return store.transactions.update(unchanged, lit(False))
    return merge(
        store,
        taxonomy.build_alias_lookup(current_terms(versions)),
        taxonomy.migrated,
        col("migrated"),
    )


def merge(
    store: Store,
    source: DataFrame,
    update_fn: Callable[[DataFrame, DataFrame, JoinStrategy], DataFrame],
    is_changed: Column,
    is_pending: Column | None = None,
) -> UpdateResult:
    """Update the transactions with `update_fn(transactions, source, join)` if any resulting row matches `is_changed`.

    If `source` was materialized for only the rows matching `is_pending`, the merge is delegated to `update_pending_rows`.
    """
    if is_pending is not None:
        return update_pending_rows(
            store,
            is_pending,
            lambda df, fallback_join: update_fn(
                df, source, choose_lookup_join(source, fallback_join)
            ),
            is_changed,
            source,
        )
    with cached(source):
        return store.transactions.update(
            update_fn(store.transactions.read(), source, choose_lookup_join(source)),
            is_changed,
        )


def update_pending_rows(
    store: Store,
    is_pending: Column,
    update_fn: Callable[[DataFrame, JoinStrategy], DataFrame],
    is_changed: Column,
    source: DataFrame | None = None,
) -> UpdateResult:
    """Update the transactions with `update_fn(transactions, fallback_join)`, whose join looks up only pending rows.

    Nothing is written if no rows are pending, or if `source` is given but empty. The stored files are already
    partitioned by day and sorted, so only rows shuffled by the join are repartitioned. Once the files become
    small, all rows are repartitioned to compact them, keeping the file count proportional to the table size.
    """
    table = store.transactions
    df = table.read()
    fallback_join = partial(split_lookup, wanted=is_pending)
    row_count = df.count()
    if preserve_layout := has_large_files(df, row_count):
        fallback_join = partial(fallback_join, regroup=table.gathered)
    updated = update_fn(df, fallback_join)
    with use_sort_settings(store.spark, row_count):
        return table.update(
            updated,
            is_changed,
            df.where(is_pending) if source is None else source,
            preserve_layout,
        )
