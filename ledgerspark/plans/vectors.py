"""Compute, apply and audit description embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from ledgerspark.embedding.embedder import Embedder
from ledgerspark.embedding.service import EmbeddingService
from ledgerspark.embedding.trigrams import compute_trigram_weights, trigram_vectors
from ledgerspark.functions.pointers import is_pending_embedding
from ledgerspark.functions.vectors import checksum, dimensions
from ledgerspark.jobs.embedding import embed_pending, requeue_vectors
from ledgerspark.jobs.merging import apply_vector_batch, reuse_vectors
from ledgerspark.jobs.switching import switch_store_embedder
from ledgerspark.operators import backlog
from ledgerspark.plans.workspace import create_store_with_history
from ledgerspark.schemas import ID
from ledgerspark.sources.datasets import read_analytics, read_table
from ledgerspark.sources.store import Store
from ledgerspark.sources.table import UpdateResult


def embed_pending_rows(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder | EmbeddingService = trigram_vectors,
) -> DataFrame:
    """Embed rows that have a description but no vector, and return every row's vector size and checksum."""
    store = create_store_with_history(spark, data_dir)
    result_df = _with_fingerprints(store, embed_pending(store, embedder))
    return result_df.select(ID, "normalized_desc", "embedded_now", "dims", "checksum")


def switch_embedder(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder | EmbeddingService = trigram_vectors,
) -> DataFrame:
    """Switch the store's embedder, retrain and score, then return every row with its new vector size and checksum."""
    store = create_store_with_history(spark, data_dir)
    gate, update = switch_store_embedder(store, embedder)
    return _with_fingerprints(store, update).select(
        ID,
        "normalized_desc",
        "user_feedback_cat",
        lit(gate.passed).alias("switched"),
        "dims",
        "checksum",
        "scored_now",
        "predicted_category",
        "confidence_score",
    )


def update_vectors_from_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch of embedding results by transaction ID and return the outcome for every stored row."""
    store = create_store_with_history(spark, data_dir)
    result_df = _with_fingerprints(
        store, apply_vector_batch(store, read_table(spark, data_dir, "temp_embeddings"))
    )
    return result_df.select(
        ID, coalesce("outcome", lit("untouched")).alias("outcome"), "dims", "checksum"
    )


def reuse_stored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill vectors from rows with the same text and return each pending text with its source row ID, if any."""
    result_df = reuse_vectors(create_store_with_history(spark, data_dir)).read()
    backlog_df = result_df.where(col("embedded_now") | is_pending_embedding())
    counts_df = backlog_df.groupBy("normalized_desc", "donor_id", "checksum").agg(
        count("*").alias("pending_rows")
    )
    return counts_df.select("normalized_desc", "pending_rows", "donor_id", "checksum")


def embed_trigram_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offline trigram vector for each distinct description, one row per non-zero hash bucket."""
    return compute_trigram_weights(read_analytics(spark, data_dir))


def embed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IDs whose returned vector count differs from their pending row count."""
    return backlog.find_batch_mismatches(
        read_analytics(spark, data_dir), read_table(spark, data_dir, "temp_embeddings")
    )


def one_match_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that match multiple source rows, which would fail a strict vector update or prediction merge."""
    batch_df, scores_df = (
        read_table(spark, data_dir, name)
        for name in ("temp_embeddings", "class_scores")
    )
    return backlog.find_multiple_matches(
        read_analytics(spark, data_dir), batch_df, scores_df
    )


def pending_work_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedding and scoring backlog per posting date."""
    return backlog.count_pending_by_day(read_analytics(spark, data_dir))


def vector_health_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fallback, wrong-sized and non-finite vectors, which the training gate does not reject."""
    return backlog.summarize_vector_health(read_analytics(spark, data_dir))


def requeue_broken_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear invalid vectors and their predictions so the next run recomputes them, and return all rows."""
    store = create_store_with_history(spark, data_dir)
    result_df = _with_fingerprints(store, requeue_vectors(store))
    return result_df.select(
        ID, "requeued", "dims", "predicted_category", "confidence_score"
    )


def approx_distinct_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct description counts to budget for an embedding service."""
    return backlog.estimate_distinct_descriptions(read_analytics(spark, data_dir))


def _with_fingerprints(store: Store, update: UpdateResult) -> DataFrame:
    vector = col("text_embedding")
    metrics_df = store.analytics.measured(
        update.read(), dims=dimensions(vector), checksum=checksum(vector)
    )
    return metrics_df.fillna(0, ["dims"]).withColumn("checksum", zeroifnull("checksum"))
