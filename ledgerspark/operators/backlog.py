"""Monitoring for embedding and scoring: pending work, batch reconciliation and data quality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from ledgerspark.functions import vectors
from ledgerspark.functions.dates import utc_month
from ledgerspark.functions.rows import (
    is_embedded,
    is_labelled,
    is_predicted,
    needs_prediction,
    needs_vector,
)
from ledgerspark.operators.joins import last_per_key
from ledgerspark.schemas import ID

# Minimum number of labelled embeddings required to train a model.
MIN_TRAINING_ROWS = 500

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def check_training_gate(
    analytics: DataFrame, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Return a one-row summary of how many labelled rows have an embedding and whether that is enough to train."""
    counts = analytics.agg(
        count("*").alias("total_rows"),
        count_if(is_labelled()).alias("labelled_rows"),
        count_if(is_labelled() & col("text_embedding").isNotNull()).alias("loose_rows"),
        count_if(is_labelled() & is_embedded()).alias("gate_rows"),
    )
    return counts.withColumn("passed", col("gate_rows") >= min_rows)


def count_pending_by_day(analytics: DataFrame) -> DataFrame:
    """Count rows per posting date that are pending embedding, are pending prediction or can never be embedded."""
    description = col("normalized_desc")
    return analytics.groupBy("posting_date").agg(
        count("*").alias("n_rows"),
        count_if(needs_vector()).alias("pending_embedding"),
        count_distinct(when(needs_vector(), description)).alias("pending_texts"),
        count_if(description.isNull() & ~is_embedded()).alias("never_embeddable"),
        count_if(needs_prediction()).alias("pending_prediction"),
        count_if(needs_prediction() & ~is_labelled()).alias("pending_unlabelled"),
    )


def estimate_distinct_descriptions(analytics: DataFrame) -> DataFrame:
    """Estimate the number of distinct descriptions per ingestion month and cumulatively."""
    # Hash first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("normalized_desc"), _SKETCH_BITS)
    monthly_sketches = (
        analytics.where(col("normalized_desc").isNotNull())
        .groupBy(utc_month(col("ingestion_timestamp")).alias("month"))
        .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
    )
    # The unpartitioned window holds only one sketch of at most 16 KB per calendar month.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month"))
    return monthly_sketches.select(
        "month",
        "n_rows",
        hll_sketch_estimate("sketch").alias("distinct_texts"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_texts_to_date"),
    )


def summarize_vector_health(analytics: DataFrame) -> DataFrame:
    """Count rows by ingestion month and vector state, with the min and max L2 norm of valid vectors."""
    vector = col("text_embedding")
    with_state = analytics.withColumn("state", vectors.health(vector))
    with_norm = with_state.withColumn(
        "norm", when(col("state") == "ok", vectors.l2_norm(vector))
    )
    return with_norm.groupBy(
        utc_month(col("ingestion_timestamp")).alias("month"), "state"
    ).agg(
        count("*").alias("n_rows"),
        count_if(is_labelled()).alias("labelled_rows"),
        count_if(is_predicted()).alias("predicted_rows"),
        F.min("norm").alias("min_norm"),
        F.max("norm").alias("max_norm"),
    )


def find_batch_mismatches(analytics: DataFrame, batch: DataFrame) -> DataFrame:
    """Find ids where the number of rows pending embedding differs from the number of vectors in `batch`."""
    pending = analytics.where(needs_vector()).select(ID, lit(True).alias("asked"))
    counts = (
        pending.unionByName(batch.select(ID, lit(False).alias("asked")))
        .groupBy(ID)
        .agg(
            count_if("asked").alias("requested"),
            count_if(~col("asked")).alias("returned"),
        )
    )
    requested = col("requested")
    returned = col("returned")
    status = (
        when(returned == 0, "missing")
        .when(requested == 0, "unrequested")
        .when(returned < requested, "too_few")
        .otherwise("too_many")
    )
    return counts.where(requested != returned).withColumn("status", status)


def find_multiple_matches(
    analytics: DataFrame, batch: DataFrame, scores: DataFrame
) -> DataFrame:
    """Find existing ids with duplicate rows in the embedding batch, their latest scores or the table itself."""
    target_counts = analytics.groupBy(ID).agg(count("*").alias("target_rows"))
    latest_score_counts = last_per_key(
        scores.groupBy(ID, "model_id").count(), [ID], ["model_id"]
    )
    counts = target_counts.withColumn("transaction_analytics", col("target_rows"))
    for source, source_counts in (
        ("temp_embeddings", batch.groupBy(ID).count()),
        ("class_scores", latest_score_counts),
    ):
        duplicates = source_counts.where(col("count") > 1).select(
            ID, col("count").alias(source)
        )
        counts = counts.join(duplicates, ID, "left")
    by_source = counts.unpivot([ID, "target_rows"], None, "source", "source_rows")
    return by_source.where(col("source_rows") > 1).select(
        "source", ID, "source_rows", "target_rows"
    )
