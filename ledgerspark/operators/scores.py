"""Derive predictions from raw classifier output: (transaction_id, model_id, scored_at, probs)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from ledgerspark.functions.scores import is_probability, ranked_entries, top_entry
from ledgerspark.schemas import ID


def compute_prediction_margins(scores: DataFrame) -> DataFrame:
    """Return each row's top category and confidence, with the runner-up and the margin over it."""
    top = get("ranked", 0)
    runner_up = get("ranked", 1)
    return scores.withColumn("ranked", ranked_entries(col("probs"))).select(
        ID,
        "model_id",
        top.label.alias("predicted_category"),
        top.prob.alias("confidence_score"),
        runner_up.label.alias("runner_up"),
        (top.prob - runner_up.prob).alias("margin"),
    )


def explode_label_probabilities(scores: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per id, model and label with its highest valid `prob` and the id's `passthrough_cols`."""
    entries = scores.select(ID, "model_id", *passthrough_cols, inline("probs"))
    valid_entries = entries.where(
        col("label").isNotNull() & is_probability(col("prob"))
    )
    return valid_entries.groupBy(ID, "model_id", *passthrough_cols, "label").agg(
        F.max("prob").alias("prob")
    )


def get_predictions_per_model(scores: DataFrame) -> DataFrame:
    """Return the `top` entry for each (id, model) pair that has a valid entry."""
    predictions = scores.groupBy(ID, "model_id").agg(
        F.min(top_entry(col("probs"))).alias("top")
    )
    return predictions.where(col("top").isNotNull())


def get_latest_predictions(scores: DataFrame) -> DataFrame:
    """Return each id's `top` entry from the latest model that has a valid entry for it."""
    top = col("top")
    candidate = when(top.isNotNull(), struct(bitwise_not("model_id"), top))
    latest = (
        scores.withColumn("top", top_entry(col("probs")))
        .groupBy(ID)
        .agg(F.min(candidate).top.alias("top"))
    )
    return latest.where(top.isNotNull())


def compute_version_churn(scores: DataFrame) -> DataFrame:
    """For each pair of model versions, count the ids scored by both whose predicted category changes.

    Each id is first reduced to one prediction per model, so its collected list is bounded by the number of versions.
    """
    histories = (
        get_predictions_per_model(scores)
        .groupBy(ID)
        .agg(
            sort_array(collect_list(struct("model_id", "top.label", "top.prob"))).alias(
                "history"
            )
        )
    )
    exploded = histories.select("history", posexplode("history").alias("place", "old"))
    pairs = exploded.select(
        "old",
        explode(F.slice("history", col("place") + 2, size("history"))).alias("new"),
    )
    num_changed = count_if(col("old.label") != col("new.label"))
    return pairs.groupBy(
        col("old.model_id").alias("old_model_id"),
        col("new.model_id").alias("new_model_id"),
    ).agg(
        count("*").alias("shared_ids"),
        num_changed.alias("changed_ids"),
        (num_changed / count("*")).alias("churn"),
        count_if(col("new.prob") > col("old.prob")).alias("more_confident_ids"),
    )
