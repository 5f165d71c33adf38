"""User label feedback: current labels, label history and comparison with model predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, struct, when

from ledgerspark.functions.scores import top_entry
from ledgerspark.operators.joins import last_per_key
from ledgerspark.operators.ordered import (
    RangePartitionedRows,
    max_before,
    min_after,
    sum_before,
)
from ledgerspark.schemas import ID

DECISION_ORDER = ("given_at", "feedback_id")


def get_latest_decisions(feedback: DataFrame) -> DataFrame:
    """Return the latest decision per id by event time, regardless of arrival order."""
    return last_per_key(_filter_feedback_with_id(feedback), [ID], DECISION_ORDER)


def build_label_history(feedback: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which an id's label was unchanged or withdrawn."""
    decisions = last_per_key(
        _filter_feedback_with_id(feedback), [ID, "given_at"], ["feedback_id"]
    ).drop("feedback_id")
    previous = col("previous")
    intervals = (
        RangePartitionedRows.of(decisions, [ID], ["given_at"])
        .running(previous=max_before(struct("given_at", "category")))
        .where(previous.isNull() | ~previous.category.eqNullSafe(col("category")))
        .running(earlier=sum_before(lit(1)), valid_to=min_after(col("given_at")))
    )
    return intervals.frame().select(
        ID,
        (col("earlier") + 1).cast("int").alias("version_no"),
        "category",
        col("given_at").alias("valid_from"),
        "valid_to",
    )


def join_predictions_as_of(feedback: DataFrame, scores: DataFrame) -> DataFrame:
    """Join each decision to the latest prediction made at or before it, and report whether they agree.

    This as-of join unions both event types into one timeline and forward-fills the prediction,
    avoiding a many-to-many join between an id's decisions and scores.
    """
    top = col("top")
    candidate = when(
        top.isNotNull(), struct(bitwise_not("model_id").alias("age"), "top", "model_id")
    )
    predictions = (
        scores.withColumn("top", top_entry(col("probs")))
        .groupBy(ID, col("scored_at").alias("at"))
        .agg(F.min(candidate).alias("made"))
        .where(col("made").isNotNull())
    )
    decisions = feedback.select(
        ID, col("given_at").alias("at"), "feedback_id", "category"
    ).distinct()
    has_id = col(ID).isNotNull()
    # Predictions have a null feedback_id, so they sort before decisions with the same timestamp.
    timeline = RangePartitionedRows.of(
        predictions.unionByName(decisions.where(has_id), allowMissingColumns=True),
        [ID],
        ["at", "feedback_id"],
    )
    latest_prediction = max_before(when(col("made").isNotNull(), struct("at", "made")))
    joined = (
        timeline.running(latest=latest_prediction)
        .frame()
        .where(col("feedback_id").isNotNull())
    )
    prediction = col("latest.made")
    verdict = (
        when(col("category").isNull(), "withdrawn")
        .when(prediction.isNull(), "unscored")
        .when(col("category") == prediction.top.label, "confirmed")
        .otherwise("corrected")
    )
    return joined.unionByName(
        decisions.where(~has_id), allowMissingColumns=True
    ).select(
        "feedback_id",
        prediction.model_id.alias("model_id"),
        prediction.top.label.alias("predicted_category"),
        prediction.top.prob.alias("confidence_score"),
        verdict.alias("verdict"),
    )


def _filter_feedback_with_id(feedback: DataFrame) -> DataFrame:
    return feedback.where(col(ID).isNotNull()).select(
        ID, "feedback_id", "category", "given_at"
    )
