"""Streaming jobs over label feedback: each transaction's current label and each model's live accuracy.

Feedback events may arrive weeks late and none may be dropped, so there is no watermark. History is
persisted in tables instead of in streaming state.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions.dates import utc_day
from ledgerspark.functions.scores import top_entry
from ledgerspark.operators.feedback import DECISION_ORDER
from ledgerspark.operators.joins import last_per_key, lookup
from ledgerspark.runtime import cached
from ledgerspark.schemas import DATE, BOOLEAN, ID, TIMESTAMP, LONG, TEXT, columns
from ledgerspark.sources.store import Store
from ledgerspark.sources.table import KeyedTable, Table
from ledgerspark.streaming.sink import start_stream

DECISIONS = columns(
    transaction_id=TEXT, feedback_id=LONG, category=TEXT, given_at=TIMESTAMP
)
CURRENT_LABELS = columns(DECISIONS, n_events=LONG)
PREDICTION_SPANS = columns(
    transaction_id=TEXT,
    model_id=LONG,
    prediction=TEXT,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
)
MATCHES = columns(model_id=LONG, feedback_id=LONG, feedback_day=DATE, agreed=BOOLEAN)

# A label decision matches predictions made at most this long before it.
RESPONSE_WINDOW = timedelta(days=30)
_RESPONSE_WINDOW_MICROS = RESPONSE_WINDOW // timedelta(microseconds=1)


def current_labels(store: Store) -> DataFrame:
    """Return each transaction's latest decision. Upserts append a new state, so the row with the most events is current."""
    return last_per_key(_get_label_states_table(store).read(), [ID], ["n_events"])


def track_current_labels(
    store: Store, feedback: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `current_labels`, recomputing the label of each ID in a batch from its full event history."""
    events_table = store.keyed_table("label_events", DECISIONS, [ID, "feedback_id"])

    def upsert_batch(batch_df: DataFrame) -> None:
        with cached(batch_df.distinct()) as incoming_df:
            events_table.append_missing(incoming_df)
            events_by_id = lookup(
                events_table.near(incoming_df),
                incoming_df.select(ID).distinct(),
                [ID],
                "left_semi",
            ).groupBy(ID)
            latest_df = events_by_id.agg(
                F.max(struct(*DECISION_ORDER, "category")).alias("last"),
                count("*").alias("n_events"),
            )
            _get_label_states_table(store).append(
                latest_df.select(ID, "last.*", "n_events")
            )

    valid_feedback_df = feedback.where(col(ID).isNotNull()).select(*DECISIONS.names)
    return start_stream(valid_feedback_df, store, "current_labels", upsert_batch, every)


def feedback_matches(store: Store) -> Table:
    return store.table("feedback_matches", MATCHES)


def match_feedback(
    store: Store, scores: DataFrame, feedback: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Join the score and feedback streams into `feedback_matches`, regardless of arrival order.

    New rows in each batch are joined with the full history of the other stream. A match may be
    written more than once; `compute_live_accuracy` deduplicates before counting.
    """
    spans_table = store.keyed_table("prediction_spans", PREDICTION_SPANS, [ID])
    decisions_table = store.keyed_table("awaited_decisions", DECISIONS, [ID])

    def match_batch(batch_df: DataFrame) -> None:
        is_decision = col("feedback_id").isNotNull()
        with (
            cached(_build_prediction_spans(batch_df.where(~is_decision))) as spans_df,
            cached(
                batch_df.where(is_decision).select(*DECISIONS.names).distinct()
            ) as decisions_df,
        ):
            prior_decisions_df = decisions_table.near(spans_df)
            spans_table.append(spans_df)
            decisions_table.append(decisions_df)
            merged_spans_df = _build_prediction_spans(spans_table.near(decisions_df))
            matches_df = _match_decisions_to_spans(
                decisions_df, merged_spans_df
            ).unionByName(_match_decisions_to_spans(prior_decisions_df, spans_df))
            feedback_matches(store).append(_deduplicate_matches(matches_df))

    predictions_df = scores.select(
        ID,
        "model_id",
        top_entry(col("probs")).label.alias("prediction"),
        col("scored_at").alias("first_at"),
        col("scored_at").alias("last_at"),
    )
    labelled_df = feedback.where(
        col(ID).isNotNull() & col("category").isNotNull()
    ).select(*DECISIONS.names)
    combined_df = predictions_df.unionByName(labelled_df, allowMissingColumns=True)
    return start_stream(combined_df, store, "feedback_matches", match_batch, every)


def compute_live_accuracy(matches_df: DataFrame) -> DataFrame:
    """Count the decisions that matched a prediction and those that agreed with one, per model and feedback day."""
    by_model_day = _deduplicate_matches(matches_df).groupBy("model_id", "feedback_day")
    return by_model_day.agg(
        count("*").alias("matched_events"), count_if("agreed").alias("agreed_events")
    )


def _get_label_states_table(store: Store) -> KeyedTable:
    return store.keyed_table("label_states", CURRENT_LABELS, [ID])


def _deduplicate_matches(matches_df: DataFrame) -> DataFrame:
    return matches_df.groupBy("model_id", "feedback_day", "feedback_id").agg(
        bool_or("agreed").alias("agreed")
    )


def _period_start(timestamp_col: str) -> Column:
    micros = unix_micros(timestamp_col)
    return micros - pmod(micros, lit(_RESPONSE_WINDOW_MICROS))


def _build_prediction_spans(predictions_df: DataFrame) -> DataFrame:
    """Collapse identical predictions in each `RESPONSE_WINDOW`-sized period to their first and last timestamps.

    Their response windows overlap, so together they cover one contiguous span. This limits join
    fan-out to a few rows per decision, no matter how often an ID is scored.
    """
    by_period = predictions_df.groupBy(
        ID, "model_id", "prediction", _period_start("first_at")
    )
    spans_df = by_period.agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    return spans_df.where(col("prediction").isNotNull()).select(*PREDICTION_SPANS.names)


def _match_decisions_to_spans(
    decisions_df: DataFrame, spans_df: DataFrame
) -> DataFrame:
    span_period = _period_start("first_at")
    binned_spans_df = spans_df.withColumn(
        "period", explode(array(span_period, span_period + _RESPONSE_WINDOW_MICROS))
    )
    is_in_window = unix_micros("given_at").between(
        unix_micros("first_at"), unix_micros("last_at") + _RESPONSE_WINDOW_MICROS
    )
    return (
        lookup(
            decisions_df.withColumn("period", _period_start("given_at")),
            binned_spans_df,
            [ID, "period"],
            "inner",
        )
        .where(is_in_window)
        .select(
            "model_id",
            "feedback_id",
            utc_day(col("given_at")).alias("feedback_day"),
            (col("category") == col("prediction")).alias("agreed"),
        )
    )
