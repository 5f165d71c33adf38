"""Updates to stored transactions. Each returns every input row exactly once and adds columns recording the changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    first,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)

from ledgerspark.functions import vectors
from ledgerspark.functions.pointers import (
    is_pending_embedding,
    has_healthy_vector,
    has_vector,
)
from ledgerspark.functions.rows import is_labelled, is_predicted
from ledgerspark.functions.text import is_non_empty
from ledgerspark.operators.feedback import DECISION_ORDER
from ledgerspark.operators.joins import (
    JoinStrategy,
    first_per_key,
    last_per_key,
    lookup,
    update_where,
)
from ledgerspark.runtime import materialize
from ledgerspark.schemas import ID, LINE_KEY


def late_labels(staged: DataFrame) -> DataFrame:
    """Return the last non-empty label delivered for each id as `late_label`."""
    labelled = staged.where(col(ID).isNotNull() & is_non_empty(col("category_label")))
    latest = last_per_key(
        labelled.select(ID, *LINE_KEY, "category_label"), [ID], LINE_KEY
    )
    return latest.select(ID, col("category_label").alias("late_label"))


def with_late_labels(
    analytics: DataFrame, late: DataFrame, join: JoinStrategy = lookup
) -> DataFrame:
    """Backfill unlabelled rows with their id's late-arriving label and flag them as `backfilled`."""
    label = col("late_label")
    can_fill = ~is_labelled() & label.isNotNull()
    return update_where(
        join(analytics, late, [ID]),
        "backfilled",
        can_fill,
        {"user_feedback_cat": label},
    ).drop(label)


def with_decisions(
    analytics: DataFrame, decisions: DataFrame, join: JoinStrategy = lookup
) -> DataFrame:
    """Set or clear labels from each id's feedback decision, if it is newer than the row's stored `decision`.

    `decided_now` flags those rows, and `changed` flags the ones whose label changed.
    """
    label = col("category")
    new_decision = col("offered")
    joined = join(
        analytics,
        decisions.select(ID, struct(*DECISION_ORDER).alias("offered"), label),
        [ID],
    )
    is_newer = coalesce(new_decision > col("decision"), new_decision.isNotNull())
    updated = update_where(joined, "decided_now", is_newer, {"decision": new_decision})
    label_changed = col("decided_now") & ~label.eqNullSafe(col("user_feedback_cat"))
    return update_where(
        updated, "changed", label_changed, {"user_feedback_cat": label}
    ).drop(label, new_decision)


def with_predictions(
    analytics: DataFrame,
    predictions: DataFrame,
    join: JoinStrategy = lookup,
    replace: bool = False,
) -> DataFrame:
    """Fill missing predictions from each id's `top` entry; with `replace`, also overwrite existing ones."""
    should_update = lit(True) if replace else ~is_predicted()
    return set_prediction(
        join(analytics, predictions, [ID]),
        "merged",
        should_update & col("top").isNotNull(),
    )


def set_prediction(df: DataFrame, flag_col: str, condition: Column) -> DataFrame:
    """Unpack `top` into prediction and confidence where `condition` holds, saving the `old_prediction`."""
    updates = {
        "predicted_category": col("top.label"),
        "confidence_score": col("top.prob"),
    }
    with_old_prediction = df.withColumn("old_prediction", col("predicted_category"))
    return update_where(with_old_prediction, flag_col, condition, updates).drop("top")


def count_category_transitions(merged: DataFrame) -> DataFrame:
    """Count the rows merged by `with_predictions` for each (old category, new category) pair."""
    return (
        merged.where("merged")
        .groupBy(
            col("old_prediction").alias("old_category"),
            col("predicted_category").alias("new_category"),
        )
        .agg(
            count("*").alias("n_rows"),
            count_if(~is_labelled()).alias("unlabelled_rows"),
            avg("confidence_score").alias("mean_confidence"),
        )
    )


def with_fallback_vectors(batch: DataFrame) -> DataFrame:
    """Replace a batch's missing or empty embeddings with the zero vector and flag them as `is_fallback`."""
    is_empty = ~vectors.has_values(col("text_embedding"))
    return update_where(
        batch, "is_fallback", is_empty, {"text_embedding": vectors.zero_vector()}
    )


def resolve_vector_updates(batch: DataFrame) -> DataFrame:
    """Return the update `outcome` and new `vector` for each id in a stored `with_fallback_vectors` batch.

    An id with multiple rows is a 'conflict' and gets no vector.
    """
    by_id = batch.groupBy(ID).agg(
        count("*").alias("rows"), first(struct("is_fallback", "vector")).alias("only")
    )
    is_conflict = col("rows") > 1
    outcome = (
        when(is_conflict, "conflict")
        .when(col("only.is_fallback"), "fallback")
        .otherwise("updated")
    )
    return by_id.select(
        ID,
        outcome.alias("outcome"),
        when(~is_conflict, col("only.vector")).alias("vector"),
    )


def with_offered_vectors(
    transactions: DataFrame, offers: DataFrame, join: JoinStrategy = lookup
) -> DataFrame:
    """Apply the output of `resolve_vector_updates`; `outcome` is null for rows with no matching update."""
    joined = join(transactions, offers.withColumnRenamed("vector", "offered"), [ID])
    return joined.withColumn("vector", coalesce("offered", "vector")).drop("offered")


def clear_invalid_vectors(transactions: DataFrame) -> DataFrame:
    """Clear invalid vectors that can be recomputed, along with their predictions, and flag the rows as `requeued`."""
    should_requeue = (
        col("normalized_desc").isNotNull() & has_vector() & ~has_healthy_vector()
    )
    null_values = dict.fromkeys(
        ["vector", "predicted_category", "confidence_score", "scored_by"], lit(None)
    )
    return update_where(transactions, "requeued", should_requeue, null_values)


def find_reusable_vectors(transactions: DataFrame) -> DataFrame:
    """Return the rows with a valid vector whose description matches a row pending embedding."""
    pending = (
        transactions.where(is_pending_embedding()).select("normalized_desc").distinct()
    )
    valid = transactions.where(has_healthy_vector()).select(
        ID, "normalized_desc", "ingestion_timestamp", "vector"
    )
    return materialize(lookup(valid, pending, ["normalized_desc"], "left_semi"))


def get_latest_reusable_vectors(candidates: DataFrame) -> DataFrame:
    """Return each description's latest `vector` and `donor_id` from `find_reusable_vectors` rows with a `checksum`."""
    age = -unix_micros("ingestion_timestamp")
    with_age = candidates.select(
        "normalized_desc",
        age.alias("age"),
        col(ID).alias("donor_id"),
        "checksum",
        "vector",
    )
    return first_per_key(
        with_age, ["normalized_desc"], ["age", "donor_id", "checksum"]
    ).drop("age")


def with_text_vectors(
    transactions: DataFrame, by_text: DataFrame, join: JoinStrategy = lookup
) -> DataFrame:
    """Fill in `vector` for pending rows by joining `by_text` on description, and flag them as `embedded_now`."""
    joined = join(
        transactions,
        by_text.withColumnRenamed("vector", "offered"),
        ["normalized_desc"],
    )
    can_fill = is_pending_embedding() & isnotnull("offered")
    return update_where(
        joined, "embedded_now", can_fill, {"vector": col("offered")}
    ).drop("offered")


def get_embedder_names(transactions: DataFrame) -> set[str]:
    """Return the names of the embedders that produced the rows' vectors."""
    return set(transactions.agg(collect_set("vector.embedder")).first()[0])
