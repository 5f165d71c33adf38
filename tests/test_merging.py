"""Test invariants of merges into the analytics table that their query results do not cover."""

import re

import pytest
from pyspark.sql.functions import md5, struct, to_json

from ledgerspark.jobs import merging
from ledgerspark.operators import joins
from ledgerspark.runtime import configured
from ledgerspark.schemas import ANALYTICS, ID, LABEL_FEEDBACK, VECTOR_BATCH
from ledgerspark.sources.datasets import read_analytics, read_table
from tests.support.comparing import values
from tests.support.rows import axis_vector, decision, frame, after_noon, make_stored_row
from tests.support.sessions import plans_run

LABEL_COLUMNS = ["user_feedback_cat"]
PREDICTION_COLUMNS = ["predicted_category", "confidence_score"]
VECTOR_COLUMNS = ["text_embedding"]

MERGES = {
    "late_labels": (merging.backfill_labels, ["raw_transactions"], LABEL_COLUMNS),
    "feedback": (merging.merge_feedback, ["label_feedback"], LABEL_COLUMNS),
    "scores": (merging.merge_scores, ["class_scores"], PREDICTION_COLUMNS),
    "newest_scores": (
        merging.rescore_from_newest,
        ["class_scores"],
        PREDICTION_COLUMNS,
    ),
    "vector_batch": (merging.apply_vector_batch, ["temp_embeddings"], VECTOR_COLUMNS),
    "stored_vectors": (merging.reuse_vectors, [], VECTOR_COLUMNS),
    "taxonomy": (
        merging.migrate_to_taxonomy,
        ["taxonomy_versions"],
        LABEL_COLUMNS + PREDICTION_COLUMNS,
    ),
}


def row_hashes(df):
    return values(df.select(md5(to_json(struct("*"))).alias("row")), "row")


@pytest.mark.parametrize("name", MERGES)
def test_merge_is_idempotent_and_updates_only_target_columns(
    spark, store, odd_data, name
):
    merge, source_names, target_columns = MERGES[name]
    source_dfs = [
        read_table(spark, odd_data, source_name) for source_name in source_names
    ]
    table = store.analytics
    original_df = read_analytics(spark, odd_data)
    table.append(original_df)
    with plans_run(spark) as plans:
        merge(store, *source_dfs)
    assert ("text_embedding" in "".join(plans)) == (target_columns == VECTOR_COLUMNS)
    merged_df = table.read()
    merge(store, *source_dfs)
    assert row_hashes(table.read()) == row_hashes(merged_df) != row_hashes(original_df)
    assert row_hashes(merged_df.drop(*target_columns)) == row_hashes(
        original_df.drop(*target_columns)
    )


def test_merge_result_is_same_with_and_without_broadcast(
    spark, store, second_store, odd_data, monkeypatch
):
    def merge_and_hash_rows(target_store):
        target_store.analytics.append(read_analytics(spark, odd_data))
        with plans_run(spark) as plans:
            for merge, (source_name,), _ in map(
                MERGES.get, ("feedback", "scores", "taxonomy")
            ):
                merge(target_store, read_table(spark, odd_data, source_name))
        assert plans and "text_embedding" not in "".join(plans)
        return row_hashes(target_store.transactions.read())

    broadcast_hashes = merge_and_hash_rows(store)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert merge_and_hash_rows(second_store) == broadcast_hashes


def test_late_arriving_feedback_does_not_overwrite_newer_feedback(spark, store):
    store.analytics.append(
        frame(
            spark,
            ANALYTICS,
            [make_stored_row(key, user_feedback_cat="Old") for key in "ABC"],
        )
    )
    first_batch = [
        decision(1, "A", "Food", after_noon(days=1)),
        decision(5, "B", None),
        decision(3, "C", "Food"),
    ]
    late_batch = [
        decision(2, "A", "Fuel"),
        decision(4, "B", "Fuel"),
        decision(6, "C", "Travel"),
    ]
    for events in (first_batch, late_batch):
        merging.merge_feedback(store, frame(spark, LABEL_FEEDBACK, events))
    assert values(store.transactions.read(), ID, "user_feedback_cat") == [
        ("A", "Food"),
        ("B", None),
        ("C", "Travel"),
    ]


def test_unmatched_feedback_is_quarantined_once(spark, store):
    store.analytics.append(frame(spark, ANALYTICS, [make_stored_row("A")]))
    events = [
        decision(1, "A", "Food"),
        decision(2, None, "Food"),
        decision(3, "a", "Food"),
    ]
    for _ in range(2):
        merging.merge_feedback(store, frame(spark, LABEL_FEEDBACK, events * 2))
    assert values(store.unmatched_feedback.read(), "feedback_id") == [2, 3]


def test_vectors_with_duplicate_ids_are_quarantined_once(spark, store):
    store.analytics.append(
        frame(spark, ANALYTICS, [make_stored_row("A"), make_stored_row("B")])
    )
    batch_df = frame(
        spark,
        VECTOR_BATCH,
        [{ID: key, "text_embedding": axis_vector(0)} for key in "ABB"],
    )
    for _ in range(2):
        merging.apply_vector_batch(store, batch_df)
    assert values(store.analytics.read(), ID, "text_embedding") == [
        ("A", axis_vector(0)),
        ("B", None),
    ]
    assert values(store.conflicting_vectors.read(), ID, "copies") == [("B", 2)]


def test_vector_batch_is_cached_and_grouped_by_id_without_embedding_column(
    spark, store, odd_data
):
    store.analytics.append(read_analytics(spark, odd_data))
    with plans_run(spark) as plans:
        merging.apply_vector_batch(
            store, read_table(spark, odd_data, "temp_embeddings")
        )
    plan_nodes = "".join(plans).split("\n\n")
    for pattern in (
        r"^\(\d+\) InMemoryRelation",
        rf"hashpartitioning\({ID}#\d+, \d+\)",
    ):
        matching_nodes = [node for node in plan_nodes if re.search(pattern, node)]
        assert matching_nodes and not any(
            "text_embedding" in node for node in matching_nodes
        )
