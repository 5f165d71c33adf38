"""Tests for the split lookup, which broadcasts hot keys and shuffles only the remaining rows."""

import pytest
from pyspark.sql.functions import col, lit, md5, nullif, when

from ledgerspark.jobs.categorize import RunSettings, categorize
from ledgerspark.learning.classifier import NetworkSettings
from ledgerspark.operators import joins
from ledgerspark.runtime import configured
from ledgerspark.schemas import ANALYTICS
from tests.support.comparing import assert_same_rows
from tests.support.rows import NOON, frame, make_stored_row
from tests.support.sessions import plans_run, shuffled_bytes

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_skewed_df(spark, num_rows):
    """Return a skewed DataFrame and a lookup table to join it with.

    Every twentieth row uses its ID as the join key. The rest share seven hot keys, one of which is null.
    """
    key = when(col("id") % 20 == 0, col("id")).otherwise(nullif(col("id") % 7, lit(0)))
    skewed_df = spark.range(num_rows).select(
        md5(col("id").cast("string")).alias("name"), key.alias("key")
    )
    return skewed_df, spark.range(2, 1_000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


@pytest.mark.parametrize(
    ("bound", "size"),
    [("_MOST_HOT_KEYS", 100), ("_MOST_HOT_KEYS", 3), ("BROADCAST_BYTES", 0)],
)
def test_split_lookup_matches_left_join_for_any_broadcast_limit(
    spark, monkeypatch, bound, size
):
    monkeypatch.setattr(joins, bound, size)
    skewed_df, lookup_df = make_skewed_df(spark, 2_000)
    expected_df = skewed_df.join(lookup_df, "key", "left").select(
        "name", "key", "value"
    )
    assert_same_rows(
        joins.split_lookup(skewed_df, lookup_df, ["key"]).toArrow(),
        expected_df.toArrow(),
    )


def test_hot_key_rows_are_not_shuffled(spark):
    def measure_shuffle_bytes(join_fn):
        bytes_before = shuffled_bytes(spark)
        join_fn(*make_skewed_df(spark, 100_000), ["key"]).write.format("noop").mode(
            "append"
        ).save()
        return shuffled_bytes(spark) - bytes_before

    with configured(spark, NO_BROADCAST):
        assert (
            measure_shuffle_bytes(joins.split_lookup)
            < measure_shuffle_bytes(joins.salted_lookup) / 4
        )


def test_categorize_uses_split_lookup_when_texts_exceed_broadcast_limit(
    spark, store, second_store, monkeypatch
):
    def run_categorize(target_store):
        texts = [f"SHOP {n if n < 60 else n % 3}" for n in range(120)] + [None] * 5
        rows = [
            make_stored_row(
                f"T{n}", normalized_desc=text, user_feedback_cat=f"C{n % 3}"
            )
            for n, text in enumerate(texts)
        ]
        target_store.analytics.append(frame(spark, ANALYTICS, rows))
        categorize(
            target_store,
            settings=RunSettings(
                NOON, min_training_rows=1, network=NetworkSettings(max_epochs=1)
            ),
        )
        return target_store.view().toArrow()

    broadcast_result = run_categorize(store)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2_000)
    with plans_run(spark) as plans:
        assert_same_rows(run_categorize(second_store), broadcast_result)
    assert plans and not any("_salt" in plan for plan in plans)
