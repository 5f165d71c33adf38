"""Tests for the cost of adding embeddings and predictions to pending rows, using synthetic transactions."""

from pyspark.sql.functions import col, lit, md5, when

from ledgerspark.jobs.embedding import embed_pending
from ledgerspark.operators import joins
from ledgerspark.runtime import configured
from ledgerspark.schemas import ANALYTICS
from tests.support.rows import frame, make_stored_row
from tests.support.sessions import data_files, shuffled_bytes

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def add_shops(store):
    """Append transactions with 60 distinct descriptions (three of them frequent) and five null descriptions."""
    texts = [f"SHOP {n if n < 60 else n % 3}" for n in range(120)] + [None] * 5
    rows = [
        make_stored_row(f"T{n}", normalized_desc=text, user_feedback_cat=f"C{n % 3}")
        for n, text in enumerate(texts)
    ]
    store.analytics.append(frame(store.spark, ANALYTICS, rows))


def test_non_pending_rows_are_preserved_but_not_shuffled(spark):
    input_df = spark.range(50_000).select(
        col("id").alias("key"), md5(col("id").cast("string")).alias("name")
    )
    lookup_df = spark.range(200).select(col("id").alias("key"), lit(1).alias("value"))

    def measure_lookup(condition):
        bytes_before = shuffled_bytes(spark)
        joined = joins.split_lookup(input_df, lookup_df, ["key"], condition).toArrow()
        return (
            len(joined),
            len(joined["value"].drop_null()),
            shuffled_bytes(spark) - bytes_before,
        )

    with configured(spark, NO_BROADCAST):
        partial_metrics = measure_lookup(when(col("key") < 100, True))
        full_metrics = measure_lookup(None)
    assert (partial_metrics[:2], full_metrics[:2]) == ((50_000, 100), (50_000, 200))
    assert partial_metrics[2] < full_metrics[2] / 10


def test_embed_pending_compacts_small_files(store):
    for _ in range(3):
        add_shops(store)
    embed_pending(store)
    assert len(data_files(store.transactions)) == 1
