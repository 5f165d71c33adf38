import re
import shutil
from datetime import date
from decimal import Decimal
from math import nan

import pytest
from pyspark.sql.functions import col, lit, nullif, raise_error, when

from ledgerspark.operators.joins import update_where
from ledgerspark.schemas import ANALYTICS, ID, LONG, columns
from ledgerspark.sources.files import Folder
from ledgerspark.sources.store import Store
from tests.support.comparing import assert_same_rows, values
from tests.support.rows import axis_vector, frame, make_stored_row
from tests.support.sessions import (
    assert_partitioned_and_clustered,
    data_files,
    local_path,
    get_query_plan,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
TWO_DAY_ROWS = [
    make_stored_row("A", posting_date=MONDAY),
    make_stored_row("B", posting_date=TUESDAY),
]


def label(table, transaction_id, category):
    updated_df = update_where(
        table.read(), "hit", col(ID) == transaction_id, {"user_feedback_cat": category}
    )
    return table.update(updated_df, col("hit"))


@pytest.fixture
def table(spark, store):
    store.analytics.append(frame(spark, ANALYTICS, TWO_DAY_ROWS))
    return store.transactions


def test_update_moves_table_to_new_location(table):
    old_location = table.location()
    update = label(table, "B", lit("Food"))
    assert values(update.read(), ID, "user_feedback_cat", "hit") == [
        ("A", None, False),
        ("B", "Food", True),
    ]
    assert update.changed_rows == 1
    assert table.unused_locations() == [old_location]


def test_update_without_matches_writes_nothing(table):
    files_before = data_files(table)
    assert values(label(table, "absent", lit("Food")).read(), "hit") == [False, False]
    assert (data_files(table), table.unused_locations()) == (files_before, [])


def test_reader_keeps_its_snapshot_after_update(table):
    snapshot_df = table.read()
    label(table, "A", lit("Food"))
    assert values(snapshot_df, "user_feedback_cat") == [None, None]


def test_failed_update_leaves_table_unchanged(table):
    files_before = data_files(table)
    with pytest.raises(Exception, match="midway"):
        label(table, "B", raise_error("stopped midway"))
    assert data_files(table) == files_before
    assert label(table, "B", lit("Food")).changed_rows == 1


@pytest.mark.parametrize(
    "column", [ID, "posting_date", "transaction_amount", "ingestion_timestamp"]
)
def test_null_in_required_column_fails_entire_write(spark, store, column):
    with pytest.raises(Exception, match=f"{column} must not be null"):
        store.analytics.append(
            frame(
                spark,
                ANALYTICS,
                [make_stored_row("A"), make_stored_row("B") | {column: None}],
            )
        )
    assert store.transactions.read().isEmpty()


def test_uncommitted_files_from_killed_append_are_not_visible(spark, table):
    monday_file = data_files(table)[0]
    uncommitted_dir = (
        local_path(table.location())
        / "_temporary/0/task_202503030000_0001_m_000000"
        / monday_file.parent.name
    )
    uncommitted_dir.mkdir(parents=True)
    shutil.copy(monday_file, uncommitted_dir / "part-00000-killed.parquet")
    table.append(frame(spark, ANALYTICS, [make_stored_row("C")]))
    assert values(table.read(), ID) == ["A", "B", "C"]


def test_published_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish("note", b"first")
    with pytest.raises(FileExistsError):
        folder.publish("note", b"second")
    assert (folder.names(), folder.read("note")) == (["note"], b"first")


def test_rows_are_clustered_by_label_and_amount(spark, store):
    pairs = [("b", 1), ("a", 9), ("a", 2)]
    rows = [
        make_stored_row(
            "A", user_feedback_cat=category, transaction_amount=Decimal(amount)
        )
        for category, amount in pairs
    ]
    store.analytics.append(frame(spark, ANALYTICS, rows))
    assert len(data_files(store.transactions)) == 1
    assert_partitioned_and_clustered(store)
    label(store.transactions, "A", when(col("transaction_amount") > 1, "c"))
    assert_partitioned_and_clustered(store)


def test_all_columns_round_trip_and_vectors_are_deduplicated(spark, store):
    vectors = [
        None,
        [],
        [None],
        [1.0],
        [1.0, None],
        [None, 1.0],
        [nan, None],
        [nan],
        axis_vector(1),
        axis_vector(1),
    ]
    input_df = frame(
        spark,
        ANALYTICS,
        [make_stored_row("A", text_embedding=vector) for vector in vectors],
    )
    store.create()
    for _ in range(2):
        store.analytics.start_from(input_df)
    for result_df in (store.analytics.read(), spark.table(store.analytics.name)):
        assert_same_rows(result_df.toArrow(), input_df.toArrow())
    assert store.vectors.read().count() == 8


def test_catalog_reflects_all_write_types_and_prunes_date_partitions(spark, store):
    store.analytics.start_from(frame(spark, ANALYTICS, [make_stored_row("OLD")]))
    store.create()
    store.publish_view()
    assert values(store.view(), ID) == ["OLD"]
    store.analytics.append(frame(spark, ANALYTICS, TWO_DAY_ROWS))
    assert values(store.view(), ID) == ["A", "B", "OLD"]

    label(store.transactions, "B", lit("Food"))
    label(store.transactions, "OLD", lit("Fuel"))
    expected = [("A", None), ("B", "Food"), ("OLD", "Fuel")]
    assert values(store.view(), ID, "final_category") == expected
    table_names = [
        f"{store.namespace}.{table.name}"
        for table in spark.catalog.listTables(store.namespace)
    ]
    assert sorted(spark.table(name).count() for name in table_names) == [0, 0, 3, 3, 3]
    assert re.search(
        f"PartitionFilters.*= {MONDAY}",
        get_query_plan(store.view().where(col("posting_date") == MONDAY)),
    )

    reopened_store = Store(spark, store.root, f"{store.namespace}_again")
    reopened_store.create()
    reopened_store.publish_view()
    assert values(reopened_store.view(), ID, "final_category") == expected


def test_keyed_appends_are_idempotent_and_prune_buckets(spark, store):
    table = store.keyed_table("numbers", columns(id=LONG), ["id"])
    assert [
        table.append_missing(spark.range(num_rows)) for num_rows in (100, 101, 101)
    ] == [100, 1, 0]
    assert values(table.read(), "id") == list(range(101))
    assert re.search(
        r"PartitionFilters.*\(bucket#\d+ = \d+\)",
        get_query_plan(table.near(spark.range(1))),
    )


def test_keyed_lookup_pushes_down_key_range_and_keeps_nulls(spark, store):
    table = store.keyed_table("numbers", columns(id=LONG), ["id"])
    ids_df = spark.range(100).select(nullif("id", lit(0)).alias("id"))
    table.append(ids_df)
    candidates_df = table.near(ids_df.where("id IS NULL OR id IN (90, 95)"))
    assert {row.id for row in candidates_df.collect()} == {None, 90, 95}
    assert re.search(
        r"PushedFilters.*GreaterThanOrEqual\(id,90\),LessThanOrEqual\(id,95\)",
        get_query_plan(candidates_df),
    )
