"""Tests for the per-row overhead of writing transactions."""

import re
from decimal import Decimal

import pyarrow.parquet as pq

from ledgerspark.schemas import ANALYTICS, STAGING, TRANSACTIONS
from tests.support.rows import (
    NOON,
    axis_vector,
    frame,
    make_staged_row,
    make_stored_row,
)
from tests.support.sessions import (
    assert_partitioned_and_clustered,
    data_files,
    plans_run,
)


def test_amounts_are_sorted_as_doubles_with_decimal_tiebreaker(spark, store):
    amounts = [Decimal(f"{10**20}.00000000{digit}") for digit in (3, 1, 2)] + [
        Decimal(amount) for amount in (10, -1, 9)
    ]
    with plans_run(spark) as plans:
        store.analytics.append(
            frame(
                spark,
                ANALYTICS,
                [make_stored_row("A", transaction_amount=amount) for amount in amounts],
            )
        )
    assert re.search(
        r"_rough_transaction_amount#\d+ ASC NULLS FIRST, transaction_amount#",
        "".join(plans),
    )
    assert_partitioned_and_clustered(store)
    (file,) = data_files(store.transactions)
    assert {*pq.read_schema(file).names, "posting_date"} == set(TRANSACTIONS.names)


def test_timestamps_are_not_written_as_int96(spark, store):
    store.analytics.append(frame(spark, ANALYTICS, [make_stored_row("A")]))
    (file,) = map(pq.ParquetFile, data_files(store.transactions))
    assert "INT96" not in {column.physical_type for column in file.schema}
    assert file.read()["ingestion_timestamp"].to_pylist() == [NOON]


def test_append_does_not_sort_by_batch_number(spark, store):
    with plans_run(spark) as plans:
        assert (
            store.staging.append(
                frame(spark, STAGING, [make_staged_row("B"), make_staged_row("A")])
            )
            == 2
        )
        store.analytics.append(
            frame(
                spark, ANALYTICS, [make_stored_row("A", text_embedding=axis_vector(0))]
            )
        )
    assert plans and not re.search(r"batch_no#\d+L ASC", "".join(plans))
    assert store.staging.last_batch() == store.vectors.last_batch() == 1
