"""Tests for how many times an insert scans its batch. Transactions and invalid values are synthetic."""

import pytest

from ledgerspark.jobs.inserting import insert_new
from ledgerspark.operators import joins
from ledgerspark.schemas import ID, STAGING
from ledgerspark.sources.datasets import read_staged
from ledgerspark.sources.stage_log import RowCounts
from tests.support.comparing import values
from tests.support.rows import NOON, frame, make_staged_row, write_tables
from tests.support.sessions import plans_run


def test_row_counts_require_no_extra_scan(spark, store, tmp_path):
    rows = [
        make_staged_row("A", 1, 2, txn_description=None),
        make_staged_row("A", 2, 2),
        make_staged_row(None, 2, 3),
    ] * 2
    batch_df = read_staged(spark, write_tables(tmp_path, raw_transactions=rows))
    with plans_run(spark) as plans:
        assert insert_new(store, batch_df, NOON) == RowCounts(
            rows_in=6, rows_out=1, rows_rejected=1
        )
    scan_plans = [plan for plan in plans if "raw_transactions.parquet" in plan]
    assert ["InsertIntoHadoopFsRelationCommand" in plan for plan in scan_plans] == [
        True,
        True,
    ]
    assert values(store.transactions.read(), ID, "normalized_desc") == [("A", None)]
    assert values(store.quarantine.read(), ID, "line_no", "null_id") == [
        (None, 3, True)
    ]


@pytest.mark.parametrize(
    ("rows", "counts"),
    [
        ([], RowCounts()),
        ([make_staged_row("")], RowCounts(1, 1, 0)),
        ([make_staged_row("A", amount_ccy=None)] * 2, RowCounts(2, 0, 1)),
    ],
)
def test_counts_empty_all_valid_and_all_invalid_batches(spark, store, rows, counts):
    assert insert_new(store, frame(spark, STAGING, rows), NOON) == counts


def test_known_large_batch_is_not_broadcast(spark):
    stored_df = spark.range(9)
    assert (
        joins.prefilter_by_keys(
            stored_df, spark.range(3), ["id"], joins.BROADCAST_KEYS + 1
        )
        is stored_df
    )
