"""Tests for loading files and inserting their rows. Malformed lines and values are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerspark.jobs.daily_totals import refresh_daily_totals
from ledgerspark.jobs.inserting import insert_new, insert_staged
from ledgerspark.jobs.loading import load_folder, wait_for_files
from ledgerspark.operators.cleaning import get_new_transactions
from ledgerspark.runtime import configured
from ledgerspark.schemas import ANALYTICS, ID, STAGING
from ledgerspark.sources.deliveries import numbered, read_lines
from ledgerspark.sources.stage_log import RowCounts
from ledgerspark.streaming.ingest import load_on_arrival
from tests.support.comparing import assert_same_rows, collect_records, values
from tests.support.rows import (
    DAY,
    NOON,
    deliver,
    frame,
    after_noon,
    read_rows,
    shop_lines,
    make_staged_row,
    make_stored_row,
)
from tests.support.sessions import drop_cached_blocks, plans_run


def test_malformed_line_rejects_entire_file(store, landing):
    deliver(landing, "good.csv", shop_lines(2, "G"))
    deliver(landing, "bad.csv", [*shop_lines(2, "B"), "", "too,short"])
    assert load_folder(store, landing) == RowCounts(
        rows_in=5, rows_out=2, rows_rejected=3
    )
    assert values(store.staging.read(), ID, "line_no") == [("G0", 2), ("G1", 3)]
    validation_results = values(
        store.file_verdicts.read(), "accepted", "line_no", "reason"
    )
    assert validation_results == [(False, 5, "too_few_fields"), (True, None, None)]
    assert values(store.malformed_lines.read(), "line_text") == ["too,short"]
    assert load_folder(store, landing) == RowCounts()


def test_line_numbers_are_preserved_across_file_splits(spark, store, landing):
    deliver(landing, "large.csv", shop_lines(600))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        load_folder(store, landing)
    assert values(store.staging.read(), "line_no", ID) == [
        (n + 2, f"T{n}") for n in range(600)
    ]


def test_line_numbers_are_preserved_after_cache_loss(spark, landing):
    deliver(landing, "large.csv", shop_lines(200))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        with numbered(read_lines(spark, landing)) as lines_df:
            assert drop_cached_blocks(spark)
            assert values(lines_df, "line_no", "line_text")[1:] == list(
                enumerate(shop_lines(200), 2)
            )


@pytest.mark.parametrize(
    "load", [load_folder, lambda *args: load_on_arrival(*args).awaitTermination()]
)
def test_plain_files_are_ordered_by_arrival_and_deduplicated_by_path_and_content(
    store, landing, load
):
    for bank_no in range(8):
        deliver(
            f"{landing}/bank {bank_no}",
            "z.csv",
            [f"T{bank_no},01-03-2025,first,1,EUR,"],
            after_noon(days=1),
        )
        deliver(
            f"{landing}/bank {bank_no}",
            "zz.csv",
            [f"T{bank_no},01-03-2025,same time,1,EUR,"],
            after_noon(days=1),
        )
        deliver(
            f"{landing}/bank {bank_no}",
            "a.csv",
            [f"T{bank_no},01-03-2025,amended,1,EUR,"],
            after_noon(days=2),
        )
    load(store, landing)
    insert_staged(store, NOON)
    assert values(store.transactions.read(), "normalized_desc") == ["FIRST"] * 8

    Path(landing, "bank 0", "z.csv").touch()
    Path(landing, "no bytes.csv").touch()
    for _ in range(2):
        load(store, landing)
    assert store.staging.read().count() == 24
    assert (
        values(store.file_verdicts.read(), "accepted", "data_lines")
        == [(True, 0)] + [(True, 1)] * 24
    )


def test_file_with_changed_content_is_loaded_as_new(store, landing):
    for days, prefix in enumerate("AB"):
        deliver(landing, "day.csv", shop_lines(1, prefix), after_noon(days=days))
        assert load_folder(store, landing) == RowCounts(rows_in=1, rows_out=1)
    assert values(store.staging.read(), ID) == ["A0", "B0"]


@pytest.mark.parametrize("table", ["file_verdicts", "staging", "seen_files"])
def test_retry_after_write_failure_stages_rows_exactly_once(
    store, landing, monkeypatch, table
):
    def fail_write(*args):
        raise OSError("storage is gone")

    deliver(landing, "day.csv", shop_lines(3))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(getattr(store, table), "append", fail_write)
        load_folder(store, landing)
    assert load_folder(store, landing).rows_out == (0 if table == "seen_files" else 3)
    assert values(store.staging.read(), ID) == ["T0", "T1", "T2"]
    assert values(store.file_verdicts.read(), "accepted") == [True]


def test_wait_for_files_times_out_unless_file_exists(spark, landing):
    with pytest.raises(TimeoutError):
        wait_for_files(spark, landing, timeout_seconds=0.01)
    deliver(landing, "day.csv", [])
    wait_for_files(spark, landing, timeout_seconds=0.01)


def test_inserts_earliest_valid_row_for_each_new_id(spark, store):
    store.analytics.append(frame(spark, ANALYTICS, [make_stored_row("KNOWN")]))
    rows = [
        make_staged_row("KNOWN", 1, 2, amount_ccy="9"),
        make_staged_row("NEW", 1, 3, amount_ccy="n/a"),
        make_staged_row(
            "NEW", 2, 9, posting_date="soon", txn_description=" café\t", amount_ccy="-2"
        ),
        make_staged_row("NEW", 3, 2, amount_ccy="3"),
    ]
    batch_df = frame(spark, STAGING, rows * 2)
    run_time = datetime(2025, 10, 2, 1, tzinfo=timezone(timedelta(hours=5)))
    assert insert_new(store, batch_df, run_time) == RowCounts(
        rows_in=8, rows_out=1, rows_rejected=1
    )
    assert insert_new(store, batch_df, NOON) == RowCounts(rows_in=8)

    cleaned_fields = {
        "posting_date": date(2025, 10, 1),
        "normalized_desc": "CAFÉ",
        "transaction_amount": Decimal(2),
    }
    expected = [
        make_stored_row("KNOWN"),
        make_stored_row("NEW", ingestion_timestamp=run_time, **cleaned_fields),
    ]
    assert collect_records(store.analytics.read().orderBy(ID)) == expected
    assert values(store.quarantine.read(), "amount_ccy", "bad_amount", "null_id") == [
        ("n/a", True, False)
    ]


def test_strict_mode_rejects_entire_loads_and_keeps_duplicates(spark, store):
    rows = [
        make_staged_row("A", 1, 2),
        make_staged_row("A", 1, 3),
        make_staged_row("B", 2, 2),
        make_staged_row("C", 2, 3, posting_date="31-02-2025"),
    ]
    store.staging.append(frame(spark, STAGING, rows))
    assert insert_staged(store, NOON, strict=True) == RowCounts(
        rows_in=4, rows_out=2, rows_rejected=2
    )
    assert insert_staged(store, NOON, strict=True) == RowCounts()
    assert values(store.analytics.read(), ID) == ["A", "A"]
    assert values(store.load_verdicts.read(), "load_id", "offending_line_no") == [
        (1, None),
        (2, 3),
    ]


def test_new_transactions_are_independent_of_staging_order_and_partitioning(
    spark, odd_data
):
    rows = read_rows(odd_data, "raw_transactions")
    empty_df = frame(spark, ANALYTICS, [])
    baseline_df = get_new_transactions(
        frame(spark, STAGING, rows).coalesce(1), empty_df, NOON
    )
    random.Random(0).shuffle(rows)
    shuffled_df = get_new_transactions(
        frame(spark, STAGING, rows).repartition(7), empty_df, NOON
    )
    assert_same_rows(shuffled_df.toArrow(), baseline_df.toArrow())


def test_late_arriving_rows_refresh_only_affected_dates(spark, store):
    unaffected_day = DAY - timedelta(days=1)
    store.analytics.append(
        frame(
            spark,
            ANALYTICS,
            [make_stored_row("A", posting_date=unaffected_day), make_stored_row("B")],
        )
    )
    totals = refresh_daily_totals(store)
    for late_id in "CD":
        store.analytics.append(frame(spark, ANALYTICS, [make_stored_row(late_id)]))
        with plans_run(spark) as plans:
            refreshed_location = refresh_daily_totals(store).location()
    assert refresh_daily_totals(store).location() == refreshed_location
    assert any(
        "PartitionFilters" in line and f"= {DAY}" in line
        for line in "".join(plans).splitlines()
    )
    assert values(totals.read(), "posting_date", "added_rows", "total_amount") == [
        (unaffected_day, 0, 1.5),
        (DAY, 2, 4.5),
    ]
