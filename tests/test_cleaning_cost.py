"""Tests that the fast paths for typical staged rows do not change validation results. Invalid values are synthetic."""

from datetime import date
from decimal import Decimal
from itertools import product

from pyspark.sql.functions import col

from ledgerspark.functions.amounts import amount_size, is_bad_amount
from ledgerspark.functions.dates import is_impossible_date
from ledgerspark.operators.cleaning import get_earliest_valid_rows
from ledgerspark.runtime import create_small_df
from ledgerspark.schemas import ID, STAGING, TEXT, columns
from tests.support.comparing import values
from tests.support.rows import frame, make_staged_row
from tests.support.sessions import get_query_plan


def judged(spark, texts, column_func):
    df = create_small_df(spark, [(text,) for text in texts], columns(text=TEXT))
    return dict(df.select("text", column_func(col("text"))).collect())


def is_invalid_date(year, month, day):
    try:
        date(year, month, day)
    except ValueError:
        return True
    return False


def test_date_validation_matches_python_datetime(spark):
    date_parts = product((0, 999, 1582, 1900, 2024, 2025), range(14), range(33))
    expected = {
        f"{day:02d}-{month:02d}-{year:04d}": is_invalid_date(year, month, day)
        for year, month, day in date_parts
    }
    assert judged(spark, expected, is_impossible_date) == expected


def test_typical_and_edge_case_amounts_parse_consistently(spark):
    expected = {
        text: abs(Decimal(text))
        for text in ("-1.50", "+007", "-0.0", "9" * 18 + ".999999999", "9" * 19, " 1e3")
    }
    expected |= {"0.0000000005": Decimal("1e-9")} | dict.fromkeys(
        [None, "", "-", "--1", "1\n", "1,5", "1" + "0" * 29]
    )
    assert judged(spark, expected, amount_size) == expected
    assert judged(spark, expected, is_bad_amount) == {
        text: amount is None for text, amount in expected.items()
    }


def test_deduplicates_ids_before_shuffle_without_aggregation(spark):
    rows = [
        make_staged_row("A", 3),
        make_staged_row("A", 1, amount_ccy="n/a"),
        make_staged_row("A", 2, 9),
        make_staged_row("A", 2, 4),
        make_staged_row("B"),
    ]
    earliest_df = get_earliest_valid_rows(
        frame(spark, STAGING, rows * 2).repartition(3)
    )
    assert "row_number(), 1, Partial" in get_query_plan(
        earliest_df
    ) and "Aggregate" not in get_query_plan(earliest_df)
    assert values(earliest_df, ID, "load_id", "line_no") == [("A", 2, 4), ("B", 1, 2)]
