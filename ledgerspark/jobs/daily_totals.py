"""Totals per posting date, refreshed incrementally to account for late-arriving rows."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, zeroifnull

from ledgerspark.runtime import use_tuned_settings
from ledgerspark.schemas import DATE, LONG, MONEY, columns
from ledgerspark.sources.store import Store
from ledgerspark.sources.table import Table

DAILY_TOTALS_SCHEMA = columns(
    posting_date=DATE, stored_rows=LONG, added_rows=LONG, total_amount=MONEY
)


def refresh_daily_totals(store: Store) -> Table:
    """Refresh the totals from the analytics table, recomputing only the dates with new rows.

    `stored_rows` is a date's row count at the first refresh, and `added_rows` counts the rows added since.
    Row counts come from file footers, so only the partitions for the changed dates are scanned.
    """
    totals_table = store.table("daily_totals", DAILY_TOTALS_SCHEMA)
    transactions = store.transactions.read()
    previous_totals = totals_table.read()
    daily_counts = (
        transactions.groupBy("posting_date")
        .count()
        .join(previous_totals, "posting_date", "left")
    )
    changed_counts = daily_counts.where("NOT count <=> stored_rows + added_rows")
    with use_tuned_settings(store.spark):
        # Safe to collect: there is at most one row per calendar day.
        changed_days = [
            day
            for (day,) in changed_counts.select(
                col("posting_date").cast("string")
            ).collect()
        ]
    if changed_days:
        is_changed = expr(
            f"posting_date IN ({', '.join(f'DATE {day!r}' for day in changed_days)})"
        )
        initial_count = (
            zeroifnull("stored_rows") if totals_table.is_written() else col("n_rows")
        )
        updated_totals = (
            transactions.where(is_changed)
            .groupBy("posting_date")
            .agg(
                count("*").alias("n_rows"),
                F.sum("transaction_amount").alias("total_amount"),
            )
            .join(
                previous_totals.select("posting_date", "stored_rows"),
                "posting_date",
                "left",
            )
            .withColumns(
                {
                    "stored_rows": initial_count,
                    "added_rows": col("n_rows") - initial_count,
                }
            )
        )
        totals_table.replace(
            previous_totals.where(~is_changed).unionByName(
                updated_totals.drop("n_rows")
            )
        )
    return totals_table
