"""The reporting view and summary reports for analysts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    isnotnull,
    lag,
    lit,
    percentile_approx,
    sequence,
    trunc,
    try_divide,
    when,
)

from ledgerspark.functions.amounts import amount_difference
from ledgerspark.functions.pointers import has_vector
from ledgerspark.functions.rows import (
    CATEGORY_SOURCE_SQL,
    FINAL_CATEGORY_SQL,
    category_source,
    final_category,
    is_labelled,
    is_predicted,
)
from ledgerspark.functions.text import merchant_key
from ledgerspark.operators.joins import broadcast_if_small, lookup, top_n_per_key
from ledgerspark.runtime import materialize
from ledgerspark.schemas import ID

# SQL expressions for the columns of the reporting view.
REPORT_COLUMNS = (
    "transaction_id",
    "posting_date",
    "normalized_desc",
    "transaction_amount",
    "user_feedback_cat",
    "predicted_category",
    "confidence_score",
    f"{FINAL_CATEGORY_SQL} AS final_category",
    f"{CATEGORY_SOURCE_SQL} AS category_source",
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def report(analytics: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the reporting view's columns and any `extra_cols` from `analytics`."""
    return analytics.selectExpr(*REPORT_COLUMNS, *extra_cols)


def compute_category_totals(analytics: DataFrame) -> DataFrame:
    """Compute the row count, total amount and share of all rows per final category and category source."""
    totals = (
        report(analytics)
        .groupBy("final_category", "category_source")
        .agg(
            count("*").alias("n_rows"),
            F.sum("transaction_amount").alias("total_amount"),
        )
    )
    return totals.withColumn(
        "row_share", col("n_rows") / analytics.agg(count("*")).scalar()
    )


def compute_monthly_trend(analytics: DataFrame) -> DataFrame:
    """Compute each category's monthly amount, month-over-month change and share of the monthly total."""
    total = col("total_amount")
    monthly_totals = analytics.groupBy(
        trunc("posting_date", "month").alias("month"),
        final_category().alias("final_category"),
    ).agg(count("*").alias("n_rows"), F.sum("transaction_amount").alias("total_amount"))
    category_window = Window.partitionBy("final_category").orderBy("month")
    is_consecutive = add_months(lag("month").over(category_window), 1) == col("month")
    month_total = F.sum(total).over(Window.partitionBy("month"))
    return monthly_totals.withColumns(
        {
            "amount_change": when(
                is_consecutive,
                amount_difference(total, lag(total).over(category_window)),
            ),
            "month_share": try_divide(total.cast("double"), month_total.cast("double")),
        }
    )


def get_top_merchants(analytics: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` merchants by total amount in each final category."""
    merchants = (
        analytics.where(final_category().isNotNull())
        .groupBy(
            final_category().alias("final_category"),
            merchant_key(col("normalized_desc")).alias("merchant_key"),
        )
        .agg(
            count("*").alias("n_rows"),
            F.sum("transaction_amount").alias("total_amount"),
        )
        .where(col("merchant_key") != "")
    )
    ranked = top_n_per_key(
        merchants, ["final_category"], [desc("total_amount"), "merchant_key"], top_n
    )
    return ranked.select(
        "final_category", "rank", "merchant_key", "n_rows", "total_amount"
    )


def compute_daily_coverage(analytics: DataFrame) -> DataFrame:
    """Count rows by category source per posting date, with daily and rolling 7-day categorization coverage."""
    count_cols = {
        source: f"{source.lower()}_rows"
        for source in ("Historical", "Predicted", "Uncategorized")
    }
    daily_counts = analytics.groupBy("posting_date").agg(
        *[
            count_if(category_source() == source).alias(name)
            for source, name in count_cols.items()
        ]
    )
    categorized_rows = col("historical_rows") + col("predicted_rows")
    total_rows = categorized_rows + col("uncategorized_rows")
    # Each day contributes to the 7-day windows ending on that day and on each of the next six days.
    rolling = (
        daily_counts.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("posting_date", "age").alias("posting_date"))
        .agg(
            *[
                F.sum(when(col("age") == 0, col(name))).alias(name)
                for name in count_cols.values()
            ],
            (F.sum(categorized_rows) / F.sum(total_rows)).alias("coverage_7d"),
        )
    )
    return rolling.where(total_rows.isNotNull()).select(
        "posting_date",
        *count_cols.values(),
        (categorized_rows / total_rows).alias("coverage"),
        "coverage_7d",
    )


def compute_daily_control_totals(
    transactions: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute control totals per posting date, to detect lost or duplicated rows after a migration or restart."""
    return transactions.groupBy("posting_date").agg(
        count("*").alias("n_rows"),
        count_distinct(ID).alias("n_ids"),
        count_if(is_labelled()).alias("labelled_rows"),
        count_if(has_vector()).alias("embedded_rows"),
        count_if(is_predicted() | isnotnull("scored_by")).alias("predicted_rows"),
        *extra_aggs,
    )


def compute_amount_quantiles(analytics: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute approximate amount quantiles per final category, with a relative rank error of at most 1/`accuracy`.

    The sketch works on doubles, so a second pass maps each estimate back to an exact amount.
    """
    amounts = analytics.select(
        final_category().alias("final_category"), "transaction_amount"
    )
    amount_double = col("transaction_amount").cast("double")
    sketch = percentile_approx(amount_double, list(QUANTILES.values()), accuracy)
    estimates = materialize(
        amounts.groupBy("final_category").agg(sketch.alias("estimates"))
    )
    exact_amounts = [
        F.min(
            when(amount_double == col("estimates")[index], col("transaction_amount"))
        ).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return (
        lookup(
            amounts, broadcast_if_small(estimates), ["final_category"], nulls_match=True
        )
        .groupBy("final_category")
        .agg(count("*").alias("n_rows"), *exact_amounts)
    )
