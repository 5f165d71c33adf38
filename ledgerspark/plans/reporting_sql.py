"""DuckDB reference queries for `reporting`."""

from ledgerspark.plans.shared_sql import REPORTED_ROWS

REPORTING_VIEW = f"""
WITH {REPORTED_ROWS}
SELECT transaction_id, posting_date, normalized_desc, transaction_amount, user_feedback_cat, predicted_category,
    confidence_score, final_category, category_source
FROM reported
"""

CATEGORY_SUMMARY = f"""
WITH {REPORTED_ROWS}
SELECT final_category, category_source, count(*) AS n_rows, sum(transaction_amount) AS total_amount,
    count(*) / sum(count(*)) OVER () AS row_share
FROM reported GROUP BY 1, 2
"""

MONTHLY_CATEGORY_TREND = f"""
WITH {REPORTED_ROWS},
totals AS (
    SELECT date_trunc('month', posting_date)::DATE AS month, final_category, count(*) AS n_rows,
        sum(transaction_amount) AS total_amount
    FROM reported GROUP BY ALL
)
SELECT totals.*, totals.total_amount - earlier.total_amount AS amount_change,
    totals.total_amount::DOUBLE / nullif(sum(totals.total_amount) OVER (PARTITION BY totals.month), 0) AS month_share
FROM totals LEFT JOIN totals AS earlier
    ON earlier.month + INTERVAL 1 MONTH = totals.month
    AND earlier.final_category IS NOT DISTINCT FROM totals.final_category
"""

TOP_MERCHANTS_PER_CATEGORY = f"""
WITH {REPORTED_ROWS}
SELECT final_category,
    row_number() OVER (PARTITION BY final_category ORDER BY sum(transaction_amount) DESC, merchant_key)::INT AS rank,
    merchant_key, count(*) AS n_rows, sum(transaction_amount) AS total_amount
FROM reported WHERE final_category IS NOT NULL AND merchant_key <> ''
GROUP BY final_category, merchant_key QUALIFY rank <= 10
"""

DAILY_CATEGORY_COVERAGE = f"""
WITH {REPORTED_ROWS}
SELECT posting_date, count(*) FILTER (category_source = 'Historical') AS historical_rows,
    count(*) FILTER (category_source = 'Predicted') AS predicted_rows,
    count(*) FILTER (category_source = 'Uncategorized') AS uncategorized_rows,
    count(final_category) / count(*) AS coverage,
    sum(count(final_category)) OVER last_week / sum(count(*)) OVER last_week AS coverage_7d
FROM reported GROUP BY posting_date
WINDOW last_week AS (ORDER BY posting_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""
