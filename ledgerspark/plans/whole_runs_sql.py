"""DuckDB reference queries for the `whole_runs` results that do not depend on model predictions."""

from ledgerspark.plans.shared_sql import NEW_ROWS, VECTOR_ROWS

CREATE_ANALYTICS_STORE = """
SELECT posting_date, count(*) AS n_rows, count(DISTINCT transaction_id) AS n_ids,
    count(user_feedback_cat) AS labelled_rows, coalesce(sum(len(text_embedding)), 0)::BIGINT AS vector_values,
    sum(transaction_amount) AS total_amount
FROM transaction_analytics GROUP BY ALL
"""

CATEGORIZE_RESUME_AFTER_STOP = f"""
WITH {NEW_ROWS}, {VECTOR_ROWS},
final AS (
    SELECT transaction_id, posting_date, user_feedback_cat, pending OR dims > 0 AS embedded,
        pending OR finite AS scorable, coalesce(predicted_category <> '', false) AS predicted
    FROM vector_rows
    UNION ALL
    SELECT transaction_id, posting_date, user_feedback_cat, normalized_desc IS NOT NULL,
        normalized_desc IS NOT NULL, false
    FROM new_rows
),
gate AS (SELECT count(user_feedback_cat) >= 500 AS passed FROM final WHERE embedded)
SELECT posting_date, count(*) AS n_rows, count(DISTINCT transaction_id) AS n_ids,
    count(user_feedback_cat) AS labelled_rows, count(*) FILTER (embedded) AS embedded_rows,
    count(*) FILTER (predicted OR (scorable AND (SELECT passed FROM gate))) AS predicted_rows
FROM final GROUP BY posting_date
"""
