"""DuckDB SQL equivalents of the `labelling` queries."""

from ledgerspark.plans.shared_sql import LATEST_DECISIONS, SCORE_ENTRIES

REVIEW_QUEUE = """
SELECT transaction_id, posting_date, normalized_desc, transaction_amount, predicted_category, confidence_score,
    rank() OVER (
        ORDER BY nullif(confidence_score, 'NaN'::DOUBLE) NULLS FIRST, transaction_amount DESC, transaction_id
    ) AS priority
FROM transaction_analytics
WHERE user_feedback_cat IS NULL AND predicted_category IS NOT NULL
    AND (confidence_score IS NULL OR isnan(confidence_score) OR confidence_score < 0.5)
"""

REVIEW_THRESHOLD_SWEEP = """
WITH used AS (SELECT * FROM transaction_analytics WHERE predicted_category <> '' AND confidence_score BETWEEN 0 AND 1),
tried AS (
    SELECT pct::INT AS threshold_pct, confidence_score < pct / 100::DOUBLE AS flagged, user_feedback_cat,
        nullif(user_feedback_cat, '') = predicted_category AS correct
    FROM range(101) AS thresholds(pct) LEFT JOIN used ON true
)
SELECT threshold_pct, count(*) FILTER (flagged AND user_feedback_cat IS NULL) AS review_rows,
    count(*) FILTER (flagged AND NOT correct) AS errors_caught, count(correct) FILTER (NOT flagged) AS accepted_rows,
    avg(correct::INT) FILTER (NOT flagged) AS accepted_accuracy
FROM tried GROUP BY ALL
"""

TOP_THREE_SUGGESTIONS = f"""
WITH {SCORE_ENTRIES},
newest AS (SELECT * FROM pooled QUALIFY model_id = max(model_id) OVER (PARTITION BY transaction_id))
SELECT transaction_id, row_number() OVER (PARTITION BY transaction_id ORDER BY prob DESC, label)::INT AS rank,
    label, prob
FROM newest
WHERE transaction_id IN (
    SELECT transaction_id FROM transaction_analytics GROUP BY transaction_id HAVING count(user_feedback_cat) = 0
)
QUALIFY rank <= 3
"""

APPROX_FREQUENT_UNCATEGORIZED = """
SELECT row_number() OVER (ORDER BY count(*) DESC, normalized_desc)::INT AS rank, normalized_desc,
    count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM transaction_analytics
WHERE normalized_desc IS NOT NULL AND user_feedback_cat IS NULL AND predicted_category IS NULL
GROUP BY normalized_desc QUALIFY rank <= 20
"""

CONFLICTING_LABELS = """
WITH votes AS (
    SELECT normalized_desc, user_feedback_cat AS label, count(*) AS n FROM transaction_analytics
    WHERE normalized_desc IS NOT NULL AND user_feedback_cat IS NOT NULL GROUP BY ALL
)
SELECT normalized_desc, sum(n)::BIGINT AS labelled_rows, count(*) AS n_labels,
    list(label ORDER BY n DESC, label)[1] AS top_label, list(label ORDER BY n DESC, label)[2] AS second_label,
    (sum(n) - max(n))::BIGINT AS minority_rows
FROM votes GROUP BY normalized_desc HAVING count(*) > 1
"""

MERGE_LABEL_FEEDBACK = f"""
WITH {LATEST_DECISIONS},
merged AS (
    SELECT *, if(feedback_id IS NULL, user_feedback_cat, category) AS label
    FROM transaction_analytics LEFT JOIN deciding USING (transaction_id)
)
SELECT transaction_id, label AS user_feedback_cat, feedback_id,
    label IS DISTINCT FROM merged.user_feedback_cat AS changed, coalesce(label, predicted_category) AS final_category
FROM merged
"""

LABEL_HISTORY = """
WITH decisions AS (
    SELECT * FROM label_feedback WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, given_at ORDER BY feedback_id DESC) = 1
),
starts AS (
    SELECT * FROM decisions WINDOW id AS (PARTITION BY transaction_id ORDER BY given_at)
    QUALIFY row_number() OVER id = 1 OR category IS DISTINCT FROM lag(category) OVER id
)
SELECT transaction_id, (row_number() OVER periods)::INT AS version_no, category, given_at AS valid_from,
    lead(given_at) OVER periods AS valid_to
FROM starts WINDOW periods AS (PARTITION BY transaction_id ORDER BY given_at)
"""

PREDICTION_AT_FEEDBACK_TIME = f"""
WITH {SCORE_ENTRIES}
SELECT feedback_id, model_id, label AS predicted_category, prob AS confidence_score,
    CASE WHEN category IS NULL THEN 'withdrawn' WHEN label IS NULL THEN 'unscored'
        WHEN label = category THEN 'confirmed' ELSE 'corrected' END AS verdict
FROM label_feedback
LEFT JOIN entries ON entries.transaction_id = label_feedback.transaction_id AND scored_at <= given_at
QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY scored_at DESC, model_id DESC, prob DESC, label) = 1
"""
