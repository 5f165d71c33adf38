"""DuckDB SQL equivalents of the `model_quality` queries."""

from ledgerspark.plans.shared_sql import INGESTION_MONTH, SCORE_ENTRIES

_LABELLED_PREDICTIONS = """
judged AS (
    SELECT user_feedback_cat AS label, predicted_category, confidence_score, label = predicted_category AS correct
    FROM transaction_analytics WHERE user_feedback_cat <> '' AND predicted_category <> ''
)"""

_CLASS_METRICS = f"""{_LABELLED_PREDICTIONS},
counts AS (
    SELECT category,
        (SELECT count(*) FROM judged WHERE label = category) AS labelled_rows,
        (SELECT count(*) FROM judged WHERE predicted_category = category) AS predicted_rows,
        (SELECT count(*) FROM judged WHERE label = category AND correct) AS correct_rows
    FROM (SELECT label AS category FROM judged UNION SELECT predicted_category FROM judged)
),
classes AS (
    SELECT *, if(predicted_rows = 0, 0, correct_rows / predicted_rows) AS "precision",
        if(labelled_rows = 0, 0, correct_rows / labelled_rows) AS recall,
        if(correct_rows = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1
    FROM counts
)"""

_GROUND_TRUTH = """
truths AS (
    SELECT transaction_id, min(user_feedback_cat) AS truth FROM transaction_analytics WHERE user_feedback_cat <> ''
    GROUP BY transaction_id HAVING count(DISTINCT user_feedback_cat) = 1
)"""

CONFUSION_MATRIX = f"""
WITH {_LABELLED_PREDICTIONS}
SELECT label, predicted_category, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY label) AS label_share
FROM judged GROUP BY 1, 2
"""

CLASS_PRECISION_RECALL_F1 = f"WITH {_CLASS_METRICS} SELECT * FROM classes"

AVERAGED_QUALITY_METRICS = f"""
WITH {_CLASS_METRICS}
SELECT 'macro' AS averaging, (SELECT count(*) FROM judged) AS n_rows, avg("precision") AS "precision",
    avg(recall) AS recall, avg(f1) AS f1
FROM classes
UNION ALL
SELECT 'weighted', count(*), avg("precision"), avg(recall), avg(f1) FROM judged JOIN classes ON label = category
UNION ALL
SELECT 'micro', count(*), avg(correct::INT), avg(correct::INT), avg(correct::INT) FROM judged
"""

CONFIDENCE_CALIBRATION = f"""
WITH {_LABELLED_PREDICTIONS}
SELECT least(floor(10 * confidence_score), 9)::INT AS band, count(*) AS n_rows,
    avg(confidence_score) AS mean_confidence, avg(correct::INT) AS accuracy,
    avg(pow(confidence_score - correct::INT, 2)) AS brier
FROM judged WHERE confidence_score BETWEEN 0 AND 1 GROUP BY ALL
"""

AUC_ONE_VS_REST = f"""
WITH {SCORE_ENTRIES}, {_GROUND_TRUTH},
ranked AS (
    SELECT model_id, label, label = truth AS positive,
        rank() OVER (PARTITION BY model_id, label ORDER BY prob)
            + (count(*) OVER (PARTITION BY model_id, label, prob) - 1) / 2 AS mid_rank
    FROM pooled JOIN truths USING (transaction_id)
)
SELECT model_id, label, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
    (avg(mid_rank) FILTER (positive) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
FROM ranked GROUP BY model_id, label
"""

MODEL_LEADERBOARD = f"""
WITH {SCORE_ENTRIES}, {_GROUND_TRUTH}
SELECT model_id, count(*) AS n_ids, avg((label = truth)::INT) AS accuracy, avg(prob) AS mean_confidence,
    avg(-ln(greatest(coalesce(own_prob, 0), 1e-15))) AS log_loss
FROM tops JOIN truths USING (transaction_id)
LEFT JOIN (SELECT transaction_id, model_id, label AS truth, prob AS own_prob FROM pooled)
    USING (transaction_id, model_id, truth)
GROUP BY model_id
"""

MODEL_VERSION_CHURN = f"""
WITH {SCORE_ENTRIES}
SELECT older.model_id AS old_model_id, newer.model_id AS new_model_id, count(*) AS shared_ids,
    count(*) FILTER (older.label <> newer.label) AS changed_ids, changed_ids / shared_ids AS churn,
    count(*) FILTER (newer.prob > older.prob) AS more_confident_ids
FROM tops AS older JOIN tops AS newer USING (transaction_id) WHERE older.model_id < newer.model_id GROUP BY 1, 2
"""

PREDICTED_CATEGORY_DRIFT = f"""
WITH used AS (
    SELECT {INGESTION_MONTH} AS month, predicted_category AS guess FROM transaction_analytics WHERE guess <> ''
),
categories AS (SELECT DISTINCT guess AS predicted_category FROM used),
shares AS (
    SELECT month, predicted_category, count(*) FILTER (guess = predicted_category) AS n_rows,
        (n_rows + 1) / (count(*) + (SELECT count(*) FROM categories)) AS share
    FROM used, categories GROUP BY 1, 2
),
compared AS (
    SELECT *, lag(share) OVER (PARTITION BY predicted_category ORDER BY month) AS previous_share FROM shares
)
SELECT *, sum((share - previous_share) * ln(share / previous_share)) OVER (PARTITION BY month) AS month_psi
FROM compared
"""
