"""DuckDB SQL equivalents of the `models` queries that require no training."""

from ledgerspark.plans.shared_sql import VECTOR_ROWS

TRAINING_GATE = """
SELECT count(*) AS total_rows, count(user_feedback_cat) AS labelled_rows,
    count(user_feedback_cat) FILTER (text_embedding IS NOT NULL) AS loose_rows,
    count(user_feedback_cat) FILTER (len(text_embedding) > 0) AS gate_rows, gate_rows >= 500 AS passed
FROM transaction_analytics
"""

HOLDOUT_SPLIT = """
SELECT transaction_id, (('0x' || md5(transaction_id)[1:8])::BIGINT % 100)::INT AS bucket,
    if(bucket < 20, 'holdout', 'train') AS split, count(*) AS labelled_rows
FROM transaction_analytics WHERE user_feedback_cat IS NOT NULL GROUP BY transaction_id
"""

CLASS_WEIGHTS = f"""
WITH {VECTOR_ROWS},
trainable AS (SELECT user_feedback_cat AS label FROM vector_rows WHERE finite AND user_feedback_cat IS NOT NULL)
SELECT label, count(*) AS training_rows,
    (SELECT count(*) / count(DISTINCT label) FROM trainable) / count(*) AS class_weight
FROM trainable GROUP BY label
"""
