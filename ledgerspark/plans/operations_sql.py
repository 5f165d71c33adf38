"""DuckDB SQL equivalents of the `operations` queries."""

from ledgerspark.plans.shared_sql import NEW_ROWS

STAGE_ROW_COUNTS = f"""
WITH {NEW_ROWS},
after_insert AS (
    SELECT user_feedback_cat, normalized_desc IS NOT NULL OR len(text_embedding) > 0 AS embedded
    FROM transaction_analytics
    UNION ALL SELECT user_feedback_cat, normalized_desc IS NOT NULL FROM new_rows
),
stages AS (
    SELECT 'validate' AS stage, count(*) AS rows_in, count(*) FILTER (NOT bad) AS rows_out FROM checked
    UNION ALL SELECT 'dedupe', count(*), count(DISTINCT transaction_id) FROM checked WHERE NOT bad
    UNION ALL SELECT 'insert', (SELECT count(*) FROM first_good), count(*) FROM new_rows
    UNION ALL SELECT 'embed', count(*), count(*) FILTER (embedded) FROM after_insert
    UNION ALL SELECT 'gate', count(*), count(user_feedback_cat) FROM after_insert WHERE embedded
)
SELECT *, rows_in - rows_out AS rows_dropped FROM stages
"""

RUN_RESTART_POINTS = """
WITH runs AS (
    SELECT run_id, coalesce(list(stage_no) FILTER (outcome = 'success'), []) AS done FROM stage_log GROUP BY run_id
),
gaps AS (SELECT run_id, [n::INT FOR n IN range(1, 11) IF NOT list_contains(done, n)] AS to_do FROM runs)
SELECT gaps.run_id, 10 - len(to_do) AS stages_done, to_do[1] AS resume_stage,
    if(len(to_do) = 0, 'complete', coalesce(outcome, 'not_logged')) AS status, error_text
FROM gaps LEFT JOIN stage_log ON stage_log.run_id = gaps.run_id AND stage_no = to_do[1]
QUALIFY row_number() OVER (PARTITION BY gaps.run_id ORDER BY try_no DESC) = 1
"""

STAGE_FAILURE_SUMMARY = """
WITH tries AS (SELECT DISTINCT * FROM stage_log),
recoveries AS (
    SELECT stage_no, count(DISTINCT run_id) AS n FROM tries AS earlier JOIN tries AS later USING (stage_no, run_id)
    WHERE earlier.outcome = 'failed' AND later.outcome = 'success' AND later.try_no > earlier.try_no GROUP BY ALL
),
top_errors AS (
    SELECT stage_no, lower(trim(error_text, ' ')) AS top_error FROM tries
    WHERE outcome = 'failed' AND error_text IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY stage_no ORDER BY count(*) DESC, top_error) = 1
)
SELECT stage_no, count(*) AS tries, count(*) FILTER (outcome = 'failed') AS failed_tries,
    coalesce(n, 0) AS recovered_runs, top_error,
    median((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) FILTER (outcome = 'success') AS median_seconds
FROM tries LEFT JOIN recoveries USING (stage_no) LEFT JOIN top_errors USING (stage_no)
GROUP BY stage_no, n, top_error
"""

EMBEDDING_RETRY_AUDIT = """
WITH once AS (
    SELECT *, regexp_matches(error_text, '429|RESOURCE_EXHAUSTED|Quota exceeded') AS quota,
        lead(call_no) OVER batch = call_no + 1
            AND epoch_us(lead(called_at) OVER batch) - epoch_us(called_at) < (2 + 3 * call_no) * 1e6 AS hasty
    FROM (SELECT DISTINCT * FROM embedding_calls)
    WINDOW batch AS (PARTITION BY run_id, try_no, batch_no ORDER BY call_no)
)
SELECT run_id, try_no, batch_no, count(*) AS calls, count(*) FILTER (quota) AS quota_errors,
    last(
        CASE WHEN error_text IS NULL THEN if(vectors_returned = texts_sent, 'ok', 'count_mismatch')
            WHEN quota THEN if(call_no >= 9, 'gave_up', 'unfinished') ELSE 'fatal' END
        ORDER BY call_no
    ) AS outcome,
    count(*) FILTER (quota AND hasty) AS early_retries
FROM once GROUP BY ALL
"""
