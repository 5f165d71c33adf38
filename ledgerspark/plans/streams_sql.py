"""DuckDB reference queries for the expected output of `streams` once all input has been processed."""

from ledgerspark.plans.shared_sql import (
    CHECKED_ROWS,
    CSV_LINES,
    LATEST_DECISIONS,
    NEW_ROWS,
)

_ROW_TOPS = """
row_tops AS (
    SELECT *, list_sort([
        {'order': -entry.prob, 'label': entry.label, 'prob': entry.prob}
        FOR entry IN probs IF entry.label IS NOT NULL AND entry.prob BETWEEN 0 AND 1
    ])[1] AS best
    FROM class_scores
)"""

STREAM_FILE_INGEST = f"""
WITH {CSV_LINES}
SELECT file_id, file_id NOT IN (FROM refused_files) AS accepted, count(line_no) AS loaded_rows,
    count(fields[6]) AS labelled_rows
FROM landing_files LEFT JOIN loaded_lines USING (file_id) GROUP BY file_id
"""

STREAM_ETL_INSERT = f"WITH {NEW_ROWS} SELECT * FROM new_rows"

STREAM_FEEDBACK_UPSERT = f"""
WITH {LATEST_DECISIONS}
SELECT transaction_id, feedback_id, category, given_at, n_events
FROM deciding JOIN (SELECT transaction_id, count(DISTINCT feedback_id) AS n_events FROM label_feedback GROUP BY ALL)
    USING (transaction_id)
"""

STREAM_LIVE_ACCURACY = f"""
WITH {_ROW_TOPS}
SELECT model_id, make_timestamp(epoch_us(given_at))::DATE AS feedback_day,
    count(DISTINCT feedback_id) AS matched_events,
    count(DISTINCT feedback_id) FILTER (category = best.label) AS agreed_events
FROM row_tops JOIN label_feedback USING (transaction_id)
WHERE best.label IS NOT NULL AND category IS NOT NULL
    AND epoch_us(given_at) - epoch_us(scored_at) BETWEEN 0 AND 720 * 3600e6
GROUP BY 1, 2
"""

STREAM_LOAD_QUALITY = f"""
WITH {CHECKED_ROWS},
once AS (SELECT DISTINCT *, make_timestamp(epoch_us(loaded_at))::DATE AS load_day FROM checked)
SELECT load_day, count(*) AS n_rows, count(*) FILTER (bad) AS bad_rows,
    count(*) FILTER (NOT bad AND NOT shaped) AS defaulted_rows,
    count(*) FILTER (NOT bad AND load_day - real_date > 7) AS late_rows
FROM once GROUP BY ALL
"""

STREAM_LOW_CONFIDENCE_ALERTS = f"""
WITH {_ROW_TOPS}
SELECT model_id, make_timestamp(epoch_us(scored_at))::DATE - age::INT AS window_start, count(*) AS n_rows,
    count(*) FILTER (coalesce(best.prob, 0) < 0.5) AS low_rows, 4 * low_rows > n_rows AS alert
FROM row_tops, range(7) AS ages(age) GROUP BY 1, 2
"""
