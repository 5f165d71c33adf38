"""DuckDB SQL equivalents of the `ingestion` queries."""

from ledgerspark.plans.shared_sql import CHECKED_ROWS, CSV_LINES, NEW_ROWS

CSV_LOAD_STAGING = f"""
WITH {CSV_LINES}
SELECT file_id, line_no, fields[1] AS transaction_id, fields[2] AS posting_date, fields[3] AS txn_description,
    fields[4] AS amount_ccy, fields[5] AS currency_code, fields[6] AS category_label
FROM loaded_lines
"""

CSV_MALFORMED_LINES = f"""
WITH {CSV_LINES} SELECT file_id, line_no, line_text, reason FROM data_lines WHERE reason IS NOT NULL
"""

CSV_DELIVERY_AUDIT = rf"""
WITH {CSV_LINES},
headers AS (
    SELECT *, string_split(lower(regexp_replace(lines[1], '^\x{{FEFF}}', '')), ',') AS header,
        ['transaction_id', 'posting_date', 'txn_description', 'amount_ccy', 'currency_code', 'category_label']
            AS expected
    FROM split_files JOIN landing_files USING (file_id)
)
SELECT file_id,
    CASE WHEN header = [''] THEN 'empty' WHEN header = expected THEN 'expected'
        WHEN list_sort(header) = list_sort(expected) THEN 'reordered' ELSE 'other' END AS header_status,
    len([line FOR line IN lines[2:] IF line <> '']) AS data_lines,
    nullif(first_value(file_id) OVER (PARTITION BY csv_text ORDER BY arrived_at, file_id), file_id) AS copy_of
FROM headers
"""

PARSE_POSTING_DATES = f"""
WITH {CHECKED_ROWS}
SELECT load_id, line_no, CASE WHEN shaped THEN real_date ELSE DATE '2025-10-01' END AS parsed_date,
    CASE WHEN real_date IS NOT NULL THEN 'parsed' WHEN shaped THEN 'impossible' ELSE 'defaulted' END AS status
FROM checked
"""

NORMALIZE_DESCRIPTIONS = f"""
WITH {CHECKED_ROWS}
SELECT text AS normalized_desc, count(*) AS n_rows, count(DISTINCT txn_description) AS raw_spellings
FROM checked GROUP BY ALL
"""

CLEAN_AMOUNTS = f"""
WITH {CHECKED_ROWS}
SELECT load_id, line_no, amount AS transaction_amount,
    CASE WHEN coalesce(trim(amount_ccy, ' '), '') = '' THEN 'missing' WHEN NOT is_number THEN 'malformed'
        WHEN amount IS NULL THEN 'too_large' ELSE 'ok' END AS status
FROM checked
"""

QUARANTINE_BAD_ROWS = f"""
WITH {CHECKED_ROWS}
SELECT DISTINCT load_id, line_no, transaction_id, posting_date, amount_ccy, transaction_id IS NULL AS null_id,
    shaped AND real_date IS NULL AS impossible_date, amount IS NULL AS bad_amount
FROM checked WHERE bad
"""

UNRECOVERED_BAD_ROWS = f"""{QUARANTINE_BAD_ROWS}
    AND NOT EXISTS (FROM first_good WHERE transaction_id = checked.transaction_id)
    AND NOT EXISTS (FROM transaction_analytics WHERE transaction_id = checked.transaction_id)
"""

DEDUPE_STAGED_ROWS = """
SELECT * EXCLUDE (loaded_at), count(*) OVER id AS n_rows,
    count(DISTINCT [posting_date, txn_description, amount_ccy, currency_code, category_label]) OVER id AS n_versions
FROM raw_transactions WHERE transaction_id IS NOT NULL
WINDOW id AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id, line_no) = 1
"""

ETL_INSERT_NEW = f"""
WITH {NEW_ROWS} SELECT *, TIMESTAMPTZ '2025-10-01 00:00:00+00' AS ingestion_timestamp FROM new_rows
"""

ETL_STRICT_LOADS = f"""
WITH {CHECKED_ROWS},
marked AS (
    SELECT *, coalesce(transaction_id IN (SELECT transaction_id FROM transaction_analytics), false) AS known
    FROM checked
),
judged AS (SELECT *, NOT bool_or(bad AND NOT known) OVER (PARTITION BY load_id) AS accepted FROM marked)
SELECT load_id, count(*) AS staged_rows, count(*) FILTER (known) AS known_rows,
    count(*) FILTER (bad AND NOT known) AS bad_rows, accepted,
    count(*) FILTER (accepted AND NOT known) AS inserted_rows,
    coalesce(sum(amount) FILTER (accepted AND NOT known), 0) AS inserted_amount
FROM judged GROUP BY load_id, accepted
"""

REDELIVERY_CHANGES = f"""
WITH {CHECKED_ROWS}
SELECT load_id, line_no, transaction_id,
    bool_and(real_date IS NOT NULL AND real_date IS DISTINCT FROM kept.posting_date) AS date_changed,
    bool_and(text IS NOT NULL AND text IS DISTINCT FROM normalized_desc) AS desc_changed,
    bool_and(amount IS NOT NULL AND amount IS DISTINCT FROM transaction_amount) AS amount_changed,
    bool_and(category_label IS NOT NULL AND category_label IS DISTINCT FROM user_feedback_cat) AS label_changed
FROM checked JOIN transaction_analytics AS kept USING (transaction_id)
GROUP BY load_id, line_no, transaction_id
HAVING date_changed OR desc_changed OR amount_changed OR label_changed
"""

BACKFILL_LATE_LABELS = """
WITH late AS (
    SELECT transaction_id, category_label FROM raw_transactions WHERE category_label <> ''
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC, line_no DESC) = 1
)
SELECT transaction_id, posting_date, coalesce(kept.user_feedback_cat, category_label) AS user_feedback_cat,
    kept.user_feedback_cat IS NULL AND category_label IS NOT NULL AS backfilled
FROM transaction_analytics AS kept LEFT JOIN late USING (transaction_id)
"""

REFRESH_DAYS_WITH_LATE_ROWS = f"""
WITH {NEW_ROWS}
SELECT posting_date, count(*) FILTER (NOT added) AS stored_rows, count(*) FILTER (added) AS added_rows,
    sum(transaction_amount) AS total_amount
FROM (
    SELECT posting_date, transaction_amount, false AS added FROM transaction_analytics
    UNION ALL SELECT posting_date, transaction_amount, true FROM new_rows
)
GROUP BY ALL
"""

SIGNED_TOTALS_BY_CURRENCY = f"""
WITH {CHECKED_ROWS}
SELECT nullif(upper(trim(currency_code, ' ')), '') AS currency, category_label, count(*) AS n_rows,
    coalesce(sum(amount) FILTER (signed_amount < 0), 0) AS debit_total,
    coalesce(sum(amount) FILTER (signed_amount > 0), 0) AS credit_total
FROM first_good GROUP BY 1, 2
"""
