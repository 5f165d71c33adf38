"""Common table expressions shared by this package's DuckDB reference queries."""

# Staged rows with parsed values and validation flags: shaped, real_date, is_number, amount, text and bad.
CHECKED_ROWS = r"""
readings AS (
    SELECT *,
        coalesce(regexp_full_match(posting_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}'), false) AS shaped,
        CASE WHEN shaped AND posting_date NOT LIKE '%0000'
            THEN try_strptime(posting_date, '%d-%m-%Y')::DATE END AS real_date,
        regexp_full_match(trim(amount_ccy, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_number,
        CASE WHEN is_number THEN try_cast(trim(amount_ccy, ' ') AS DECIMAL(38, 9)) END AS signed_amount,
        abs(signed_amount) AS amount,
        upper(replace(
            regexp_replace(txn_description, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), 'ß', 'SS'
        )) AS text
    FROM raw_transactions
),
checked AS (
    SELECT *, transaction_id IS NULL OR (shaped AND real_date IS NULL) OR amount IS NULL AS bad FROM readings
),
first_good AS (
    SELECT * FROM checked WHERE NOT bad
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id, line_no) = 1
)"""

NEW_ROWS = f"""{CHECKED_ROWS},
new_rows AS (
    SELECT transaction_id, coalesce(real_date, DATE '2025-10-01') AS posting_date, text AS normalized_desc,
        amount AS transaction_amount, category_label AS user_feedback_cat
    FROM first_good WHERE transaction_id NOT IN (SELECT transaction_id FROM transaction_analytics)
)"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

# Data lines of the archived files with any rejection reason, plus the parsed fields of error-free files.
CSV_LINES = rf"""
split_files AS (SELECT file_id, string_split(replace(csv_text, e'\r\n', e'\n'), e'\n') AS lines FROM landing_files),
all_lines AS (
    SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line_text FROM split_files
),
data_lines AS (
    SELECT *, len(string_split(regexp_replace(line_text, '"[^"]*"', '', 'g'), ',')) AS n_fields,
        CASE WHEN NOT regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN 'bad_quoting'
            WHEN n_fields < 6 THEN 'too_few_fields' WHEN n_fields > 6 THEN 'too_many_fields' END AS reason
    FROM all_lines WHERE line_no > 1 AND line_text <> ''
),
refused_files AS (SELECT DISTINCT file_id FROM data_lines WHERE reason IS NOT NULL),
loaded_lines AS (
    SELECT file_id, line_no, [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)
    ] AS fields
    FROM data_lines ANTI JOIN refused_files USING (file_id)
)"""

REPORTED_ROWS = """
reported AS (
    SELECT *, coalesce(user_feedback_cat, predicted_category) AS final_category,
        CASE WHEN final_category IS NULL THEN 'Uncategorized' WHEN user_feedback_cat IS NULL THEN 'Predicted'
            ELSE 'Historical' END AS category_source,
        trim(regexp_replace(regexp_replace(normalized_desc, '[0-9]', '', 'g'), ' +', ' ', 'g'), ' ') AS merchant_key
    FROM transaction_analytics
)"""

# Analytics rows with their embedding status.
VECTOR_ROWS = """
vector_rows AS (
    SELECT *, coalesce(len(text_embedding), 0)::INT AS dims,
        normalized_desc IS NOT NULL AND dims = 0 AS pending,
        dims = 768 AND len([x FOR x IN text_embedding IF isfinite(x)]) = 768 AS finite,
        finite AND len([x FOR x IN text_embedding IF x <> 0]) > 0 AS usable,
        coalesce(list_sum([x * i FOR x, i IN text_embedding]), 0) AS checksum
    FROM transaction_analytics
)"""

# Valid class score entries, the maximum probability per label, and the top label per transaction and model.
SCORE_ENTRIES = """
entries AS (
    SELECT * FROM (SELECT transaction_id, model_id, scored_at, unnest(probs, recursive := true) FROM class_scores)
    WHERE label IS NOT NULL AND prob BETWEEN 0 AND 1
),
pooled AS (SELECT transaction_id, model_id, label, max(prob) AS prob FROM entries GROUP BY ALL),
tops AS (
    SELECT * FROM pooled
    QUALIFY row_number() OVER (PARTITION BY transaction_id, model_id ORDER BY prob DESC, label) = 1
)"""

LATEST_DECISIONS = """
deciding AS (
    SELECT * FROM label_feedback WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY given_at DESC, feedback_id DESC) = 1
)"""

INGESTION_MONTH = (
    "date_trunc('month', make_timestamp(epoch_us(ingestion_timestamp)))::DATE"
)
