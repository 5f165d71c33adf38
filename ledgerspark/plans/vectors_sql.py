"""DuckDB reference queries for `vectors`."""

from ledgerspark.plans.shared_sql import INGESTION_MONTH, VECTOR_ROWS

_TRIGRAM_CELLS = """
places AS (
    SELECT normalized_desc, unnest(range(1, length(normalized_desc) - 1)) AS place
    FROM (SELECT DISTINCT normalized_desc FROM transaction_analytics)
),
counted AS (
    SELECT normalized_desc, (('0x' || md5(substr(normalized_desc, place, 3))[1:8])::BIGINT % 768)::INT AS bucket,
        count(*) AS n
    FROM places GROUP BY ALL
),
cells AS (SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY normalized_desc)) AS weight FROM counted)"""

EMBED_TRIGRAM_VECTORS = f"WITH {_TRIGRAM_CELLS} SELECT * FROM cells"

EMBED_PENDING_ROWS = f"""
WITH {VECTOR_ROWS}, {_TRIGRAM_CELLS},
computed AS (SELECT normalized_desc, sum(weight * (bucket + 1)) AS new_checksum FROM cells GROUP BY ALL)
SELECT transaction_id, normalized_desc, pending AS embedded_now, if(pending, 768, dims) AS dims,
    if(pending, coalesce(new_checksum, 0), checksum) AS checksum
FROM vector_rows LEFT JOIN computed USING (normalized_desc)
"""

UPDATE_VECTORS_FROM_BATCH = f"""
WITH {VECTOR_ROWS},
batch AS (
    SELECT transaction_id, count(*) AS n, coalesce(max(len(text_embedding)), 0)::INT AS new_dims,
        coalesce(max(list_sum([x * i FOR x, i IN text_embedding])), 0) AS new_checksum
    FROM temp_embeddings GROUP BY transaction_id
)
SELECT transaction_id,
    CASE WHEN n IS NULL THEN 'untouched' WHEN n > 1 THEN 'conflict' WHEN new_dims = 0 THEN 'fallback'
        ELSE 'updated' END AS outcome,
    CASE outcome WHEN 'updated' THEN new_dims WHEN 'fallback' THEN 768 ELSE dims END AS dims,
    if(n = 1, new_checksum, checksum) AS checksum
FROM vector_rows LEFT JOIN batch USING (transaction_id)
"""

REUSE_STORED_VECTORS = f"""
WITH {VECTOR_ROWS},
waiting AS (SELECT normalized_desc, count(*) AS pending_rows FROM vector_rows WHERE pending GROUP BY ALL),
donors AS (
    SELECT normalized_desc, transaction_id AS donor_id, checksum FROM vector_rows WHERE usable
    QUALIFY row_number() OVER (
        PARTITION BY normalized_desc ORDER BY ingestion_timestamp DESC, transaction_id, checksum
    ) = 1
)
SELECT * FROM waiting LEFT JOIN donors USING (normalized_desc)
"""

EMBED_RECONCILE = f"""
WITH {VECTOR_ROWS},
asked AS (SELECT transaction_id, count(*) AS n FROM vector_rows WHERE pending GROUP BY ALL),
answered AS (SELECT transaction_id, count(*) AS n FROM temp_embeddings GROUP BY ALL)
SELECT transaction_id, coalesce(asked.n, 0) AS requested, coalesce(answered.n, 0) AS returned,
    CASE WHEN answered.n IS NULL THEN 'missing' WHEN asked.n IS NULL THEN 'unrequested'
        WHEN answered.n < asked.n THEN 'too_few' ELSE 'too_many' END AS status
FROM asked FULL JOIN answered USING (transaction_id) WHERE asked.n IS DISTINCT FROM answered.n
"""

ONE_MATCH_CHECK = """
WITH sources AS (
    SELECT 'temp_embeddings' AS source, transaction_id FROM temp_embeddings
    UNION ALL SELECT 'transaction_analytics', transaction_id FROM transaction_analytics
    UNION ALL SELECT 'class_scores', transaction_id FROM class_scores
        QUALIFY model_id = max(model_id) OVER (PARTITION BY transaction_id)
)
SELECT * FROM (SELECT source, transaction_id, count(*) AS source_rows FROM sources GROUP BY ALL)
JOIN (SELECT transaction_id, count(*) AS target_rows FROM transaction_analytics GROUP BY ALL) USING (transaction_id)
WHERE source_rows > 1
"""

PENDING_WORK_BY_DAY = f"""
WITH {VECTOR_ROWS},
marked AS (SELECT *, dims > 0 AND coalesce(predicted_category, '') = '' AS unscored FROM vector_rows)
SELECT posting_date, count(*) AS n_rows, count(*) FILTER (pending) AS pending_embedding,
    count(DISTINCT normalized_desc) FILTER (pending) AS pending_texts,
    count(*) FILTER (normalized_desc IS NULL AND dims = 0) AS never_embeddable,
    count(*) FILTER (unscored) AS pending_prediction,
    count(*) FILTER (unscored AND user_feedback_cat IS NULL) AS pending_unlabelled
FROM marked GROUP BY ALL
"""

VECTOR_HEALTH_AUDIT = f"""
WITH {VECTOR_ROWS},
measured AS (SELECT *, if(usable, sqrt(list_sum([x * x FOR x IN text_embedding])), NULL) AS norm FROM vector_rows)
SELECT {INGESTION_MONTH} AS month,
    CASE WHEN usable THEN 'ok' WHEN finite THEN 'zero' WHEN dims = 768 THEN 'not_finite'
        WHEN dims > 0 THEN 'wrong_size' WHEN text_embedding IS NULL THEN 'null' ELSE 'empty' END AS state,
    count(*) AS n_rows, count(user_feedback_cat) AS labelled_rows,
    count(nullif(predicted_category, '')) AS predicted_rows, min(norm) AS min_norm, max(norm) AS max_norm
FROM measured GROUP BY 1, 2
"""

REQUEUE_BROKEN_VECTORS = f"""
WITH {VECTOR_ROWS}
SELECT transaction_id, normalized_desc IS NOT NULL AND dims > 0 AND NOT usable AS requeued,
    if(requeued, 0, dims) AS dims, if(requeued, NULL, predicted_category) AS predicted_category,
    if(requeued, NULL, confidence_score) AS confidence_score
FROM vector_rows
"""

# The exact counts that approx_distinct_descriptions estimates.
EXACT_DISTINCT_DESCRIPTIONS = f"""
WITH texts AS (
    SELECT {INGESTION_MONTH} AS month, normalized_desc FROM transaction_analytics WHERE normalized_desc IS NOT NULL
)
SELECT month, count(*) AS n_rows, count(DISTINCT normalized_desc) AS distinct_texts,
    (SELECT count(DISTINCT normalized_desc) FROM texts AS earlier WHERE earlier.month <= texts.month)
        AS distinct_texts_to_date
FROM texts GROUP BY month
"""
