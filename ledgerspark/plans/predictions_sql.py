"""DuckDB reference queries for `predictions`."""

from ledgerspark.plans.shared_sql import REPORTED_ROWS, SCORE_ENTRIES, VECTOR_ROWS

TOP_CATEGORY_CONFIDENCE = """
WITH ranked AS (
    SELECT *, list_sort([
        {'order': -entry.prob, 'label': entry.label, 'prob': entry.prob}
        FOR entry IN probs IF entry.label IS NOT NULL AND entry.prob BETWEEN 0 AND 1
    ]) AS best
    FROM class_scores
)
SELECT transaction_id, model_id, best[1].label AS predicted_category, best[1].prob AS confidence_score,
    best[2].label AS runner_up, best[1].prob - best[2].prob AS margin
FROM ranked
"""

CLASS_PROBABILITIES = f"WITH {SCORE_ENTRIES} SELECT * FROM pooled"

MERGE_CLASS_SCORES = f"""
WITH {SCORE_ENTRIES},
newest AS (SELECT * FROM tops QUALIFY model_id = max(model_id) OVER (PARTITION BY transaction_id)),
marked AS (
    SELECT *, label IS NOT NULL AND coalesce(predicted_category, '') = '' AS merged
    FROM transaction_analytics LEFT JOIN newest USING (transaction_id)
)
SELECT transaction_id, if(merged, label, predicted_category) AS predicted_category,
    if(merged, prob, confidence_score) AS confidence_score, merged
FROM marked
"""

RESCORE_WITH_NEWEST_MODEL = f"""
WITH {SCORE_ENTRIES}
SELECT predicted_category AS old_category, label AS new_category, count(*) AS n_rows,
    count(*) FILTER (user_feedback_cat IS NULL) AS unlabelled_rows, avg(prob) AS mean_confidence
FROM transaction_analytics JOIN tops USING (transaction_id)
WHERE model_id = (SELECT max(model_id) FROM class_scores) GROUP BY ALL
"""

MERCHANT_HISTORY_CATEGORIES = f"""
WITH {REPORTED_ROWS},
winners AS (
    SELECT merchant_key, user_feedback_cat AS category, count(*) AS votes,
        count(*) / sum(count(*)) OVER (PARTITION BY merchant_key) AS vote_share
    FROM reported WHERE merchant_key <> '' AND user_feedback_cat <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY merchant_key ORDER BY votes DESC, category) = 1
)
SELECT transaction_id, winners.* FROM reported JOIN winners USING (merchant_key) WHERE user_feedback_cat IS NULL
"""

# Keys within edit distance 1 share their first or last three characters, and each has at most one
# character outside their common prefix and suffix.
MERCHANT_SPELLING_GROUPS = f"""
WITH RECURSIVE {REPORTED_ROWS},
spellings AS (SELECT merchant_key, count(*) AS n_rows FROM reported WHERE merchant_key <> '' GROUP BY ALL),
ends AS (
    SELECT merchant_key AS name, length(name) AS size, unnest(['<' || name[:3], '>' || name[-3:]]) AS tip
    FROM spellings WHERE length(merchant_key) >= 8
),
pairs AS MATERIALIZED (
    SELECT DISTINCT a.name AS a, b.name AS b, b.size FROM ends AS a JOIN ends AS b USING (tip)
    WHERE b.size - a.size IN (0, 1) AND a.name <> b.name
        AND (starts_with(b.name, a.name[:a.size // 2]) OR ends_with(b.name, a.name[a.size // 2 + 1:]))
),
edits AS MATERIALIZED (
    SELECT a, b FROM pairs
    WHERE len([n FOR n IN range(size) IF left(a, n) = left(b, n) AND right(a, size - 1 - n) = b[n + 2:]]) > 0
),
links AS (SELECT a, b FROM edits UNION SELECT b, a FROM edits),
reached(merchant_key, other) AS (
    SELECT merchant_key, merchant_key FROM spellings
    UNION SELECT merchant_key, b FROM reached JOIN links ON other = a
)
SELECT reached.merchant_key, own.n_rows, first(other ORDER BY theirs.n_rows DESC, other) AS usual_key,
    count(*) AS group_keys
FROM reached JOIN spellings AS own USING (merchant_key) JOIN spellings AS theirs ON other = theirs.merchant_key
GROUP BY 1, 2
"""

CATEGORY_CENTROID_MATCH = f"""
WITH {VECTOR_ROWS},
cells AS (
    SELECT user_feedback_cat AS category, unnest(range(768)) AS place, unnest(text_embedding) AS x
    FROM vector_rows WHERE usable AND user_feedback_cat IS NOT NULL
),
centroids AS (
    SELECT category, list(x ORDER BY place) AS centroid
    FROM (SELECT category, place, avg(x) AS x FROM cells GROUP BY ALL) GROUP BY category HAVING bool_or(x <> 0)
),
unlabelled AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM vector_rows WHERE usable AND user_feedback_cat IS NULL
)
SELECT transaction_id, category, list_cosine_similarity(text_embedding, centroid) AS similarity
FROM unlabelled LEFT JOIN centroids ON true
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY round(similarity, 12) DESC, category) = 1
"""
