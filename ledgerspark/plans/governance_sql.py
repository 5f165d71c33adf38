"""DuckDB SQL equivalents of the `governance` queries."""

_TERMS = """
documents AS MATERIALIZED (
    SELECT version_id, if(json_valid(json_text), json_text, 'null')::JSON AS document FROM taxonomy_versions
),
members AS MATERIALIZED (
    SELECT version_id, unnest(json_keys(document)) AS category, unnest(json_extract(document, '$.*')) AS terms
    FROM documents
),
elements AS MATERIALIZED (SELECT version_id, category, unnest(json_extract(terms, '$[*]')) AS element FROM members),
valid_ids AS (
    SELECT version_id FROM documents WHERE json_type(document) = 'OBJECT'
    EXCEPT SELECT version_id FROM members WHERE json_type(terms) IS DISTINCT FROM 'ARRAY'
    EXCEPT SELECT version_id FROM elements WHERE json_type(element) IS DISTINCT FROM 'VARCHAR'
),
all_terms AS (
    SELECT DISTINCT version_id, category, element ->> '$' AS term
    FROM members JOIN valid_ids USING (version_id) LEFT JOIN elements USING (version_id, category)
),
current_terms AS (SELECT * FROM all_terms WHERE version_id = (SELECT max(version_id) FROM valid_ids))"""

_ALIASES = f"""{_TERMS},
spellings AS (
    SELECT upper(trim(category, ' ')) AS spelling, category, 'name' AS kind FROM current_terms
    UNION SELECT upper(trim(term, ' ')), category, 'term' FROM current_terms
),
aliases AS (
    SELECT spelling, if(count(*) = 1, min(category), NULL) AS category, if(count(*) = 1, kind, 'ambiguous') AS how
    FROM spellings WHERE spelling <> '' GROUP BY spelling, kind
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY kind) = 1
)"""

TAXONOMY_LOAD = f"""
WITH {_TERMS}
SELECT *, true AS valid, version_id = (SELECT max(version_id) FROM valid_ids) AS is_current FROM all_terms
UNION ALL SELECT version_id, NULL, NULL, false, false FROM documents ANTI JOIN valid_ids USING (version_id)
"""

TAXONOMY_CONFORMANCE = f"""
WITH {_TERMS},
all_names AS (
    SELECT category AS name FROM current_terms
    UNION SELECT unnest([user_feedback_cat, predicted_category]) FROM transaction_analytics
),
counted AS (
    SELECT name, (SELECT count(*) FROM transaction_analytics WHERE user_feedback_cat = name) AS labelled_rows,
        (SELECT count(*) FROM transaction_analytics WHERE predicted_category = name) AS predicted_rows
    FROM all_names WHERE name IS NOT NULL
)
SELECT *, CASE WHEN name NOT IN (SELECT category FROM current_terms) THEN 'unknown'
    WHEN labelled_rows + predicted_rows = 0 THEN 'unused' ELSE 'ok' END AS status
FROM counted
"""

TAXONOMY_ALIAS_LABELS = f"""
WITH {_ALIASES}
SELECT user_feedback_cat AS label, count(*) AS n_rows, category, coalesce(how, 'none') AS matched_by
FROM transaction_analytics LEFT JOIN aliases ON spelling = upper(trim(user_feedback_cat, ' '))
WHERE user_feedback_cat IS NOT NULL GROUP BY ALL
"""

TAXONOMY_MIGRATE_STORE = f"""
WITH {_ALIASES},
resolved AS (
    SELECT kept.*, for_label.category AS new_label, for_guess.category AS new_guess,
        EXISTS (FROM valid_ids) AND predicted_category IS NOT NULL AND for_guess.category IS NULL AS cleared
    FROM transaction_analytics AS kept
    LEFT JOIN aliases AS for_label ON for_label.spelling = upper(trim(user_feedback_cat, ' '))
    LEFT JOIN aliases AS for_guess ON for_guess.spelling = upper(trim(predicted_category, ' '))
)
SELECT transaction_id, coalesce(new_label, user_feedback_cat) AS user_feedback_cat,
    if(cleared, NULL, coalesce(new_guess, predicted_category)) AS predicted_category,
    if(cleared, NULL, confidence_score) AS confidence_score, cleared AS prediction_cleared
FROM resolved
"""

TAXONOMY_CHANGE_IMPACT = f"""
WITH {_TERMS},
steps AS (SELECT version_id, lag(version_id) OVER (ORDER BY version_id) AS earlier FROM valid_ids),
term_sets AS (
    SELECT version_id, category, coalesce(list(term) FILTER (term IS NOT NULL), []) AS terms
    FROM all_terms GROUP BY version_id, category
),
new_sets AS (
    SELECT version_id, category, terms AS new_terms FROM term_sets JOIN steps USING (version_id)
    WHERE earlier IS NOT NULL
),
old_sets AS (
    SELECT steps.version_id, category, terms AS old_terms FROM term_sets JOIN steps ON term_sets.version_id = earlier
),
compared AS (
    SELECT version_id, category,
        CASE WHEN old_terms IS NULL THEN 'added' WHEN new_terms IS NULL THEN 'removed'
            ELSE 'terms_changed' END AS change,
        len([t FOR t IN coalesce(new_terms, []) IF NOT list_contains(coalesce(old_terms, []), t)]) AS terms_added,
        len([t FOR t IN coalesce(old_terms, []) IF NOT list_contains(coalesce(new_terms, []), t)]) AS terms_removed
    FROM new_sets FULL JOIN old_sets USING (version_id, category)
)
SELECT *, (
    SELECT count(*) FROM transaction_analytics WHERE coalesce(user_feedback_cat, predicted_category) = category
) AS affected_rows
FROM compared WHERE change <> 'terms_changed' OR terms_added + terms_removed > 0
"""

TAXONOMY_TERM_CATEGORIES = f"""
WITH {_TERMS},
needles AS (SELECT category, upper(trim(term, ' ')) AS needle FROM current_terms WHERE needle <> ''),
open_rows AS (
    SELECT row_number() OVER () AS row_no, * FROM transaction_analytics
    WHERE user_feedback_cat IS NULL AND predicted_category IS NULL
)
SELECT transaction_id, normalized_desc, category, needle AS term
FROM open_rows LEFT JOIN needles ON contains(upper(replace(normalized_desc, 'ß', 'SS')), needle)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(needle) DESC, category, needle) = 1
"""
