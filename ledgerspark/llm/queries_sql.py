"""Naive DuckDB SQL reference implementations of selected corpus queries."""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, line_no, line, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
),
judged AS (
    SELECT *, content IN (
        SELECT content FROM lines WHERE content <> '' GROUP BY content HAVING count(DISTINCT [source]) >= 10
    ) AS removed
    FROM lines
)
SELECT doc_id, documents.source,
    CASE WHEN count(line) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '') END
        AS text,
    count(line) AS n_lines,
    count(line) FILTER (removed) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.source
"""

REPEATED_PASSAGES = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(starts) AS start,
        unnest(list_transform(starts, lambda start: md5(array_to_string(words[start:start + 49], ' ')))) AS content
    FROM (SELECT *, range(1, len(words) - 48) AS starts FROM texts)
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content))
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
