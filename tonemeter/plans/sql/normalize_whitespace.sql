-- Current article texts with white space runs collapsed and ends trimmed.
-- White space is Unicode White_Space, written for RE2 as [\s\v\x{85}\p{Z}].
WITH cur AS (
    SELECT DISTINCT a.doc_id, a.text
    FROM articles a
    JOIN (SELECT doc_id, max(fetched_at) AS mf FROM articles GROUP BY doc_id) m
      ON a.doc_id = m.doc_id AND a.fetched_at = m.mf
)
SELECT doc_id, trim(regexp_replace(text, '[\s\v\x{85}\p{Z}]+', ' ', 'g'), ' ') AS text_out
FROM cur WHERE text IS NOT NULL
