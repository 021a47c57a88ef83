-- Current version of each article with usable text, and its number of versions.
-- White space is Unicode White_Space, written for RE2 as [\s\v\x{85}\p{Z}].
WITH curall AS (
    SELECT DISTINCT a.doc_id, a.source, a.country, a.lang, a.date, a.fetched_at, a.text
    FROM articles a
    JOIN (SELECT doc_id, max(fetched_at) AS mf FROM articles GROUP BY doc_id) m
      ON a.doc_id = m.doc_id AND a.fetched_at = m.mf
),
versions AS (SELECT doc_id, count(DISTINCT fetched_at)::BIGINT AS version_count FROM articles GROUP BY doc_id),
curated AS (
    SELECT c.*, v.version_count FROM curall c JOIN versions v USING (doc_id)
    WHERE c.text IS NOT NULL AND regexp_matches(c.text, '[^\s\v\x{85}\p{Z}]')
)
SELECT doc_id, source, country, lang, date, fetched_at, text, version_count FROM curated
