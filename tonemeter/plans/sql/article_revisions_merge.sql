-- Curated articles with their last revision applied; deletions removed.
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
),
lastrev AS (
    SELECT doc_id, max(revision) AS rmax FROM (SELECT DISTINCT * FROM article_revisions) GROUP BY doc_id
),
rev AS (
    SELECT DISTINCT r.doc_id, r.revision, r.revised_at, r.action, r.text
    FROM article_revisions r JOIN lastrev l ON r.doc_id = l.doc_id AND r.revision = l.rmax
),
merged AS (
    SELECT c.doc_id, c.source, c.country, c.lang, c.date,
           CASE WHEN r.action = 'update' THEN r.revised_at ELSE c.fetched_at END AS fetched_at,
           CASE WHEN r.action = 'update' THEN r.text ELSE c.text END AS text,
           coalesce(r.revision, 0)::INTEGER AS revision
    FROM curated c LEFT JOIN rev r USING (doc_id)
    WHERE r.action IS NULL OR r.action <> 'delete'
)
SELECT * FROM merged
