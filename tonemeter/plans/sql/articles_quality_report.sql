-- Per outlet: rows, repeats, re-fetches, missing fields and late rows of the feed.
-- White space is Unicode White_Space, written for RE2 as [\s\v\x{85}\p{Z}].
WITH per_doc AS (
    SELECT source, doc_id, count(*) AS n, count(DISTINCT fetched_at) AS versions FROM articles GROUP BY source, doc_id
)
SELECT a.source, count(*)::BIGINT AS rows, count(DISTINCT a.doc_id)::BIGINT AS distinct_docs,
       (count(*) - (SELECT sum(versions) FROM per_doc p WHERE p.source IS NOT DISTINCT FROM a.source))::BIGINT AS repeat_rows,
       (SELECT count(*) FROM per_doc p WHERE p.source IS NOT DISTINCT FROM a.source AND p.versions > 1)::BIGINT AS refetched_docs,
       count(*) FILTER (WHERE a.text IS NULL)::BIGINT AS null_text,
       count(*) FILTER (WHERE a.text IS NOT NULL AND NOT regexp_matches(a.text, '[^\s\v\x{85}\p{Z}]'))::BIGINT AS blank_text,
       count(*) FILTER (WHERE a.date IS NULL)::BIGINT AS null_date,
       count(*) FILTER (WHERE a.country IS NULL)::BIGINT AS null_country,
       count(*) FILTER (WHERE a.date IS NOT NULL AND a.fetched_at > (a.date::TIMESTAMP + INTERVAL 7 DAY)::TIMESTAMPTZ)::BIGINT AS late_rows
FROM articles a GROUP BY a.source
