-- Labelled articles with a clean label and usable text.
-- White space is Unicode White_Space, written for RE2 as [\s\v\x{85}\p{Z}].
WITH b AS (
    SELECT doc_id, lower(regexp_replace(bias, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS bias_clean, outlet, text FROM bias_articles
)
SELECT doc_id, bias_clean, outlet, text FROM b
WHERE bias_clean IN ('left', 'right', 'centre') AND text IS NOT NULL AND regexp_matches(text, '[^\s\v\x{85}\p{Z}]')
