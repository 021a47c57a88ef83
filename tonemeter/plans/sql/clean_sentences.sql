-- Topic sentences lowercased with '!', '.' and ',' deleted.
-- White space is Unicode White_Space, written for RE2 as [\s\v\x{85}\p{Z}].
WITH cur AS (
    SELECT DISTINCT a.doc_id, a.date, a.country, a.source, a.lang, a.text
    FROM articles a
    JOIN (SELECT doc_id, max(fetched_at) AS mf FROM articles GROUP BY doc_id) m
      ON a.doc_id = m.doc_id AND a.fetched_at = m.mf
),
pieces AS (
    SELECT *, string_split(regexp_replace(text, '([.?!])[\s\v\x{85}\p{Z}]+', '\1' || chr(31), 'g'), chr(31)) AS parts
    FROM cur
    WHERE text IS NOT NULL AND regexp_matches(text, '[^\s\v\x{85}\p{Z}]')
),
sentences AS (
    SELECT * EXCLUDE (parts, n_parts) FROM (
        SELECT * EXCLUDE (text), unnest(parts) AS sentence,
               unnest(range(1, len(parts) + 1))::BIGINT AS sentence_number, len(parts) AS n_parts
        FROM pieces
    ) WHERE NOT (sentence_number = n_parts AND sentence = '')
),
kw AS (
    SELECT DISTINCT lower(keyword) AS kw FROM topic_keywords
    WHERE topic = 'migration' AND match_kind = 'substring'
),
topic AS (
    SELECT s.*, s.doc_id::VARCHAR || '_' || s.sentence_number::VARCHAR AS sentence_id FROM sentences s
    WHERE EXISTS (SELECT 1 FROM kw WHERE contains(lower(s.sentence), kw.kw))
)
SELECT doc_id, sentence_number, sentence_id, regexp_replace(lower(sentence), '[!.,]', '', 'g') AS clean_sentence,
       date, country FROM topic
