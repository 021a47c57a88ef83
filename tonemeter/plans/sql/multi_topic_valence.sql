-- Valence per topic and country for every topic of the keyword table.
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
tk AS (SELECT DISTINCT topic, lower(keyword) AS kw, match_kind FROM topic_keywords),
tagged AS (
    SELECT DISTINCT s.*, tk.topic FROM sentences s JOIN tk
      ON (tk.match_kind = 'substring' AND contains(lower(s.sentence), tk.kw))
      OR (tk.match_kind = 'prefix' AND regexp_matches(lower(s.sentence), '(^|[^\p{L}\p{M}\p{Nd}_])' || tk.kw))
),
wl AS (
    SELECT t.*, regexp_extract_all(regexp_replace(lower(t.sentence), '[!.,]', '', 'g'), '[\p{L}\p{M}\p{Nd}_]+(?:[''’][\p{L}\p{M}\p{Nd}_]+)*') AS wlist
    FROM tagged t
),
words AS (
    SELECT * EXCLUDE (wlist), unnest(wlist) AS word FROM wl
),
kept AS (
    SELECT w.* FROM words w WHERE w.word NOT IN (SELECT word FROM stopwords WHERE language = 'en')
),
vsent AS (
    SELECT k.topic, k.doc_id, k.country, k.sentence_number, sum(l.value) AS s
    FROM kept k JOIN valence_lexicon l ON k.word = l.word GROUP BY ALL
),
vdocs AS (
    SELECT topic, doc_id, country, avg(s)::DOUBLE AS article_sentiment FROM vsent GROUP BY ALL
)
SELECT topic, country, avg(article_sentiment) AS mean_sentiment, CASE WHEN count(*) >= 2 THEN stddev_samp(article_sentiment) / sqrt(count(*)) END AS std_error,
       count(*)::BIGINT AS n_documents FROM vdocs GROUP BY topic, country
