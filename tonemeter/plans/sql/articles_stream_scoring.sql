-- After the whole stream: the valence of each current article, as in the batch job.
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
),
wl AS (
    SELECT t.*, regexp_extract_all(regexp_replace(lower(t.sentence), '[!.,]', '', 'g'), '[\p{L}\p{M}\p{Nd}_]+(?:[''’][\p{L}\p{M}\p{Nd}_]+)*') AS wlist
    FROM topic t
),
words AS (
    SELECT * EXCLUDE (wlist), unnest(wlist) AS word, unnest(range(1, len(wlist) + 1))::BIGINT AS word_position
    FROM wl
),
kept AS (
    SELECT w.* FROM words w
    WHERE w.word NOT IN (SELECT word FROM stopwords WHERE language = 'en')
),
vsent AS (
    SELECT k.doc_id, k.sentence_number, sum(l.value) AS s
    FROM kept k JOIN valence_lexicon l ON k.word = l.word
    GROUP BY ALL
),
vdocs AS (
    SELECT v.doc_id, c.date, c.country, c.source, c.lang,
           avg(v.s)::DOUBLE AS article_sentiment, count(*)::BIGINT AS num_scored_sentences
    FROM vsent v JOIN (SELECT DISTINCT doc_id, date, country, source, lang FROM cur) c ON v.doc_id = c.doc_id
    GROUP BY ALL
)
SELECT doc_id, date, country, source, article_sentiment, num_scored_sentences FROM vdocs
