-- Net polarity per country: mean, standard error, count, bounds and grand total.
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
pm AS (
    SELECT k.doc_id, k.sentence_number, k.word_position, k.word, l.sentiment,
           CASE WHEN l.sentiment = 'positive' THEN 1 ELSE -1 END AS sentiment_value
    FROM kept k JOIN polarity_lexicon l ON k.word = l.word
),
psent AS (
    SELECT doc_id, sentence_number,
           count(*) FILTER (WHERE sentiment = 'positive')::BIGINT AS positive_words,
           count(*) FILTER (WHERE sentiment = 'negative')::BIGINT AS negative_words,
           sum(sentiment_value)::BIGINT AS sentence_sentiment
    FROM pm GROUP BY ALL
),
pdocs AS (
    SELECT p.doc_id, c.date, c.country, c.source,
           avg(p.sentence_sentiment)::DOUBLE AS article_sentiment,
           sum(p.positive_words)::BIGINT AS total_positive_words,
           sum(p.negative_words)::BIGINT AS total_negative_words,
           (sum(p.positive_words) / (sum(p.negative_words) + 0.0001::DOUBLE))::DOUBLE AS sentiment_ratio,
           count(*)::BIGINT AS num_scored_sentences
    FROM psent p JOIN (SELECT DISTINCT doc_id, date, country, source FROM cur) c ON p.doc_id = c.doc_id
    GROUP BY ALL
),
g AS (
    SELECT country, avg(article_sentiment) AS mean_sentiment, CASE WHEN count(*) >= 2 THEN stddev_samp(article_sentiment) / sqrt(count(*)) END AS std_error,
           count(*)::BIGINT AS n_documents
    FROM pdocs GROUP BY country
)
SELECT country, mean_sentiment, std_error, n_documents,
       mean_sentiment - std_error AS lower_bound, mean_sentiment + std_error AS upper_bound,
       (sum(n_documents) OVER ())::BIGINT AS total_documents
FROM g
