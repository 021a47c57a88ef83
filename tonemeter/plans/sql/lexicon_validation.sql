-- Problems in the word lexicons, one row per lexicon, word and issue.
-- White space is Unicode White_Space, written for RE2 as [\s\v\x{85}\p{Z}].
WITH vrows AS (SELECT word, value, count(*) AS c FROM valence_lexicon GROUP BY ALL),
vw AS (SELECT word, sum(c) AS n_rows, max(c) AS mc, count(*) AS nl,
              count(*) FILTER (WHERE value < -5 OR value > 5 OR value = 0) AS bad FROM vrows GROUP BY word),
prows AS (SELECT word, sentiment, count(*) AS c FROM polarity_lexicon GROUP BY ALL),
pw AS (SELECT word, sum(c) AS n_rows, max(c) AS mc, count(*) AS nl,
              count(*) FILTER (WHERE sentiment NOT IN ('positive', 'negative')) AS bad FROM prows GROUP BY word),
stop AS (SELECT DISTINCT word FROM stopwords WHERE language = 'en'),
issues AS (
    SELECT 'valence' AS lexicon, word, 'repeated_row' AS issue, n_rows FROM vw WHERE mc > 1
    UNION ALL SELECT 'valence', word, 'conflict', n_rows FROM vw WHERE nl > 1
    UNION ALL SELECT 'valence', word, 'multi_word', n_rows FROM vw WHERE regexp_matches(word, '[\s\v\x{85}\p{Z}]')
    UNION ALL SELECT 'valence', word, 'stop_word', n_rows FROM vw WHERE word IN (SELECT word FROM stop)
    UNION ALL SELECT 'valence', word, 'out_of_range', n_rows FROM vw WHERE bad > 0
    UNION ALL SELECT 'polarity', word, 'repeated_row', n_rows FROM pw WHERE mc > 1
    UNION ALL SELECT 'polarity', word, 'conflict', n_rows FROM pw WHERE nl > 1
    UNION ALL SELECT 'polarity', word, 'multi_word', n_rows FROM pw WHERE regexp_matches(word, '[\s\v\x{85}\p{Z}]')
    UNION ALL SELECT 'polarity', word, 'stop_word', n_rows FROM pw WHERE word IN (SELECT word FROM stop)
    UNION ALL SELECT 'polarity', word, 'unknown_label', n_rows FROM pw WHERE bad > 0
)
SELECT lexicon, word, issue, n_rows::BIGINT AS n_rows FROM issues
