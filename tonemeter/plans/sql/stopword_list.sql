-- The distinct English stop words.
-- White space is Unicode White_Space, written for RE2 as [\s\v\x{85}\p{Z}].
WITH x AS (SELECT 1)
SELECT DISTINCT word FROM stopwords WHERE language = 'en'
