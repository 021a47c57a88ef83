-- Distinct lowercase dictionary patterns with word count, stem flag and stem.
-- White space is Unicode White_Space, written for RE2 as [\s\v\x{85}\p{Z}].
WITH d AS (SELECT DISTINCT category, lower(pattern) AS pattern FROM category_dictionary)
SELECT category, pattern, len(string_split(pattern, ' '))::INTEGER AS n_words, ends_with(pattern, '*') AS is_stem,
       regexp_replace(pattern, '\*$', '') AS stem FROM d
