-- uses: triaged_redirects, snippet_targets
-- The first rule that clears each title and target. Two names have the same letters when their
-- collation keys agree up to the first 01 byte, where the primary weights end.
WITH pairs AS (
    SELECT title AS a, target AS b FROM triaged_redirects
    UNION
    SELECT replace(rc_title, '_', ' '), target
    FROM recentchanges JOIN snippet_targets ON snippet = rc_snippet
), both_sides(place, rule, pattern, replacement) AS (
    VALUES (4, 'Rule D', '\x{02BB}', ''''), (7, 'Rule G', '[ -]', ''),
           (8, 'Rule H', ' vs?\.? ', 'v.'), (9, 'Rule I', '^The ', ''),
           (10, 'Rule J', '[\x{2012}-\x{2015}]', '-'), (11, 'K', 'SC', 'S.C.'),
           (11, 'K', 'FC', 'F.C.'), (11, 'K', 'UK', 'U.K.'), (11, 'K', 'USA', 'U.S.A.'),
           (11, 'K', 'US', 'U.S.'), (11, 'K', '&', 'and')
), attempts(a, b, place, rule, x, y) AS (
    SELECT a, b, 2, 'Rule B', a, b FROM pairs
    UNION ALL SELECT a, b, 3, 'Rule C', a, b || 's' FROM pairs
    UNION ALL SELECT a, b, 3, 'Rule C', a, b || 'es' FROM pairs
    UNION ALL SELECT a, b, 5, 'Rule E', regexp_replace(a, '(\w*), (\w*)', '\2 \1'), b FROM pairs
    UNION ALL SELECT a, b, 6, 'Rule F', 'List of ' || a, b FROM pairs
    UNION ALL
    SELECT a, b, place, rule,
           regexp_replace(a, pattern, replacement, 'g'),
           regexp_replace(b, pattern, replacement, 'g')
    FROM pairs, both_sides
), matches AS (
    SELECT a, b, 1 AS place, 'Rule A' AS rule
    FROM pairs
    WHERE b = regexp_replace(a, '(?i) \(disambiguation\)', '')
    UNION ALL
    SELECT a, b, place, rule
    FROM attempts
    WHERE regexp_extract(icu_sort_key(x, 'en'), '^(..)*?01')
        = regexp_extract(icu_sort_key(y, 'en'), '^(..)*?01')
)
SELECT a AS title, b AS target, arg_min(rule, place) AS rule FROM matches GROUP BY ALL
