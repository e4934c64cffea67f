-- uses: judged_redirects
-- DuckDB measures edit distance in bytes, so each distinct character of a pair is first given one.
WITH lowered AS (
    SELECT page_id, title, target,
           list_transform([title, target], lambda name: string_split(
               translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''
           )) AS names
    FROM judged_redirects
    WHERE reviewed = 0 AND rule IS NULL
), coded AS (
    SELECT *,
           list_transform(names, lambda name: array_to_string(list_transform(
               list_filter(name, lambda letter: letter <> ''),
               lambda letter: chr(list_position(list_sort(list_distinct(flatten(names))), letter))
           ), '')) AS codes
    FROM lowered
)
SELECT page_id, title, target, levenshtein(codes[1], codes[2])::INT AS distance
FROM coded
WHERE distance <= 2
