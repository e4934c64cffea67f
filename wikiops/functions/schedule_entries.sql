-- uses: valid_schedules
WITH entries AS (
    SELECT schedule_text, unnest(elements) AS entry, generate_subscripts(elements, 1) - 1 AS pos
    FROM valid_schedules
), items AS (
    SELECT *, entry ->> '$[0]' AS day, entry ->> '$[1]' AS note, json_type(entry, '$[1]') AS kind
    FROM entries
)
SELECT schedule_text,
       pos::INT AS pos,
       CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001'
            THEN try_cast(day AS DATE) END AS due_date,
       CASE WHEN kind = 'VARCHAR' THEN nullif(note, '')
            WHEN note = 'false' OR try_cast(note AS DOUBLE) = 0 THEN NULL
            ELSE note END AS reminder
FROM items
