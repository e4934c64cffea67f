-- Each text that is a JSON array. DuckDB alone would allow trailing commas, NaN and Infinity.
WITH texts AS (
    SELECT rev_text AS schedule_text FROM revision UNION SELECT rc_text FROM recentchanges
)
SELECT schedule_text,
       json_extract(if(json_valid(schedule_text), schedule_text, '[]'), '$[*]') AS elements
FROM texts
WHERE regexp_matches(schedule_text, '^\s*\[')
  AND json_valid(schedule_text)
  AND NOT regexp_matches(
      regexp_replace(schedule_text, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
  )
