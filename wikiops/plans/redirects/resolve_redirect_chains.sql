-- uses: current_texts
WITH RECURSIVE steps AS (
    SELECT here.page_id AS src, there.page_id AS dst, there.page_is_redirect = 1 AS goes_on
    FROM current_texts AS here
    LEFT JOIN wiki_page AS there
      ON there.page_namespace = 0
     AND there.page_title = replace(
         regexp_extract_all(here.page_text, '(?i)^#REDIRECT *\[\[([^\]|#]*)', 1)[1], ' ', '_'
     )
    WHERE here.page_namespace = 0 AND here.page_is_redirect = 1
), walks AS (
    SELECT src AS page_id, [src] AS visited, dst, goes_on FROM steps
    UNION ALL
    SELECT page_id, list_append(visited, steps.src), steps.dst, steps.goes_on
    FROM walks JOIN steps ON steps.src = walks.dst
    WHERE NOT list_contains(visited, walks.dst)
)
SELECT page_id,
       CASE WHEN dst IS NULL THEN 'broken' WHEN goes_on THEN 'loop' ELSE 'ok' END AS outcome,
       if(outcome = 'ok', dst, NULL) AS final_page_id,
       if(outcome = 'ok', len(visited), NULL)::INT AS hops
FROM walks
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY len(visited) DESC) = 1
