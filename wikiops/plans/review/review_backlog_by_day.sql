WITH queue AS (
    SELECT *, page_is_redirect = 1 AS is_redirect
    FROM pagetriage_page JOIN wiki_page ON page_id = ptrp_page_id
    WHERE page_namespace = 0 AND ptrp_reviewed IN (0, 1, 2)
), moves AS (
    SELECT is_redirect, ptrp_created AS moved_at, 1 AS step FROM queue
    UNION ALL
    SELECT is_redirect,
           if(ptrp_reviewed_updated >= ptrp_created, ptrp_reviewed_updated, ptrp_created), -1
    FROM queue
    WHERE ptrp_reviewed <> 0
)
SELECT is_redirect, timezone('UTC', moved_at)::DATE AS queue_date,
       count(*) FILTER (step = 1) AS entered,
       count(*) FILTER (step = -1) AS cleared,
       (sum(sum(step)) OVER (PARTITION BY is_redirect ORDER BY queue_date))::BIGINT AS backlog
FROM moves
GROUP BY is_redirect, queue_date
