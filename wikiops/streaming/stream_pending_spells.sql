WITH polls AS (
    SELECT *, epoch(polled_at) - lag(epoch(polled_at)) OVER in_order > 30 * 60 AS opens
    FROM (SELECT DISTINCT * FROM pending_changes)
    WINDOW in_order AS (PARTITION BY page_id ORDER BY polled_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY page_id ORDER BY polled_at) AS spell
    FROM polls
)
SELECT page_id, min(polled_at) AS first_polled, max(polled_at) AS last_polled, count(*) AS polls,
       count(DISTINCT revid) AS revisions, count(*) FILTER (diff_size = 0) AS zero_size_polls
FROM numbered
GROUP BY page_id, spell
