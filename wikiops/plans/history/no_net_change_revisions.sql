WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY rev_page ORDER BY rev_timestamp, rev_id) AS n
    FROM revision
)
SELECT rev_id, rev_page AS page_id, lag(rev_id) OVER same_text AS restored_rev_id,
       n - lag(n) OVER same_text - 1 AS undone
FROM numbered
WHERE rev_text IS NOT NULL
WINDOW same_text AS (PARTITION BY rev_page, rev_text ORDER BY n)
QUALIFY restored_rev_id IS NOT NULL
