-- uses: worded_memberships
SELECT cl_to AS category,
       count(*) FILTER (page_namespace = 0) AS main_pages,
       count(*) FILTER (page_namespace = 118) AS drafts,
       count(*) FILTER (page_namespace = 2) AS user_pages,
       (drafts + user_pages) / (main_pages + drafts + user_pages) AS polluted_share
FROM worded_memberships
WHERE len(words) = 0
GROUP BY cl_to
HAVING main_pages > 0 AND drafts + user_pages > 0
