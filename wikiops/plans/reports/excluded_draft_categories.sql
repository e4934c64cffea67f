-- uses: worded_memberships
SELECT cl_to AS category,
       array_to_string(words, ',') AS matched_words,
       count(*) FILTER (page_namespace = 118) AS drafts,
       count(*) FILTER (page_namespace = 0) AS main_pages
FROM worded_memberships
WHERE len(words) > 0
GROUP BY cl_to, words
HAVING drafts > 0
