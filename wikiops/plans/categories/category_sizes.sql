WITH described AS (
    SELECT page_title AS category FROM wiki_page WHERE page_namespace = 14
)
SELECT category,
       category IN (FROM described) AS has_page,
       count(cl_from) AS members,
       count(*) FILTER (cl_type = 'page') AS page_members,
       count(*) FILTER (cl_type = 'subcat') AS subcats,
       count(*) FILTER (cl_type = 'file') AS files,
       count(*) FILTER (page_namespace = 118) AS drafts,
       count(cl_from) - count(page_id) AS vanished
FROM (FROM described UNION SELECT cl_to FROM categorylinks)
LEFT JOIN categorylinks ON cl_to = category
LEFT JOIN wiki_page ON page_id = cl_from
GROUP BY category
