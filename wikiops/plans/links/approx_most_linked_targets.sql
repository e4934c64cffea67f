WITH heavy AS (
    SELECT pl_target_id AS target_id, count(*) AS links
    FROM pagelinks
    GROUP BY pl_target_id
    HAVING links * 1000 >= (SELECT count(*) FROM pagelinks)
)
SELECT target_id, lt_namespace, lt_title, page_id,
       EXISTS (FROM categorylinks WHERE cl_from = page_id AND cl_to = 'All_orphaned_articles')
           AS tagged,
       links
FROM heavy
LEFT JOIN linktarget ON lt_id = target_id
LEFT JOIN wiki_page ON page_namespace = lt_namespace AND page_title = lt_title
