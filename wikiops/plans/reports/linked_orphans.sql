SELECT row_number() OVER (ORDER BY count(*) DESC, orphan.page_title) AS pos,
       replace(orphan.page_title, '_', ' ') AS title,
       count(*) AS links
FROM wiki_page AS orphan
JOIN categorylinks ON cl_from = orphan.page_id AND cl_to = 'All_orphaned_articles'
JOIN linktarget ON lt_namespace = orphan.page_namespace AND lt_title = orphan.page_title
JOIN pagelinks ON pl_target_id = lt_id AND pl_from_namespace = 0
JOIN wiki_page AS origin ON origin.page_id = pl_from AND origin.page_is_redirect = 0
GROUP BY orphan.page_title
HAVING count(*) >= 3
