SELECT page_id, page_title,
       page_id IN (SELECT cl_from FROM categorylinks WHERE cl_to = 'All_orphaned_articles')
           AS tagged
FROM wiki_page
WHERE page_namespace = 0 AND page_is_redirect = 0
