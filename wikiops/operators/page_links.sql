SELECT DISTINCT pl_from AS src, page_id AS dst
FROM pagelinks
JOIN linktarget ON lt_id = pl_target_id
JOIN wiki_page ON page_namespace = lt_namespace AND page_title = lt_title
