-- uses: snippet_targets
SELECT page_id, replace(page_title, '_', ' ') AS title, target, actor_name AS user_name,
       ptrp_reviewed AS reviewed, ptrp_deleted = 1 AS flagged
FROM wiki_page
JOIN pagetriage_page ON ptrp_page_id = page_id
JOIN snippet_targets ON snippet = list_filter(ptrp_tags, lambda tag: tag.tag_id = 9)[1].tag_value
JOIN revision ON rev_id = page_latest
JOIN actor ON actor_id = rev_actor
WHERE page_namespace = 0 AND page_is_redirect = 1
