SELECT DISTINCT page_id, replace(page_title, '_', ' ') AS title, actor_name AS user_name
FROM wiki_page
JOIN pagetriage_page ON ptrp_page_id = page_id AND ptrp_reviewed = 3
JOIN actor ON actor_user = ptrp_last_reviewed_by
SEMI JOIN globaluser ON gu_name = actor_name AND list_contains(gu_groups, 'global-rollbacker')
ANTI JOIN user_groups ON ug_user = actor_user AND ug_group IN ('autoreviewer', 'sysop')
WHERE page_namespace = 0
