WITH members AS (
    SELECT DISTINCT unnest(gu_groups) AS global_group, actor_id, actor_user
    FROM globaluser JOIN actor ON actor_name = gu_name
    WHERE actor_user IS NOT NULL
)
SELECT global_group,
       actor_user IN (SELECT ug_user FROM user_groups WHERE ug_group IN ('autoreviewer', 'sysop'))
           AS local_right,
       count(DISTINCT actor_id) AS members,
       count(page_id) FILTER (ptrp_reviewed IN (1, 2)) AS reviewed,
       count(page_id) FILTER (ptrp_reviewed = 3) AS autopatrolled
FROM members
LEFT JOIN pagetriage_page ON ptrp_last_reviewed_by = actor_user
LEFT JOIN wiki_page ON page_id = ptrp_page_id AND page_namespace = 0
WHERE global_group IS NOT NULL
GROUP BY 1, 2
