WITH RECURSIVE stubs AS (
    SELECT page_id
    FROM wiki_page JOIN categorylinks ON cl_from = page_id
    WHERE page_namespace = 10 AND cl_to = 'Stub_message_templates_needing_attention'
), uses AS (
    SELECT used.page_id AS used_id, tl_from AS user_id,
           host.page_namespace = 0 AND host.page_is_redirect = 0 AS is_article
    FROM templatelinks
    JOIN wiki_page AS used ON used.page_namespace = tl_namespace AND used.page_title = tl_title
    JOIN wiki_page AS host ON host.page_id = tl_from
), reached AS (
    SELECT page_id AS stub_id, user_id, is_article, true AS direct
    FROM stubs JOIN uses ON used_id = page_id
    UNION
    SELECT stub_id, uses.user_id, uses.is_article, false
    FROM reached JOIN uses ON used_id = reached.user_id
)
SELECT page_id,
       count(user_id) FILTER (direct) AS direct_users,
       count(DISTINCT user_id) AS all_users,
       count(DISTINCT user_id) FILTER (is_article) AS articles
FROM stubs LEFT JOIN reached ON stub_id = page_id AND user_id <> page_id
GROUP BY page_id
