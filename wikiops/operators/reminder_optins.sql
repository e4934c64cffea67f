SELECT page_id AS optin_page_id, page_title AS user_name
FROM templatelinks JOIN wiki_page ON page_id = tl_from
WHERE tl_namespace = 10 AND tl_title = 'PleaseRemindMe' AND tl_from_namespace IN (2, 3)
