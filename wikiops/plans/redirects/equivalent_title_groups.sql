SELECT page_id, replace(page_title, '_', ' ') AS title,
       min(page_id) OVER same_letters AS group_id,
       count(*) OVER same_letters AS group_size,
       count(*) FILTER (page_is_redirect = 0) OVER same_letters AS articles
FROM wiki_page
WHERE page_namespace = 0
WINDOW same_letters AS (PARTITION BY regexp_extract(icu_sort_key(title, 'en'), '^(..)*?01'))
QUALIFY group_size > 1
