WITH distinct_rows(table_name, copies, title, sound) AS (
    SELECT 'wiki_page', n, page_title, page_is_redirect IN (0, 1)
    FROM (SELECT *, count(*) AS n FROM wiki_page GROUP BY ALL)
    UNION ALL SELECT 'revision', count(*), '-', true FROM revision GROUP BY revision
    UNION ALL SELECT 'categorylinks', n, cl_to, cl_type IN ('page', 'subcat', 'file')
    FROM (SELECT *, count(*) AS n FROM categorylinks GROUP BY ALL)
    UNION ALL SELECT 'linktarget', n, lt_title, true
    FROM (SELECT *, count(*) AS n FROM linktarget GROUP BY ALL)
    UNION ALL SELECT 'pagelinks', count(*), '-', true FROM pagelinks GROUP BY pagelinks
    UNION ALL SELECT 'templatelinks', n, tl_title, true
    FROM (SELECT *, count(*) AS n FROM templatelinks GROUP BY ALL)
    UNION ALL SELECT 'actor', count(*), '-', true FROM actor GROUP BY actor
    UNION ALL SELECT 'user_groups', count(*), '-', true FROM user_groups GROUP BY user_groups
    UNION ALL SELECT 'globaluser', count(*), '-', true FROM globaluser GROUP BY globaluser
    UNION ALL SELECT 'pagetriage_page', n, '-', ptrp_reviewed BETWEEN 0 AND 3
    FROM (SELECT *, count(*) AS n FROM pagetriage_page GROUP BY ALL)
    UNION ALL
    SELECT 'pending_changes', n, '-',
           page_id || stable_revid || revid || diff_size || polled_at IS NOT NULL
    FROM (SELECT *, count(*) AS n FROM pending_changes GROUP BY ALL)
    UNION ALL
    SELECT 'recentchanges', n, rc_title, rc_type NOT IN ('new', 'edit') OR rc_this_oldid IS NOT NULL
    FROM (SELECT *, count(*) AS n FROM recentchanges GROUP BY ALL)
), judged AS (
    SELECT *,
           sound AND strlen(title) <= 255 AND regexp_full_match(title, '[^ #<>\[\]|{}]+') AS valid
    FROM distinct_rows
), names AS (
    SELECT unnest(['wiki_page', 'revision', 'categorylinks', 'linktarget', 'pagelinks',
                   'templatelinks', 'actor', 'user_groups', 'globaluser', 'pagetriage_page',
                   'pending_changes', 'recentchanges']) AS table_name
)
SELECT table_name,
       coalesce(sum(copies), 0)::BIGINT AS rows_read,
       rows_read - count(copies) AS repeats,
       count(copies) FILTER (valid IS NOT TRUE) AS rejected,
       count(copies) FILTER (valid) AS loaded
FROM names LEFT JOIN judged USING (table_name)
GROUP BY table_name
