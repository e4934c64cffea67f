-- The target named by each snippet in the triage table or the feed.
SELECT snippet,
       regexp_replace(snippet, '(?i)REDIRECT[\t-\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]*', '') AS target
FROM (
    SELECT unnest(ptrp_tags).tag_value AS snippet FROM pagetriage_page
    UNION
    SELECT rc_snippet FROM recentchanges
)
