-- uses: articles, page_links
WITH routes AS (
    SELECT src, dst, true AS direct FROM page_links
    UNION ALL
    SELECT inward.src, onward.dst, false
    FROM wiki_page
    JOIN page_links AS inward ON inward.dst = page_id
    JOIN page_links AS onward ON onward.src = page_id
    WHERE page_namespace = 0 AND page_is_redirect = 1
)
SELECT page_id, page_title AS title,
       count(DISTINCT src) FILTER (direct) AS direct_sources,
       count(DISTINCT src) FILTER (NOT direct) AS redirect_sources,
       count(DISTINCT src) AS all_sources
FROM articles JOIN routes ON dst = page_id
WHERE tagged AND src <> dst AND src IN (SELECT page_id FROM articles)
GROUP BY page_id, page_title
HAVING redirect_sources > 0
