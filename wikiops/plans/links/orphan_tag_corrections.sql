-- uses: articles, article_links
SELECT page_id, count(src) AS links, tagged,
       CASE WHEN NOT tagged AND links = 0 THEN 'add'
            WHEN tagged AND links >= 3 THEN 'remove' END AS correction
FROM articles LEFT JOIN article_links ON dst = page_id
GROUP BY page_id, tagged
