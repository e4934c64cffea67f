-- uses: articles, article_links
WITH RECURSIVE reached(page_id, distance) USING KEY (page_id) AS (
    SELECT page_id, 0 FROM articles WHERE page_title = 'Main_Page'
    UNION ALL
    SELECT DISTINCT dst, distance + 1
    FROM reached JOIN article_links ON src = page_id
    WHERE dst NOT IN (SELECT page_id FROM recurring.reached)
)
SELECT page_id, distance, tagged FROM articles LEFT JOIN reached USING (page_id)
