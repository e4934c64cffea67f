-- uses: articles, page_links
SELECT src, dst
FROM page_links
WHERE src <> dst
  AND src IN (SELECT page_id FROM articles)
  AND dst IN (SELECT page_id FROM articles)
