SELECT row_number() OVER (ORDER BY count(*) DESC, cl_to) AS pos,
       replace(cl_to, '_', ' ') AS category,
       count(*) AS members
FROM categorylinks
WHERE cl_type = 'page'
  AND cl_to IN (
      SELECT page_title
      FROM wiki_page JOIN categorylinks ON cl_from = page_id
      WHERE cl_to = 'Container_categories'
  )
GROUP BY cl_to
