WITH RECURSIVE branches AS (
    SELECT cl_to AS parent, page_title AS child
    FROM categorylinks JOIN wiki_page ON page_id = cl_from AND page_namespace = 14
), trees(category, node, distance) USING KEY (category, node) AS (
    SELECT DISTINCT child, child, 0 FROM branches WHERE parent = 'Container_categories'
    UNION ALL
    SELECT DISTINCT category, child, distance + 1
    FROM trees JOIN branches ON parent = node
    WHERE NOT EXISTS (
        FROM recurring.trees AS seen WHERE seen.category = trees.category AND seen.node = child
    )
)
SELECT category,
       count(DISTINCT node) - 1 AS subcategories,
       max(distance) AS depth,
       count(cl_from) FILTER (distance = 0) AS direct_pages,
       count(DISTINCT cl_from) AS tree_pages
FROM trees LEFT JOIN categorylinks ON cl_to = node AND cl_type = 'page'
GROUP BY category
