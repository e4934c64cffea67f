WITH RECURSIVE nodes AS (
    SELECT page_id, page_title FROM wiki_page WHERE page_namespace = 14
), steps AS (
    SELECT cl_from AS src, page_id AS dst
    FROM categorylinks JOIN nodes ON page_title = cl_to
    WHERE cl_from IN (SELECT page_id FROM nodes)
), paths AS (
    SELECT src, dst FROM steps
    UNION
    SELECT paths.src, steps.dst FROM paths JOIN steps ON steps.src = paths.dst
)
SELECT page_id, page_title AS category, min(there.dst) AS cycle_id, count(*) AS cycle_size
FROM nodes
JOIN paths AS there ON there.src = page_id
JOIN paths AS back ON back.src = there.dst AND back.dst = page_id
GROUP BY page_id, page_title
