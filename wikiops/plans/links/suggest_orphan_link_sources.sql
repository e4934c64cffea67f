-- uses: articles, article_links
SELECT src AS orphan_id,
       (row_number() OVER (PARTITION BY src ORDER BY count(*) DESC, dst))::INT AS pos,
       dst AS source_id,
       count(*) AS shared_categories
FROM (FROM article_links EXCEPT SELECT dst, src FROM article_links)
JOIN articles AS orphan ON orphan.page_id = src AND orphan.tagged
JOIN articles AS other ON other.page_id = dst AND NOT other.tagged
JOIN categorylinks AS ours ON ours.cl_from = src
JOIN categorylinks AS theirs ON theirs.cl_from = dst AND theirs.cl_to = ours.cl_to
GROUP BY src, dst
QUALIFY pos <= 3
