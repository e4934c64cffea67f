-- uses: articles, article_links
WITH RECURSIVE labelled(page_id, island_id) USING KEY (page_id) AS (
    SELECT page_id, page_id FROM articles
    UNION ALL
    SELECT dst, min(labelled.island_id)
    FROM labelled
    JOIN (FROM article_links UNION SELECT dst, src FROM article_links) ON src = labelled.page_id
    JOIN recurring.labelled AS known ON known.page_id = dst
    WHERE labelled.island_id < known.island_id
    GROUP BY dst
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY island_id) AS island_size FROM labelled
)
SELECT *, rank() OVER (ORDER BY island_size DESC, island_id) = 1 AS mainland FROM sized
