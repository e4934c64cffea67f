-- uses: current_texts
WITH texts AS (
    SELECT if(count(DISTINCT page_namespace) = 1, min(page_namespace), -1) AS namespace, page_text
    FROM current_texts
    WHERE page_text IS NOT NULL
    GROUP BY page_latest, page_text
)
SELECT namespace, count(*) AS texts, sum(strlen(page_text))::BIGINT AS bytes
FROM texts
GROUP BY namespace
