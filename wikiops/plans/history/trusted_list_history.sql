-- uses: extract_trusted_lists
WITH versions AS (
    SELECT rev_id, rev_page, rev_timestamp,
           row_number() OVER (PARTITION BY rev_page ORDER BY rev_timestamp, rev_id) AS n
    FROM revision SEMI JOIN extract_trusted_lists USING (rev_id)
), listings AS (
    SELECT rev_page AS page_id, entry, n,
           n - dense_rank() OVER (PARTITION BY rev_page, entry ORDER BY n) AS spell
    FROM versions JOIN extract_trusted_lists USING (rev_id)
    WHERE entry <> ''
), spells AS (
    SELECT page_id, entry, min(n) AS first, max(n) AS last
    FROM listings
    GROUP BY page_id, entry, spell
)
SELECT page_id, entry, opening.rev_id AS from_rev_id, opening.rev_timestamp AS valid_from,
       closing.rev_id AS to_rev_id, closing.rev_timestamp AS valid_to
FROM spells
JOIN versions AS opening ON opening.rev_page = page_id AND opening.n = first
LEFT JOIN versions AS closing ON closing.rev_page = page_id AND closing.n = last + 1
