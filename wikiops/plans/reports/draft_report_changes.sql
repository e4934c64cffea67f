-- uses: worded_memberships
WITH counted AS (
    SELECT * FROM worded_memberships WHERE page_namespace = 118 AND len(words) = 0
), now AS (
    SELECT cl_to, count(*) AS drafts, row_number() OVER (ORDER BY count(*) DESC, cl_to) AS pos
    FROM counted
    GROUP BY cl_to
), earlier AS (
    SELECT cl_to, count(*) AS drafts, row_number() OVER (ORDER BY count(*) DESC, cl_to) AS pos
    FROM counted
    WHERE cl_timestamp < TIMESTAMPTZ '2024-01-13 00:00:00+00'
    GROUP BY cl_to
)
SELECT now.pos, replace(cl_to, '_', ' ') AS category, now.drafts, earlier.pos AS previous_pos,
       now.drafts - coalesce(earlier.drafts, 0) AS added
FROM now LEFT JOIN earlier USING (cl_to)
