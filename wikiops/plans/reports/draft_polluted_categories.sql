-- uses: worded_memberships
SELECT row_number() OVER (ORDER BY count(*) DESC, cl_to) AS pos,
       replace(cl_to, '_', ' ') AS category,
       count(*) AS drafts
FROM worded_memberships
WHERE page_namespace = 118 AND len(words) = 0
GROUP BY cl_to
