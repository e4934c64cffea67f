-- uses: worded_memberships
WITH parents(report, parent) AS (
    VALUES ('populated_container_categories', 'Container_categories'),
           ('populated_disambiguation_categories', 'Disambiguation_categories')
), titles AS (
    SELECT DISTINCT report, page_title AS cl_to
    FROM parents JOIN worded_memberships ON cl_to = parent
), counted AS (
    SELECT 'draft_polluted_categories' AS report, *
    FROM worded_memberships
    WHERE page_namespace = 118 AND len(words) = 0
    UNION ALL BY NAME
    SELECT * FROM worded_memberships JOIN titles USING (cl_to) WHERE cl_type = 'page'
)
SELECT report, cl_to AS category, cl_from AS page_id, page_namespace, page_title,
       cl_timestamp AS added_at, actor_name AS last_editor
FROM counted
LEFT JOIN revision ON rev_id = page_latest
LEFT JOIN actor ON actor_id = rev_actor
