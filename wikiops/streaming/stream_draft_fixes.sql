-- uses: texts_with_disabled_categories
SELECT rc_cur_id AS page_id, 'Draft:' || rc_title AS title, rc_this_oldid AS base_rev_id, new_text
FROM (
    SELECT DISTINCT ON (rc_cur_id) *
    FROM recentchanges
    WHERE rc_type IN ('new', 'edit', 'delete')
    ORDER BY rc_cur_id, rc_timestamp DESC, rc_id DESC
)
JOIN texts_with_disabled_categories ON old_text = rc_text
WHERE rc_type <> 'delete' AND rc_namespace = 118 AND rc_snippet IS NULL AND new_text <> old_text
