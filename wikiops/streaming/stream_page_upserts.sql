-- uses: current_texts
WITH deciding AS (
    SELECT DISTINCT ON (rc_cur_id) recentchanges.*
    FROM recentchanges LEFT JOIN wiki_page ON page_id = rc_cur_id
    WHERE rc_type = 'delete'
       OR rc_type IN ('new', 'edit')
      AND rc_this_oldid IS NOT NULL
      AND (page_id IS NULL OR rc_this_oldid > page_latest)
    ORDER BY rc_cur_id, rc_timestamp DESC, rc_id DESC
)
SELECT page_id, page_namespace, page_title, page_latest AS rev_id, page_text, 'snapshot' AS origin
FROM current_texts ANTI JOIN deciding ON rc_cur_id = page_id
UNION ALL
SELECT rc_cur_id, rc_namespace, rc_title, rc_this_oldid, rc_text, 'feed'
FROM deciding
WHERE rc_type <> 'delete'
