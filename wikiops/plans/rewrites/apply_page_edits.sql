-- uses: planned_edits, current_texts
WITH judged AS (
    SELECT *,
           CASE WHEN job IS NULL THEN 'untouched'
                WHEN NOT changed THEN 'unchanged'
                WHEN EXISTS (
                    FROM recentchanges
                    WHERE rc_cur_id = page_id
                      AND (rc_type = 'delete' OR rc_this_oldid > base_rev_id)
                ) THEN 'conflict'
                ELSE 'applied' END AS status
    FROM current_texts LEFT JOIN planned_edits USING (page_id)
)
SELECT page_id, status, job,
       if(status = 'applied', job <> 'reset_sandbox_pages', NULL) AS minor,
       if(status = 'applied', new_text, page_text) AS page_text
FROM judged
