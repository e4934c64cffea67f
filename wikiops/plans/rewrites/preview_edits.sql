-- uses: planned_edits, current_texts
SELECT page_id, job, title, page_text AS old_text, new_text,
       strlen(new_text) - strlen(coalesce(page_text, '')) AS size_change
FROM planned_edits JOIN current_texts USING (page_id)
WHERE changed
