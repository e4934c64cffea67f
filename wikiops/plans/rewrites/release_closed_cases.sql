-- uses: current_texts, texts_with_released_holds
SELECT page_id, 'Project:' || page_title AS title, page_latest AS base_rev_id, new_text, released,
       released > 0 AS changed
FROM current_texts JOIN texts_with_released_holds ON old_text = page_text
WHERE page_namespace = 4 AND split_part(page_title, '/', 1) = 'Dispute_resolution_noticeboard'
