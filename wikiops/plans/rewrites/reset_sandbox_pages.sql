-- uses: current_texts
SELECT page_id, 'Project:' || page_title AS title, page_latest AS base_rev_id,
       page_text AS old_text, '{{Graffiti wall header}}' AS new_text,
       old_text IS DISTINCT FROM new_text AS changed
FROM current_texts
WHERE page_namespace = 4 AND split_part(page_title, '/', 1) = 'Graffiti_wall'
