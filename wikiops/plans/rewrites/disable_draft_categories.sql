-- uses: current_texts, texts_with_disabled_categories
SELECT page_id, if(page_namespace = 2, 'User:', 'Draft:') || page_title AS title,
       page_latest AS base_rev_id, new_text, new_text <> old_text AS changed
FROM current_texts
JOIN categorylinks ON cl_from = page_id AND cl_to = 'AfC_submissions_with_categories'
JOIN texts_with_disabled_categories ON old_text = page_text
WHERE page_namespace IN (2, 118) AND page_is_redirect = 0
