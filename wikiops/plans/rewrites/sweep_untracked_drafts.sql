-- uses: current_texts, texts_with_disabled_categories
SELECT page_id, page_latest AS base_rev_id,
       (len(string_split(new_text, '{{Draft categories|'))
           - len(string_split(old_text, '{{Draft categories|')))::INT AS runs,
       new_text
FROM current_texts
JOIN texts_with_disabled_categories ON old_text = page_text
ANTI JOIN categorylinks ON cl_from = page_id AND cl_to = 'AfC_submissions_with_categories'
WHERE page_namespace = 118 AND page_is_redirect = 0 AND new_text <> old_text
