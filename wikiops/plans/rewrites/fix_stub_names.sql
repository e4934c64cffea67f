-- uses: current_texts
WITH cut AS (
    SELECT *, '\t-\r\p{Zs}\x{2028}\x{2029}\x{FEFF}' AS space,
           regexp_extract(page_text, replace('(?is)^.*?\|[_]*name[_]*=[_]*', '_', space)) AS head,
           substr(page_text, length(head) + 1) AS tail
    FROM current_texts
    JOIN categorylinks ON cl_from = page_id AND cl_to = 'Stub_message_templates_needing_attention'
    WHERE page_namespace = 10 AND page_text IS NOT NULL
)
SELECT page_id, 'Template:' || page_title AS title, page_latest AS base_rev_id,
       if(head = '' OR starts_with(tail, '{{subst:FULLPAGENAME}}'),
          page_text,
          head || '{{subst:FULLPAGENAME}}' || regexp_replace(tail, '^[^}' || space || ']*', '')
       ) AS new_text,
       new_text <> page_text AS changed
FROM cut
