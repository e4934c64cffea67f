-- uses: current_texts, masked_texts
WITH rewritten AS (
    SELECT page_id, spans,
           len(regexp_extract_all(masked, '(?i)\[\[Category:'))::INT AS rewrites,
           string_split(regexp_replace(masked, '(?i)\[\[(Category:)', '[[:\1', 'g'), chr(65532))
               AS pieces
    FROM current_texts JOIN masked_texts ON old_text = page_text
    WHERE page_namespace IN (2, 118) AND page_is_redirect = 0 AND NOT nested
)
SELECT page_id, len(spans)::INT AS spans, rewrites,
       array_to_string(
           list_transform(list_zip(pieces, spans), lambda pair: concat(pair[1], pair[2])), ''
       ) AS new_text
FROM rewritten
WHERE rewrites > 0
