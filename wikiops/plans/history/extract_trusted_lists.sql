WITH marked AS (
    SELECT *,
           if(contains(rev_text, '<!-- autopatrol list start -->'), 'autopatrol list', 'whitelist')
               AS label,
           '<!-- ' || label || ' start -->' AS opening,
           instr(rev_text, opening) + length(opening) AS first,
           instr(rev_text, '<!-- ' || label || ' end -->') - first AS size
    FROM revision
), lists AS (
    SELECT rev_id, rev_page, string_split(substr(rev_text, first + 1, size - 2), chr(10)) AS lines
    FROM marked
    WHERE contains(rev_text, opening) AND size >= 2
)
SELECT rev_id, (generate_subscripts(lines, 1) - 1)::INT AS pos, rev_page AS page_id,
       regexp_replace(unnest(lines), '(?s)^\* \{\{user2\|(.*?)\}\}', '\1') AS entry
FROM lists
