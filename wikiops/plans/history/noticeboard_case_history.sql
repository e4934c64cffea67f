WITH texts AS (
    SELECT page_id, rev_id, rev_timestamp, string_split(rev_text, chr(10)) AS lines
    FROM revision JOIN wiki_page ON page_id = rev_page
    WHERE page_namespace = 4 AND split_part(page_title, '/', 1) = 'Dispute_resolution_noticeboard'
), triples AS (
    SELECT page_id, rev_id, rev_timestamp, generate_subscripts(lines, 1) AS line_no,
           unnest(lines) AS line, unnest(lines[2:]) AS second, unnest(lines[3:]) AS third
    FROM texts
), cases AS (
    SELECT page_id, rev_id, rev_timestamp, line[4:-4] AS heading,
           regexp_extract(second, '\|([^}]*)', 1) AS status,
           coalesce(starts_with(lower(third), '<!-- [[user:donotarchiveuntil'), false) AS held
    FROM triples
    WHERE line LIKE '== % ==' AND regexp_matches(second, '(?i)^\{\{DR case status\|[^}]*\}\}')
    QUALIFY row_number() OVER (PARTITION BY rev_id, heading ORDER BY line_no) = 1
)
SELECT page_id, heading, min(rev_timestamp) AS first_seen, max(rev_timestamp) AS last_seen,
       min(rev_timestamp) FILTER (
           lower(status) IN ('reject', 'resolve', 'resolved', 'fail', 'failed', 'close', 'closed')
       ) AS closed_at,
       last(status ORDER BY rev_timestamp, rev_id) AS status,
       last(held ORDER BY rev_timestamp, rev_id) AS held
FROM cases
GROUP BY page_id, heading
