-- Each text of a user or draft page with U+FFFC in place of its disabling templates.
WITH texts AS (
    SELECT rev_text AS old_text
    FROM revision JOIN wiki_page ON page_latest = rev_id
    WHERE page_namespace IN (2, 118)
    UNION
    SELECT rc_text FROM recentchanges WHERE rc_namespace = 118
)
SELECT old_text,
       '(?i)\{\{(?:Draft categories|Draft cats|Draftcat)\|[^{}]+\}\}' AS span_pattern,
       regexp_extract_all(old_text, span_pattern) AS spans,
       regexp_replace(old_text, span_pattern, chr(65532), 'g') AS masked,
       regexp_matches(masked, span_pattern) AS nested
FROM texts
WHERE old_text IS NOT NULL
