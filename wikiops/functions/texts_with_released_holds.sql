-- Each text of a project page without the archive holds of its closed cases.
WITH texts AS (
    SELECT rev_text AS old_text
    FROM revision JOIN wiki_page ON page_latest = rev_id
    WHERE page_namespace = 4
    UNION
    SELECT rc_text FROM recentchanges WHERE rc_namespace = 4
)
SELECT old_text,
       '(?i)(\{\{DR case status\|(?:reject|resolve|resolved|fail|failed|close|closed)\}\})\n'
           || '<!-- \[\[User:DoNotArchiveUntil[^\n\r\x{2028}\x{2029}]*?-->'
           || '\{\{User:ClueBot III/DoNotArchiveUntil\|[0-9]+\}\}'
           || '<!--[^\n\r\x{2028}\x{2029}]*?-->' AS hold_pattern,
       regexp_replace(old_text, hold_pattern, '\1', 'g') AS new_text,
       len(regexp_extract_all(old_text, hold_pattern))::INT AS released
FROM texts
