-- uses: send_due_reminders, current_texts
SELECT talk_page, page_id, page_id IS NULL AS created, count(*)::INT AS sections,
       concat_ws(
           repeat(chr(10), 2),
           nullif(page_text, ''),
           string_agg(
               '== ' || heading || ' ==' || repeat(chr(10), 2) || body, repeat(chr(10), 2)
               ORDER BY optin_page_id, pos
           )
       ) AS new_text
FROM send_due_reminders LEFT JOIN current_texts ON page_namespace = 3 AND page_title = user_name
GROUP BY talk_page, page_id, page_text
