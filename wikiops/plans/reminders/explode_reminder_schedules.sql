-- uses: current_texts, schedule_entries
SELECT page_id, pos, page_title[:-length('/RemindMe.json') - 1] AS user_name, due_date, reminder,
       CASE WHEN due_date IS NULL OR reminder IS NULL THEN 'malformed'
            WHEN due_date < DATE '2024-01-15' THEN 'past'
            WHEN due_date = DATE '2024-01-15' THEN 'due'
            ELSE 'future' END AS state
FROM current_texts JOIN schedule_entries ON schedule_text = page_text
WHERE page_namespace = 2 AND ends_with(page_title, '/RemindMe.json')
