-- uses: reminder_optins, current_texts, valid_schedules
SELECT user_name, optins,
       replace(user_name, '_', ' ') IN (SELECT actor_name FROM actor WHERE actor_user IS NOT NULL)
           AS has_account,
       CASE WHEN page_id IS NULL THEN 'missing'
            WHEN page_text IS NULL THEN 'unreadable'
            WHEN elements IS NULL THEN 'invalid'
            ELSE 'ok' END AS schedule,
       len(elements)::INT AS entries
FROM (SELECT user_name, count(*) AS optins FROM reminder_optins GROUP BY user_name)
LEFT JOIN current_texts ON page_namespace = 2 AND page_title = user_name || '/RemindMe.json'
LEFT JOIN valid_schedules ON schedule_text = page_text
