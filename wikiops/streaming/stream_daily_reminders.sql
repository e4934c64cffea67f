-- uses: reminder_optins, current_texts, schedule_entries
WITH runs AS (
    SELECT DISTINCT user_name, DATE '2024-01-15' + unnest(range(3))::INT AS run_date
    FROM reminder_optins
), in_force AS (
    SELECT DISTINCT ON (user_name, run_date) user_name, run_date,
           CASE WHEN rc_id IS NULL THEN page_text WHEN rc_type <> 'delete' THEN rc_text END AS text
    FROM runs
    LEFT JOIN current_texts ON page_namespace = 2 AND page_title = user_name || '/RemindMe.json'
    LEFT JOIN recentchanges
      ON rc_namespace = 2
     AND rc_title = user_name || '/RemindMe.json'
     AND rc_type IN ('new', 'edit', 'delete')
     AND timezone('UTC', rc_timestamp) <= run_date + TIME '12:00'
    ORDER BY user_name, run_date, rc_timestamp DESC, rc_id DESC
)
SELECT user_name, run_date, pos, reminder
FROM in_force JOIN schedule_entries ON schedule_text = text AND due_date = run_date
WHERE reminder IS NOT NULL
