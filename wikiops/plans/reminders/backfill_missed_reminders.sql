-- uses: reminder_optins, schedule_entries
WITH runs AS (
    SELECT DISTINCT user_name, DATE '2024-01-08' + unnest(range(7))::INT AS run_date
    FROM reminder_optins
), in_force AS (
    SELECT DISTINCT ON (user_name, run_date) user_name, run_date, rev_id, rev_text
    FROM runs
    JOIN wiki_page ON page_namespace = 2 AND page_title = user_name || '/RemindMe.json'
    JOIN revision ON rev_page = page_id
    WHERE timezone('UTC', rev_timestamp) <= run_date + TIME '12:00'
    ORDER BY user_name, run_date, rev_timestamp DESC, rev_id DESC
)
SELECT user_name, run_date, pos, rev_id, reminder
FROM in_force JOIN schedule_entries ON schedule_text = rev_text AND due_date = run_date
WHERE reminder IS NOT NULL
