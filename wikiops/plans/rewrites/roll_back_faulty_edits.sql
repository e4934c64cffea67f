WITH ordered AS (
    SELECT revision.*,
           row_number() OVER history AS place,
           (rev_parent_id = lag(rev_id) OVER history) IS TRUE AS follows,
           (
               rev_actor IN (
                   SELECT actor_id FROM actor JOIN user_groups ON ug_user = actor_user
                   WHERE ug_group = 'bot'
               )
               AND rev_timestamp >= TIMESTAMPTZ '2024-01-08 00:00:00+00'
               AND rev_timestamp < TIMESTAMPTZ '2024-01-15 00:00:00+00'
           ) IS TRUE AS is_faulty
    FROM revision
    WINDOW history AS (PARTITION BY rev_page ORDER BY rev_timestamp, rev_id)
), affected AS (
    SELECT page_id, page_latest, count(*) AS faulty
    FROM wiki_page JOIN ordered ON rev_page = page_id
    WHERE is_faulty
    GROUP BY ALL
), targeted AS (
    SELECT DISTINCT ON (page_id) affected.*, latest.place AS latest_place,
           latest.rev_text AS latest_text, target.place AS target_place,
           target.rev_id AS target_id, target.rev_text AS target_text
    FROM affected
    LEFT JOIN ordered latest
           ON latest.rev_page = page_id AND latest.rev_id = page_latest AND latest.is_faulty
    LEFT JOIN ordered target
           ON target.rev_page = page_id AND target.place < latest.place AND NOT target.is_faulty
    ORDER BY page_id, target.place DESC
), judged AS (
    SELECT *,
           CASE WHEN latest_place IS NULL THEN 'overtaken'
                WHEN target_id IS NULL THEN 'no_earlier'
                WHEN target_text IS NULL OR EXISTS (
                    FROM ordered
                    WHERE rev_page = page_id AND NOT follows
                      AND place > target_place AND place <= latest_place
                ) THEN 'unreadable'
                WHEN target_text = latest_text THEN 'unchanged'
                ELSE 'restore' END AS status
    FROM targeted
)
SELECT page_id, faulty, page_latest AS base_rev_id, status,
       if(status = 'restore', target_id, NULL) AS restored_rev_id,
       if(status = 'restore', target_text, NULL) AS new_text
FROM judged
