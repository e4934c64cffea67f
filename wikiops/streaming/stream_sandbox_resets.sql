-- uses: feed_saves
SELECT rc_cur_id AS page_id,
       time_bucket(INTERVAL 1 HOUR, rc_timestamp, 'UTC') + INTERVAL 1 HOUR AS reset_at,
       count(*) AS saves,
       last(rc_this_oldid ORDER BY rc_timestamp, rc_id) AS base_rev_id,
       last(rc_text ORDER BY rc_timestamp, rc_id) IS DISTINCT FROM '{{Graffiti wall header}}'
           AS needs_reset
FROM feed_saves
WHERE rc_namespace = 4 AND split_part(rc_title, '/', 1) = 'Graffiti_wall'
GROUP BY page_id, reset_at
